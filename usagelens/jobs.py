"""Runnable jobs: each reads the report tables from a folder and returns a result.

Every job takes ``(spark, source_dir)`` plus optional parameters, where
``source_dir`` holds ``item_reports.parquet``, ``country_reports.parquet``,
``report_files.parquet`` and ``platform_registry.parquet``. The work itself is
in ``usagelens.plans``; jobs only wire tables to plans, so that the same
transformations can be applied to any DataFrames.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, MONTH_COLUMNS, Params
from usagelens.operators.joins import attach, fits_broadcast
from usagelens.plans import cohorts, composition, ingest, items, merge, merged, origins, quality, scoring, succession, tiers, trends, uncertainty
from usagelens.sources import csv_reports, csv_results
from usagelens.streaming import usage_stream
from usagelens.sources.tables import (
    COUNTRY_REPORTS,
    ITEM_ID_CHANGES,
    ITEM_REPORTS,
    PLATFORM_REGISTRY,
    REPORT_FILES,
    publish_parts,
    publish_table,
    read_table,
    table_path,
)


class _Peers:
    """The peer cohort and its scored items, built once per job."""

    def __init__(self, items: DataFrame, registry: DataFrame, params: Params):
        self.params = params
        self.items = items
        self.registry = registry
        self.cohort = cohorts.peer_cohort(cohorts.of_publication_years(self.items, params), self.registry, params)
        # A cohort holds at most one row per registered platform; the registry
        # does not grow with the reports, and counting it reads only metadata.
        self.small = fits_broadcast(self.registry.count())

    def usage_lines(self, *more: str) -> DataFrame:
        """The distinct lines with only what tells items apart, their use and the columns ``more``."""
        return cohorts.publication_year_lines(self.items, self.params, (*scoring.ITEM, "metric", "publication_year", "report_year", *MONTH_COLUMNS, *more))

    def keyed_lines(self) -> DataFrame:
        """The distinct lines with their item keys and use."""
        return self.usage_lines("title", "authors", "doi", "publisher", "period_total")

    def scoring_lines(self, *more: str) -> DataFrame:
        return scoring.scoring_lines(self.usage_lines(*more), self.cohort, self.params, self.small)

    def months(self) -> DataFrame:
        return scoring.item_months(self.scoring_lines())

    def scores(self) -> DataFrame:
        return scoring.first_year_scores(self.months(), self.params)

    @cached_property
    def stored_scores(self) -> DataFrame:
        """The scores written once, for jobs that read them several times."""
        name = f"steps/scores-{uuid.uuid4().hex[:8]}"
        return publish_table(self.scores(), table_path(self.items.sparkSession, name))

    def flags(self) -> DataFrame:
        return self._flagged(self.stored_scores, ("item_type",))

    def yearly_scores(self) -> DataFrame:
        return scoring.scores_by_publication_year(self.scoring_lines(), self.params)

    def yearly_flags(self) -> DataFrame:
        name = f"steps/yearly_scores-{uuid.uuid4().hex[:8]}"
        scores = publish_table(self.yearly_scores(), table_path(self.items.sparkSession, name))
        return self._flagged(scores, ("publication_year", "item_type"))

    def _flagged(self, scores: DataFrame, by: tuple[str, ...]) -> DataFrame:
        thresholds = tiers.type_thresholds(scores, by)
        if fits_broadcast(thresholds.count()):
            thresholds = F.broadcast(thresholds)
        return tiers.tier_flags(scores, thresholds, self.params, by)

    def scorecard(self) -> DataFrame:
        return tiers.platform_scorecard(self.flags())


def _peers(spark: SparkSession, source_dir: str, params: Params) -> _Peers:
    return _Peers(read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, PLATFORM_REGISTRY), params)


# Cohorts -----------------------------------------------------------------


def peer_cohort(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Registered platforms of the chosen kind with many listed items, largest first."""
    return _peers(spark, source_dir, params).cohort


def reported_cohort(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Peer platforms with more than ``scored_over`` scored items."""
    return cohorts.reported_cohort(_peers(spark, source_dir, params).scorecard(), params)


# Scores ------------------------------------------------------------------


def first_year_downloads(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """First-year score of each peer item, written as a table and read back."""
    scores = _peers(spark, source_dir, params).scores()
    return publish_table(scores, output_dir or table_path(spark, "first_year_downloads"))


def monthly_series(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Dense monthly downloads and running totals of peer items."""
    return scoring.monthly_series(_peers(spark, source_dir, params).months(), params)


def first_period_usage_by_rows(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """First-year score taken at the twelfth merged row after the first download."""
    p = _peers(spark, source_dir, params)
    return scoring.first_period_by_rows(p.keyed_lines(), p.cohort, params, p.small)


def score_unit_differences(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Peer items whose score by merged rows differs from their score by months."""
    p = _peers(spark, source_dir, params)
    return scoring.score_unit_differences(p.scores(), scoring.first_period_by_rows(p.keyed_lines(), p.cohort, params, p.small))


# Merged reports ----------------------------------------------------------


def merged_item_table(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Items of the chosen publication years, one row per item key with a column for each reported month."""
    lines = cohorts.publication_year_lines(read_table(spark, source_dir, ITEM_REPORTS), params)
    return merged.merged_items(lines, params)


def yearly_reports_joined(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The item reports of all years joined in full on the item key, repeated keys in every combination."""
    steps = table_path(spark, f"steps/yearly_reports-{uuid.uuid4().hex[:8]}")
    lines = publish_table(cohorts.publication_year_lines(read_table(spark, source_dir, ITEM_REPORTS), params), f"{steps}/lines")
    reports = {year: merged.yearly_report(lines, year) for year in params.report_years}
    return merged.joined_reports(reports, step=lambda df: publish_table(df, f"{steps}/joined"))


# Tiers -------------------------------------------------------------------


def type_thresholds(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Exact score percentiles per item type over the peer cohort."""
    return tiers.type_thresholds(_peers(spark, source_dir, params).scores())


def approx_type_thresholds(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Sketch-based score percentiles per item type, for very large inputs."""
    return tiers.approx_type_thresholds(_peers(spark, source_dir, params).scores(), params.approx_error)


def tier_flags(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Top-10, top-25 and top-50 flags of each scored item within its type."""
    return _peers(spark, source_dir, params).flags()


def platform_tier_scorecard(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """Share of each peer platform's items in each tier, written as a table."""
    card = _peers(spark, source_dir, params).scorecard()
    return publish_table(card, output_dir or table_path(spark, "platform_tier_scorecard"))


def scorecard_uncertainty(spark: SparkSession, source_dir: str, params: Params = DEFAULTS, resamples: int = 2000) -> DataFrame:
    """Each peer platform's share of top-tenth items with a 95 % interval, to tell real differences from chance."""
    p = _peers(spark, source_dir, params)
    name = f"steps/resampled-{uuid.uuid4().hex[:8]}"
    drawn = publish_table(uncertainty.resampled_scores(p.stored_scores, resamples), table_path(spark, name))
    card = p.scorecard().select("platform", "n_items", "share_top10")
    return attach(card, uncertainty.top_share_intervals(drawn), ["platform"])


def platform_tiers_by_type(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Tier counts and shares per peer platform and item type."""
    return tiers.platform_tiers_by_type(_peers(spark, source_dir, params).flags())


def platform_scorecard_by_publication_year(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The scorecard of each publication year, to see whether a platform's standing holds."""
    return tiers.scorecard_by_publication_year(_peers(spark, source_dir, params).yearly_flags())


def type_threshold_drift(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """How each item type's median and 90th percentile score move between publication years."""
    scores = _peers(spark, source_dir, params).yearly_scores()
    return tiers.threshold_drift(tiers.type_thresholds(scores, ("publication_year", "item_type")))


def focus_peer_type_gap(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Tier shares of the focus platforms against the whole peer cohort, per common item type."""
    p = _peers(spark, source_dir, params)
    return tiers.focus_type_gap(p.flags(), composition.common_item_types(p.stored_scores, params), params)


def platform_tier_bands(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Four disjoint tier bands of each reported platform."""
    return tiers.tier_bands(_peers(spark, source_dir, params).scorecard(), params)


def band_stack_bounds(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Stacked lower and upper bounds of the tier bands."""
    bands = tiers.tier_bands(_peers(spark, source_dir, params).scorecard(), params)
    return tiers.band_stack_bounds(bands)


def top_items_per_platform(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Highest-scoring items of each peer platform, ties kept."""
    return tiers.top_items(_peers(spark, source_dir, params).scores(), params.top_items)


def score_percentile_rank(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Percentile rank of each item's score within its type."""
    return tiers.score_percentile_rank(_peers(spark, source_dir, params).scores(), params)


# Type mix ----------------------------------------------------------------


def common_item_types(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Item types with the most scored items, ties kept."""
    return composition.common_item_types(_peers(spark, source_dir, params).scores(), params)


def _type_mix(p: _Peers) -> DataFrame:
    scores, card = p.stored_scores, p.scorecard()
    reported = cohorts.reported_cohort(card, p.params)
    common = composition.common_item_types(scores, p.params)
    return composition.platform_type_mix(scores, reported, common, p.params, p.small)


def platform_type_mix(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Share of each common item type among a reported platform's scored items."""
    return _type_mix(_peers(spark, source_dir, params))


def type_mix_order(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Presentation order of the common item types by mean share."""
    return composition.type_mix_order(_type_mix(_peers(spark, source_dir, params)))


def item_type_composition(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Distinct items per platform and type with their share of the platform."""
    return composition.item_type_composition(read_table(spark, source_dir, ITEM_REPORTS))


# Origins -----------------------------------------------------------------


def _country_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return origins.distinct_country_rows(read_table(spark, source_dir, COUNTRY_REPORTS))


def platform_origins(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, platform: str | None = None
) -> DataFrame:
    """Top downloading countries of one platform (default: the research focus platform)."""
    return origins.platform_origins(_country_rows(spark, source_dir), platform or params.focus_a, params)


def focus_origins_by_type(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, platform: str | None = None
) -> DataFrame:
    """Top downloading countries of one platform per item type."""
    return origins.focus_origins_by_type(_country_rows(spark, source_dir), platform or params.focus_a, params)


def peer_origins(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Top downloading countries of the peer cohort, theses and other items."""
    p = _peers(spark, source_dir, params)
    return origins.peer_origins(_country_rows(spark, source_dir), p.cohort, params, p.small)


def country_origin_comparison(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Top countries of both focus platforms and of the peers' theses and other items."""
    p = _peers(spark, source_dir, params)
    return origins.origin_comparison(_country_rows(spark, source_dir), p.cohort, params, p.small)


def focus_peer_country_gap(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Difference between focus and peer country shares."""
    return origins.focus_peer_gap(country_origin_comparison(spark, source_dir, params), params)


# Trends ------------------------------------------------------------------


def platform_monthly_downloads(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Downloads per platform, metric and month over all item reports."""
    return trends.platform_monthly_downloads(read_table(spark, source_dir, ITEM_REPORTS))


def item_type_monthly_downloads(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Downloads per item type, metric and month over all platforms."""
    return trends.item_type_monthly_downloads(read_table(spark, source_dir, ITEM_REPORTS))


def platform_year_totals(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Yearly downloads per platform and metric, from cells and stated totals."""
    return trends.platform_year_totals(read_table(spark, source_dir, ITEM_REPORTS))


def platform_yoy_growth(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Year-over-year change of each platform's downloads."""
    return trends.platform_yoy_growth(read_table(spark, source_dir, ITEM_REPORTS), params)


def rolling_year_downloads(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Trailing twelve-month downloads per platform and month."""
    return trends.rolling_year_downloads(read_table(spark, source_dir, ITEM_REPORTS), params)


def metric_ratio_by_platform(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Ratio of total to unique item requests per platform and year."""
    return trends.metric_ratio_by_platform(read_table(spark, source_dir, ITEM_REPORTS))


def downloads_by_publication_age(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Downloads by years since publication, per item type."""
    return trends.downloads_by_publication_age(read_table(spark, source_dir, ITEM_REPORTS), params)


def first_download_cohorts(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Items by first download month and their activity afterwards."""
    return trends.first_download_cohorts(read_table(spark, source_dir, ITEM_REPORTS), params)


def country_year_totals(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Downloads per country, year and metric with the country's share."""
    return trends.country_year_totals(_country_rows(spark, source_dir))


def platform_country_concentration(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Concentration of each platform's downloads on few countries."""
    return trends.platform_country_concentration(_country_rows(spark, source_dir), params)


# Items -------------------------------------------------------------------


def item_catalog(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """One current descriptive record per item."""
    return items.item_catalog(read_table(spark, source_dir, ITEM_REPORTS))


def item_key_history(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """First and last report year of each key combination of an item."""
    return items.item_key_history(read_table(spark, source_dir, ITEM_REPORTS))


def item_lifetime_downloads(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Total downloads and first and last download month per item."""
    return items.item_lifetime_downloads(read_table(spark, source_dir, ITEM_REPORTS), params)


def never_downloaded_items(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Items listed in the reports but never downloaded."""
    return items.never_downloaded_items(read_table(spark, source_dir, ITEM_REPORTS))


def item_month_gaps(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Empty months after an item's first non-empty month."""
    return items.item_month_gaps(read_table(spark, source_dir, ITEM_REPORTS))


def item_identity_conflicts(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Item ids that carry several key combinations."""
    return items.item_identity_conflicts(read_table(spark, source_dir, ITEM_REPORTS))


def doi_conflicts(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """DOIs carried by more than one item."""
    return items.doi_conflicts(read_table(spark, source_dir, ITEM_REPORTS))


# Data quality ------------------------------------------------------------


def header_conformance(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Missing, extra and reordered header labels of each delivered file."""
    return quality.header_conformance(read_table(spark, source_dir, REPORT_FILES))


def month_label_dates(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Month labels of item file headers as dates."""
    return quality.month_label_dates(read_table(spark, source_dir, REPORT_FILES))


def manifest_row_check(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Declared against received row counts per delivered file."""
    return quality.manifest_row_check(
        read_table(spark, source_dir, REPORT_FILES),
        read_table(spark, source_dir, ITEM_REPORTS),
        read_table(spark, source_dir, COUNTRY_REPORTS),
    )


def orphan_report_rows(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Report rows whose file is missing from the manifest."""
    return quality.orphan_report_rows(
        read_table(spark, source_dir, ITEM_REPORTS),
        read_table(spark, source_dir, COUNTRY_REPORTS),
        read_table(spark, source_dir, REPORT_FILES),
    )


def resent_file_pairs(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Item files delivered more than once with identical lines."""
    return quality.resent_file_pairs(read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, REPORT_FILES))


def repeated_report_lines(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Lines delivered more than once within one file."""
    return quality.repeated_report_lines(read_table(spark, source_dir, ITEM_REPORTS))


def period_total_check(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Lines whose period total disagrees with their month cells."""
    return quality.period_total_check(read_table(spark, source_dir, ITEM_REPORTS))


def publication_year_profile(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Raw publication years and how they read."""
    return quality.publication_year_profile(read_table(spark, source_dir, ITEM_REPORTS), params)


def registry_coverage(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Report platforms missing from the registry, with near matches."""
    return quality.registry_coverage(
        read_table(spark, source_dir, ITEM_REPORTS),
        read_table(spark, source_dir, COUNTRY_REPORTS),
        read_table(spark, source_dir, PLATFORM_REGISTRY),
    )


def metadata_completeness(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Share of lines with each descriptive field filled."""
    return quality.metadata_completeness(read_table(spark, source_dir, ITEM_REPORTS))


def delivery_lateness(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Lateness of each platform's item files after their report year."""
    return quality.delivery_lateness(read_table(spark, source_dir, REPORT_FILES), read_table(spark, source_dir, ITEM_REPORTS), params)


def late_delivery_impact(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Change of monthly downloads once late files are included."""
    return quality.late_delivery_impact(read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, REPORT_FILES), params)


def country_code_anomalies(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Country values that are not two upper-case letters."""
    return quality.country_code_anomalies(_country_rows(spark, source_dir))


def approx_distinct_items(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Sketch-based distinct item counts per platform and year."""
    return quality.approx_distinct_items(read_table(spark, source_dir, ITEM_REPORTS))


# Ingestion ---------------------------------------------------------------


def ingest_item_reports(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """Validate item lines, quarantine bad ones and write the long usage table.

    The usage table is partitioned by report year; the quarantine table sits
    beside it. Returns the usage table as written.
    """
    base = output_dir or table_path(spark, "ingest")
    good, bad = ingest.split_item_lines(read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, REPORT_FILES), params)
    publish_table(bad, f"{base}/item_quarantine")
    years = range(min(params.report_years), max(params.report_years) + 1)
    usage = publish_parts({y: ingest.usage_long(good.where(F.col("report_year") == y)) for y in years}, f"{base}/item_usage", "report_year")
    return usage.select(*ingest.USAGE_COLUMNS)


def ingest_country_reports(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """Validate country lines, quarantine bad ones and write yearly country totals."""
    base = output_dir or table_path(spark, "ingest")
    good, bad = ingest.split_country_lines(read_table(spark, source_dir, COUNTRY_REPORTS), read_table(spark, source_dir, REPORT_FILES))
    publish_table(bad, f"{base}/country_quarantine")
    totals = publish_table(ingest.country_totals(good), f"{base}/country_totals", partition_by=["report_year"])
    return totals.select(*ingest.COUNTRY_COLUMNS)


def incremental_usage_merge(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, state_dir: str | None = None, runs: int = 1
) -> DataFrame:
    """Apply all delivered item files to a usage table in delivery order, in ``runs`` runs.

    Without ``state_dir`` a fresh state folder is used, so the result depends
    on ``source_dir`` alone; with one, earlier runs are continued.
    """
    state = state_dir or table_path(spark, f"usage_merge/state-{uuid.uuid4().hex}")
    return merge.merge_all(
        spark, read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, REPORT_FILES), state, runs
    )


def usage_stream_ingest(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, work_dir: str | None = None
) -> DataFrame:
    """Stream the item report lines and return the up-to-date monthly usage.

    ``work_dir`` holds the checkpoint and the cell table; restarting with the
    same folder continues where the stream stopped.
    """
    base = work_dir or table_path(spark, f"usage_stream/run-{uuid.uuid4().hex}")
    path = f"{source_dir.rstrip('/')}/{ITEM_REPORTS}.parquet"
    schema = read_table(spark, source_dir, ITEM_REPORTS).schema
    query = usage_stream.start_usage_stream(spark, path, schema, f"{base}/cells", f"{base}/checkpoint")
    query.awaitTermination()
    cells = usage_stream.committed_cells(spark, f"{base}/cells")
    if cells is None:
        cells = spark.createDataFrame([], "platform string, metric string, item_id string, month date, downloads bigint")
    return usage_stream.monthly_usage(cells)


def csv_report_roundtrip(
    spark: SparkSession,
    source_dir: str,
    params: Params = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each delivered item file as CSV with its own header and read the tree back by label."""
    root = output_dir or table_path(spark, f"csv_roundtrip/run-{uuid.uuid4().hex}")
    files = read_table(spark, source_dir, REPORT_FILES)
    csv_reports.write_report_files(read_table(spark, source_dir, ITEM_REPORTS), files, root)
    rows = csv_reports.read_report_files(spark, root)
    names = files.where(F.col("report_kind") == "items").select(F.col("file_id"), F.col("file_name"), F.col("report_year").alias("_year"))
    if fits_broadcast(files.count()):
        names = F.broadcast(names)
    joined = rows.withColumn("file_name", csv_reports.delivered_name(F.col("file_path"), root)).join(names, "file_name", "left")
    return joined.select(
        "file_id",
        F.coalesce(F.col("_year"), F.col("file_report_year")).alias("report_year"),
        *csv_reports.TEXT_COLUMNS,
        *csv_reports.NUMBER_COLUMNS,
    )


# The comparison from files ----------------------------------------------


def scorecard_from_csv(
    spark: SparkSession, reports_dir: str, registry_file: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """The platform comparison from CSV to CSV; returns the scorecard as written.

    Item reports are all CSV files below ``reports_dir``. ``output_dir`` gets the results
    ``item_scores`` and ``platform_scorecard``, replaced together.
    """
    rows = csv_reports.read_report_files(spark, reports_dir).withColumnRenamed("file_report_year", "report_year")
    # Parsed once; the cohort and the scores both read the lines.
    lines = publish_table(rows.drop("file_path", "bad_counts"), table_path(spark, f"steps/csv_lines-{uuid.uuid4().hex[:8]}"))
    p = _Peers(lines, csv_reports.read_registry(spark, registry_file), params)
    results = {"item_scores": p.stored_scores, "platform_scorecard": p.scorecard()}
    return csv_results.publish_csv(results, output_dir or table_path(spark, "csv_results"))["platform_scorecard"]


def country_comparison_from_csv(
    spark: SparkSession, reports_dir: str, source_dir: str, params: Params = DEFAULTS, name: str = r"\.csv$"
) -> DataFrame:
    """Top download origins from the country report CSVs below ``reports_dir`` whose base name matches ``name``.

    The peer platforms come from the tables of ``source_dir``. Equal lines of one file
    count once, equal lines of different files each count.
    """
    rows = csv_reports.read_report_files(spark, reports_dir, csv_reports.COUNTRY_FILES, name).drop("bad_counts").distinct()
    p = _peers(spark, source_dir, params)
    return origins.origin_comparison(rows, p.cohort, params, p.small)


def full_comparison_run(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, output_dir: str | None = None
) -> DataFrame:
    """Publish item scores and scorecard together as CSV; returns the numbers behind all charts in one table.

    Everything is computed before anything is published, and earlier results are replaced
    only when both new ones are complete.
    """
    steps = table_path(spark, f"steps/comparison-{uuid.uuid4().hex[:8]}")
    p = _peers(spark, source_dir, params)
    scores, card = p.stored_scores, publish_table(p.scorecard(), f"{steps}/scorecard")
    common = composition.common_item_types(scores, params)
    mix = composition.platform_type_mix(scores, cohorts.reported_cohort(card, params), common, params, p.small)
    countries = origins.origin_comparison(_country_rows(spark, source_dir), p.cohort, params, p.small)
    charts = composition.chart_numbers(tiers.tier_bands(card, params), publish_table(mix, f"{steps}/mix"), countries)
    charts = publish_table(charts, f"{steps}/charts")
    csv_results.publish_csv({"item_scores": scores, "platform_scorecard": card}, output_dir or table_path(spark, "csv_results"))
    return charts


# Comparisons between platforms -------------------------------------------


def comparable_platforms(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """How alike every two reported platforms are in size and in their mix of item types."""
    mix = publish_table(_type_mix(_peers(spark, source_dir, params)), table_path(spark, f"steps/mix-{uuid.uuid4().hex[:8]}"))
    return composition.comparable_platforms(mix)


def scoring_attrition(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Per peer platform, how many items get no first-year score, and why."""
    p = _peers(spark, source_dir, params)
    return scoring.scoring_attrition(p.usage_lines(), p.cohort, params, p.small)


def author_reach(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Scored items, first-year downloads and top-tenth items of each author on each peer platform."""
    p = _peers(spark, source_dir, params)
    return tiers.author_reach(p.flags(), p.scoring_lines("authors"))


def projected_first_year_downloads(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """First-year downloads to expect of peer items that are too recent to be scored."""
    steps = table_path(spark, f"steps/first_years-{uuid.uuid4().hex[:8]}")
    return scoring.projected_scores(_peers(spark, source_dir, params).months(), params, lambda df: publish_table(df, steps))


def item_country_reconciliation(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Whether item reports and country reports tell the same downloads."""
    return quality.item_country_reconciliation(read_table(spark, source_dir, ITEM_REPORTS), read_table(spark, source_dir, COUNTRY_REPORTS))


def surviving_item_catalog(spark: SparkSession, source_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """The items that remain once merged ids are followed, with the downloads of all their former ids."""
    steps = table_path(spark, f"steps/succession-{uuid.uuid4().hex[:8]}")
    latest = publish_table(succession.counting_changes(read_table(spark, source_dir, ITEM_ID_CHANGES)), f"{steps}/latest")
    ends = succession.survivors(latest, lambda df: publish_table(df, f"{steps}/pointers"))
    return succession.surviving_items(read_table(spark, source_dir, ITEM_REPORTS), latest, ends, params)
