"""One view per item: its current record, key history, lifetime use and conflicts.

Item reports identify an item by ``item_id`` within a platform, but titles are
edited, DOIs appear late and a second metric adds another line, so one id can
carry several key combinations. These analyses group by (platform, item_id)
with single aggregates; collected values are bounded per item (report years,
metrics), never by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, ITEM_DESCRIPTION, MONTH_COLUMNS, UNIQUE_REQUESTS, Params
from usagelens.functions.columns import month_start
from usagelens.operators.dedup import distinct_lines
from usagelens.operators.reshape import month_flags

IDENTITY = ("platform", "item_id")


def _with_id(df: DataFrame) -> DataFrame:
    return df.where(F.col("item_id").isNotNull())


def item_catalog(item_reports: DataFrame) -> DataFrame:
    """One current record per item, from the latest report year that lists it.

    Within that year a line of the unique-requests metric is preferred. The
    choice is a ``max_by`` over (report year, metric preference), one
    aggregate per item with a map-side partial step.
    """
    rows = _with_id(item_reports)
    preference = F.struct(F.col("report_year"), (F.col("metric") == UNIQUE_REQUESTS).cast("int").alias("u"))
    record = F.struct(*[F.col(c) for c in ITEM_DESCRIPTION])
    agg = rows.groupBy(*IDENTITY).agg(
        F.max("report_year").alias("latest_year"),
        F.min("report_year").alias("first_year"),
        F.size(F.collect_set("report_year")).alias("n_years"),
        F.max_by(record, preference).alias("_r"),
    )
    return agg.select(
        *IDENTITY,
        "latest_year",
        "first_year",
        F.col("n_years").cast("int").alias("n_years"),
        F.col("_r.title").alias("title"),
        F.col("_r.authors").alias("authors"),
        F.lower(F.col("_r.doi")).alias("doi"),
        F.col("_r.publication_year").alias("publication_year"),
        F.col("_r.item_type").alias("item_type"),
        F.col("_r.publisher").alias("publisher"),
    )


def item_key_history(item_reports: DataFrame) -> DataFrame:
    """When each descriptive key combination of an item was first and last reported."""
    rows = _with_id(item_reports)
    combos = rows.groupBy(*IDENTITY, *ITEM_DESCRIPTION).agg(
        F.min("report_year").alias("valid_from"),
        F.max("report_year").alias("valid_to"),
        F.array_sort(F.collect_set("metric")).alias("metrics"),
    )
    latest = F.max("valid_to").over(Window.partitionBy(*IDENTITY))
    return combos.withColumn("is_current", F.col("valid_to") == latest)


def item_lifetime_downloads(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Total downloads per item over all years, with first and last download month."""
    chosen = _with_id(item_reports.where(F.col("metric") == params.metric))
    rows = distinct_lines(chosen, keep=[*IDENTITY, "report_year", *MONTH_COLUMNS])
    positive = month_flags(lambda c: F.col(c) > 0)
    yearly = rows.groupBy(*IDENTITY, "report_year").agg(*[F.sum(c).alias(c) for c in MONTH_COLUMNS], F.bit_or(positive).alias("_positive"))
    # Cells of lines without a report year belong to one month, which has no date.
    sums = [F.coalesce(F.col(c), F.lit(0)) for c in MONTH_COLUMNS]
    total = sum(sums[1:], sums[0])
    active = sum(((s > 0).cast("int") for s in sums[1:]), (sums[0] > 0).cast("int"))
    months = [F.when(F.col("_positive").bitwiseAND(1 << j) != 0, month_start("report_year", j + 1)) for j in range(12)]
    return yearly.groupBy(*IDENTITY).agg(
        F.sum(total).cast("long").alias("downloads"),
        F.min(F.least(*months)).alias("first_month"),
        F.max(F.greatest(*months)).alias("last_month"),
        F.sum(F.when(F.col("report_year").isNull(), (total > 0).cast("int")).otherwise(active)).cast("int").alias("active_months"),
    )


def never_downloaded_items(item_reports: DataFrame) -> DataFrame:
    """Items whose every month cell, over all lines and metrics, is 0 or empty."""
    rows = _with_id(item_reports)
    nonzero = sum((F.when(F.col(c) != 0, 1).otherwise(0) for c in MONTH_COLUMNS), F.lit(0))
    agg = rows.groupBy(*IDENTITY).agg(
        F.sum(nonzero).alias("_nz"),
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )
    return agg.where(F.col("_nz") == 0).drop("_nz")


def item_month_gaps(item_reports: DataFrame) -> DataFrame:
    """Listed months with only empty cells after an item's first non-empty cell."""
    rows = _with_id(item_reports)
    key = [*IDENTITY, "metric"]
    # Only whether a cell is filled matters: one number holds that for a year.
    filled = F.bit_or(month_flags(lambda c: F.col(c).isNotNull())).alias("_filled")
    years = rows.groupBy(*key, "report_year").agg(filled)
    has = lambda j: F.col("_filled").bitwiseAND(1 << j) != 0
    earliest = F.least(*[F.when(has(j), month_start("report_year", j + 1)) for j in range(12)])
    first = F.min(earliest).over(Window.partitionBy(*key))
    empty = F.array_compact(F.array(*[F.when(~has(j), month_start("report_year", j + 1)) for j in range(12)]))
    months = years.withColumn("_first", first).select(*key, "_first", F.explode(empty).alias("month"))
    return months.where(F.col("month") > F.col("_first")).select(*key, "month")


def item_identity_conflicts(item_reports: DataFrame) -> DataFrame:
    """Item ids that carry more than one item key across lines.

    Distinct keys are formed first (one shuffle with partial aggregation);
    the per-item counts then run over those few key rows.
    """
    rows = _with_id(item_reports)
    keys = rows.select(*IDENTITY, "title", "authors", "doi", "publication_year", "metric", "item_type", "publisher").distinct()
    agg = keys.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count_distinct("title").cast("long").alias("n_titles"),
        F.count_distinct("doi").cast("long").alias("n_dois"),
        F.count_distinct("metric").cast("long").alias("n_metrics"),
        F.count_distinct(F.lower("doi")).alias("_n_lower"),
    )
    return agg.where(F.col("n_keys") > 1).select(
        *IDENTITY,
        "n_keys",
        "n_titles",
        "n_dois",
        "n_metrics",
        ((F.col("n_dois") > 1) & (F.col("_n_lower") == 1)).alias("doi_case_only"),
    )


def doi_conflicts(item_reports: DataFrame) -> DataFrame:
    """DOIs that, ignoring case and outer white space, are carried by more than one item."""
    rows = item_reports.where(F.col("doi").isNotNull() & F.col("item_id").isNotNull())
    keyed = rows.select(F.lower(F.regexp_replace("doi", r"(?U)^\s+|\s+$", "")).alias("doi_key"), "doi", *IDENTITY).distinct()
    agg = keyed.groupBy("doi_key").agg(
        F.count_distinct(F.struct(*IDENTITY)).cast("long").alias("n_items"),
        F.count_distinct("doi").cast("long").alias("n_spellings"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
    )
    return agg.where(F.col("n_items") > 1)
