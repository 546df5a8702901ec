"""Download volumes over time, per platform, item type, metric and country.

All item-report trends start from distinct lines (equal in everything but the
file they came from), so repeated lines and resent files count once. Month
cells are summed with a map-side partial aggregate, where possible before they
become rows; windows only ever run over aggregated rows (months or years of a
platform), never over item-level rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, MONTH_COLUMNS, TOTAL_REQUESTS, UNIQUE_REQUESTS, Params
from usagelens.functions.columns import four_digit_year, share
from usagelens.operators.dedup import distinct_lines
from usagelens.operators.reshape import month_cells, month_totals


def line_total(empty_as_zero: bool = True) -> Column:
    """Sum of a line's twelve month cells, empty cells counting as 0."""
    cells = [F.coalesce(F.col(c), F.lit(0)) for c in MONTH_COLUMNS] if empty_as_zero else [F.col(c) for c in MONTH_COLUMNS]
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    return total.cast("long")


def first_month(params: Params) -> dt.date:
    return dt.date(min(params.report_years), 1, 1)


def platform_monthly_downloads(item_reports: DataFrame) -> DataFrame:
    """Downloads and contributing lines per platform, metric and month."""
    totals = month_totals(distinct_lines(item_reports), ["platform", "metric"])
    return totals.withColumnRenamed("n_cells", "n_lines")


def item_type_monthly_downloads(item_reports: DataFrame) -> DataFrame:
    """Downloads and distinct items per item type, metric and month."""
    keys = ["item_type", "metric", "item_id"]
    lines = distinct_lines(item_reports, keep=[*keys, "report_year", *MONTH_COLUMNS])
    # An item's lines of a year become one row before they become months, so that each row counts an item once.
    years = lines.groupBy(*keys, "report_year").agg(*[F.sum(c).alias(c) for c in MONTH_COLUMNS])
    # Without a report year all cells belong to one month, which has no date.
    undated, first = F.col("report_year").isNull(), MONTH_COLUMNS[0]
    whole = F.when(F.coalesce(*MONTH_COLUMNS).isNotNull(), line_total())
    folded = {c: F.when(~undated, F.col(c)) for c in MONTH_COLUMNS} | {first: F.when(undated, whole).otherwise(F.col(first))}
    return month_cells(years.withColumns(folded), keys).groupBy("item_type", "metric", "month").agg(
        F.sum("downloads").cast("long").alias("downloads"),
        F.count("item_id").cast("long").alias("n_items"),
    )


def platform_year_totals(item_reports: DataFrame) -> DataFrame:
    """Yearly downloads per platform and metric from the cells and from the stated totals."""
    keys = ["platform", "report_year", "metric"]
    lines = distinct_lines(item_reports, keep=[*keys, "item_id", "period_total", line_total().alias("_total")])
    return lines.groupBy(*keys).agg(
        F.sum("_total").cast("long").alias("month_downloads"),
        F.sum("period_total").cast("long").alias("stated_total"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(F.col("period_total").isNull()).cast("long").alias("n_null_totals"),
        F.count_distinct("item_id").cast("long").alias("n_items"),
    )


def _metric_lines(item_reports: DataFrame, metric: str, keep: Sequence[str | Column] | None = None) -> DataFrame:
    chosen = item_reports.where((F.col("metric") == metric) & F.col("platform").isNotNull())
    return distinct_lines(chosen, keep=keep)


def platform_yoy_growth(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Year-over-year change of each platform's downloads of one metric."""
    yearly = (
        _metric_lines(item_reports, params.metric, ["platform", "report_year", line_total().alias("_total")])
        .groupBy("platform", "report_year")
        .agg(F.sum("_total").cast("long").alias("downloads"))
    )
    w = Window.partitionBy("platform").orderBy("report_year")
    prev_year = F.lag("report_year").over(w)
    prev = F.when(prev_year == F.col("report_year") - 1, F.lag("downloads").over(w))
    out = yearly.withColumn("previous", prev.cast("long"))
    growth = share(F.col("downloads") - F.col("previous"), F.col("previous"))
    return out.select("platform", "report_year", "downloads", "previous", growth.alias("growth"))


def rolling_year_downloads(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Trailing twelve-month downloads per platform for every reported month.

    Each platform gets every month of the reported span (absent months are
    0), looked up in its own monthly totals; the trailing sum is a row frame
    over that dense monthly table. The lines are read once.
    """
    start, end = first_month(params), params.observed_through
    lines = _metric_lines(item_reports, params.metric, ["platform", "report_year", *MONTH_COLUMNS])
    totals = month_totals(lines, ["platform"], keep_empty=True)
    # A platform has at most one entry a month, so this list is short.
    known = totals.groupBy("platform").agg(F.map_from_entries(F.collect_list(F.struct("month", "downloads"))).alias("_known"))
    span = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    monthly = known.select("platform", "_known", F.explode(span).alias("month")).select(
        "platform", "month", F.coalesce(F.col("_known")[F.col("month")], F.lit(0)).cast("long").alias("downloads")
    )
    w = Window.partitionBy("platform").orderBy("month").rowsBetween(-(params.horizon - 1), Window.currentRow)
    full_from = F.add_months(F.lit(start), params.horizon - 1)
    return monthly.select(
        "platform",
        "month",
        "downloads",
        F.sum("downloads").over(w).cast("long").alias("trailing_12"),
        (F.col("month") >= full_from).alias("full_window"),
    )


def metric_ratio_by_platform(item_reports: DataFrame) -> DataFrame:
    """Ratio of total to unique item requests per platform and report year."""
    lines = distinct_lines(item_reports.where(F.col("metric").isin(UNIQUE_REQUESTS, TOTAL_REQUESTS)))
    t = line_total()
    sums = lines.groupBy("platform", "report_year").agg(
        F.sum(F.when(F.col("metric") == UNIQUE_REQUESTS, t).otherwise(0)).cast("long").alias("unique_requests"),
        F.sum(F.when(F.col("metric") == TOTAL_REQUESTS, t).otherwise(0)).cast("long").alias("total_requests"),
    )
    return sums.withColumn("ratio", share(F.col("total_requests"), F.col("unique_requests")))


def downloads_by_publication_age(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Downloads by years between publication and download, per item type."""
    lines = distinct_lines(item_reports.where(F.col("metric") == params.metric))
    aged = lines.withColumn("_year", four_digit_year("publication_year")).where(F.col("_year").isNotNull())
    aged = aged.withColumn("age", (F.col("report_year") - F.col("_year")).cast("int"))
    return aged.groupBy("item_type", "age").agg(
        F.sum(line_total()).cast("long").alias("downloads"),
        F.count_distinct("item_id").cast("long").alias("n_items"),
    )


def first_download_cohorts(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Items grouped by first download month, with their activity in later months.

    One row per platform, cohort and month offset up to ``observed_through``,
    including offsets in which no item of the cohort was active.
    """
    chosen = item_reports.where(
        (F.col("metric") == params.metric) & F.col("platform").isNotNull() & F.col("item_id").isNotNull()
    )
    lines = distinct_lines(chosen, keep=["platform", "item_id", "report_year", *MONTH_COLUMNS])
    monthly = month_totals(lines, ["platform", "item_id"], keep_empty=True, together=True, counted=False)
    monthly = monthly.where(F.col("month") <= F.lit(params.observed_through))
    cohort = F.min(F.when(F.col("downloads") > 0, F.col("month"))).over(Window.partitionBy("platform", "item_id"))
    tagged = monthly.withColumn("cohort", cohort).where(F.col("cohort").isNotNull())
    since = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    activity = (
        tagged.where((F.col("downloads") > 0) & (F.col("month") >= F.col("cohort")))
        .groupBy("platform", "cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("long").alias("active"), F.sum("downloads").cast("long").alias("downloads"))
    )
    # Every item is active in its cohort month, so the cohort size is the activity at
    # offset 0. Each row also stands for the offsets without activity that follow it.
    of_cohort = Window.partitionBy("platform", "cohort")
    following = F.lead("months_since").over(of_cohort.orderBy("months_since")) - 1
    span = F.months_between(F.lit(params.observed_through), F.col("cohort")).cast("int")
    rows = activity.select(
        "*",
        F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(of_cohort).alias("cohort_size"),
        F.coalesce(following, span).alias("_until"),
    )
    filled = rows.withColumn("_offset", F.explode(F.sequence("months_since", "_until")))
    own = F.col("_offset") == F.col("months_since")
    return filled.select(
        "platform",
        "cohort",
        F.col("_offset").alias("months_since"),
        "cohort_size",
        F.when(own, F.col("active")).otherwise(0).cast("long").alias("active"),
        F.when(own, F.col("downloads")).otherwise(0).cast("long").alias("downloads"),
    )


def country_year_totals(country_rows: DataFrame) -> DataFrame:
    """Downloads per country, report year and metric, with the country's share of the year."""
    sums = country_rows.groupBy("country", "report_year", "metric").agg(
        F.sum("period_total").cast("long").alias("downloads"),
        F.count_if(F.col("period_total").isNull()).cast("long").alias("n_null"),
    )
    total = F.sum("downloads").over(Window.partitionBy("report_year", "metric"))
    return sums.withColumn("share", share(F.col("downloads"), total))


def platform_country_concentration(country_rows: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """How concentrated each platform's yearly downloads are on few countries.

    ``hhi`` is the sum of squared country shares, computed as the sum of
    squared downloads over the squared total in one aggregate.
    """
    kept = country_rows.where(
        (F.col("metric") == params.metric) & F.col("period_total").isNotNull() & F.col("country").isNotNull()
    )
    per_country = kept.groupBy("platform", "report_year", "country").agg(F.sum("period_total").alias("d"))
    agg = per_country.groupBy("platform", "report_year").agg(
        F.sum("d").cast("long").alias("total"),
        F.count_if(F.col("d") > 0).cast("long").alias("n_countries"),
        F.min_by("country", F.struct((-F.col("d")).alias("neg"), F.col("country").alias("c"))).alias("top_country"),
        F.max("d").alias("_top"),
        F.sum(F.col("d").cast("double") * F.col("d").cast("double")).alias("_sq"),
    )
    agg = agg.where(F.col("total") > 0)
    t = F.col("total").cast("double")
    return agg.select(
        "platform",
        "report_year",
        "total",
        "n_countries",
        "top_country",
        (F.col("_top").cast("double") / t).alias("top_share"),
        (F.col("_sq") / (t * t)).alias("hhi"),
    )
