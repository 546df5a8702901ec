"""First-year download scores and monthly series of items.

An item's score is its downloads in the ``horizon`` months that start with its
first month of downloads, so that items listed at different times compare on an
equal footing. Idle months inside the window count as zero. Items never
downloaded, or whose window ends after the last reported month, get no score.

The usage stays long and sparse: line cells are unpivoted (no shuffle), summed
per item and month (one shuffle with a map-side partial sum), and the first
month is a window minimum over the item (one more shuffle). The final per-item
sum reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, ITEM_KEY, MONTH_COLUMNS, Params
from usagelens.functions.columns import month_start, share
from usagelens.operators.joins import attach, keep_keys
from usagelens.operators.reshape import month_totals
from usagelens.plans.merged import merged_items, month_labels

ITEM = ("platform", "item_type", "item_id")


def scoring_lines(lines: DataFrame, peers: DataFrame, params: Params = DEFAULTS, small_peers: bool = False) -> DataFrame:
    """Lines of the scoring metric on peer platforms that carry an item id.

    ``small_peers`` broadcasts the cohort (see ``keep_keys``).
    """
    chosen = lines.where((F.col("metric") == params.metric) & F.col("item_id").isNotNull())
    return keep_keys(chosen, peers, ["platform"], broadcast=small_peers)


def item_months(lines: DataFrame, by: tuple[str, ...] = ITEM) -> DataFrame:
    """Downloads per item and month, summed over the item's lines.

    A month that only empty cells cover has NULL downloads. ``by`` names the
    columns that tell items apart. Columns: those of ``by``, month, downloads.
    """
    return month_totals(lines, by, keep_empty=True, together=True, counted=False)


def first_year_scores(months: DataFrame, params: Params = DEFAULTS, by: tuple[str, ...] = ITEM) -> DataFrame:
    """Score of each item over its first ``horizon`` months of use.

    ``months`` has one row per item and month (see ``item_months``). Columns:
    those of ``by``, first_month, end_month, score.
    """
    w = Window.partitionBy(*by)
    first = F.min(F.when(F.col("downloads") > 0, F.col("month"))).over(w)
    window_end = F.add_months(F.col("first_month"), params.horizon - 1)
    in_window = (
        months.withColumn("first_month", first)
        .where(F.col("first_month").isNotNull())
        .where((F.col("month") >= F.col("first_month")) & (F.col("month") <= window_end))
    )
    scores = in_window.groupBy(*by, "first_month").agg(F.sum(F.coalesce("downloads", F.lit(0))).alias("score"))
    return (
        scores.withColumn("end_month", window_end)
        .where(F.col("end_month") <= F.lit(params.observed_through))
        .select(*by, "first_month", "end_month", F.col("score").cast("long").alias("score"))
    )


def scores_by_publication_year(lines: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """First-year scores taken separately from the lines of each publication year.

    An item whose lines state two publication years is scored in each.
    """
    by = ("publication_year", *ITEM)
    months = item_months(lines.withColumn("publication_year", F.trim("publication_year")), by)
    return first_year_scores(months, params, by)


def monthly_series(months: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Dense monthly series with a running total for each item.

    Every month from the item's first reported month through
    ``observed_through`` is present; months no line covers have NULL downloads
    and repeat the running total. Gaps are filled per row with a generator
    after one sort per item, so no join against a calendar is needed.
    """
    w = Window.partitionBy(*ITEM).orderBy("month")
    ordered = (
        months.where(F.col("month") <= F.lit(params.observed_through))
        .withColumn(
            "running_total",
            F.sum(F.coalesce("downloads", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("_next", F.lead("month").over(w))
    )
    fill_to = F.coalesce(F.add_months(F.col("_next"), -1), F.lit(params.observed_through))
    filled = ordered.withColumn("_m", F.explode(F.sequence(F.col("month"), fill_to, F.expr("INTERVAL 1 MONTH"))))
    return filled.select(
        *ITEM,
        F.col("_m").alias("month"),
        F.when(F.col("_m") == F.col("month"), F.col("downloads")).cast("long").alias("downloads"),
        F.col("running_total").cast("long").alias("running_total"),
    )


def first_period_by_rows(lines: DataFrame, peers: DataFrame, params: Params = DEFAULTS, small_peers: bool = False) -> DataFrame:
    """First-year score counted by merged rows, as a plain script would.

    Every distinct item key (the item columns including the metric, all metrics
    kept) is a merged row with a cell for every month of every report year,
    as when the yearly reports are joined in full; cells of years the key does
    not appear in are empty, and empty cells are 0 in the running total. Rows of one item id are ordered by month, then by
    the key's first report year, then by the key columns. Rows before the
    running total reaches 1 are dropped, and the ``horizon``-th remaining row
    gives the score. When an id has several keys this row lies earlier than
    the ``horizon``-th month. Items with a NULL id are left out.

    Columns: item_id, platform, item_type, metric, end_month, score, n_keys.
    """
    on_peers = keep_keys(lines.where(F.col("item_id").isNotNull()), peers, ["platform"], broadcast=small_peers)
    merged = merged_items(on_peers, params)
    # A key stays one row with its months side by side: as rows of their own they would take many times the memory to sort.
    months = {
        dt.date(year, j, 1): label
        for year in params.report_years
        for j, label in enumerate(month_labels(year), start=1)
        if dt.date(year, j, 1) <= params.observed_through
    }
    dates = sorted(months)
    names = ["item_id", "platform", "item_type", "metric"]
    by_id = Window.partitionBy("item_id")
    # Titles and authors order the keys of an id once; from here on rows carry the key's number.
    order = [F.col("first_report_year"), *[F.col(c).asc_nulls_first() for c in ("platform", *ITEM_KEY)]]
    downloads = [F.coalesce(F.col(months[d]), F.lit(0)) for d in dates]
    totals = _row_totals(downloads, by_id, by_id.orderBy(*order))
    numbered = merged.select(*names, F.row_number().over(by_id.orderBy(*order)).alias("key_number"), F.count(F.lit(1)).over(by_id).alias("n_keys"), totals.alias("totals"))
    started = [F.when(F.get("totals", F.lit(i)) >= 1, 1).otherwise(0) for i in range(len(dates))]
    ordinals = _row_totals(started, by_id, by_id.orderBy("key_number"))
    counted = numbered.select(*names, "n_keys", "totals", ordinals.alias("ordinals"))
    cells = F.arrays_zip(F.array(*[F.lit(d) for d in dates]).alias("end_month"), F.col("totals").alias("score"), F.col("ordinals").alias("ordinal"))
    reached = F.filter(cells, lambda x: (x["score"] >= 1) & (x["ordinal"] == params.horizon))
    return counted.select(*names, F.inline(reached), "n_keys").select(*names, "end_month", "score", "n_keys")


def _row_totals(months: Sequence[Column], group: WindowSpec, ordered: WindowSpec) -> Column:
    """Running totals over a group's cells, month by month and within a month in the order of rows, as an array by month.

    ``months`` are a row's values in order of time. A cell's total is that of all rows in
    earlier months and of the rows up to its own in its month.
    """
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_group = F.array(*[F.sum(value).over(group) for value in months])
    of_month = F.array(*[F.sum(value).over(so_far) for value in months])
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
    add = lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.array_append(a["before"], a["sum"]).alias("before"))
    return F.zip_with(of_month, F.aggregate(of_group, none, add)["before"], lambda x, y: x + y)


def score_unit_differences(by_months: DataFrame, by_rows: DataFrame) -> DataFrame:
    """Items whose score by months and score by merged rows disagree.

    ``by_months`` comes from ``first_year_scores`` and ``by_rows`` from
    ``first_period_by_rows``. They are matched on platform, item type and id
    (NULL-safe) with a full join, so an item scored by one unit only is
    listed too; items where both scores and end months agree are left out.
    Repeated ids (edited titles, late DOIs, a second metric) are the usual
    cause. Columns: platform, item_type, item_id, months_score, months_end,
    rows_score, rows_end, n_keys.
    """
    m = by_months.select(
        F.col("platform").alias("_mp"),
        F.col("item_type").alias("_mt"),
        F.col("item_id").alias("_mi"),
        F.col("score").alias("months_score"),
        F.col("end_month").alias("months_end"),
    )
    r = by_rows.select(
        F.col("platform").alias("_rp"),
        F.col("item_type").alias("_rt"),
        F.col("item_id").alias("_ri"),
        F.col("score").alias("rows_score"),
        F.col("end_month").alias("rows_end"),
        "n_keys",
    )
    on = [F.col("_mi") == F.col("_ri"), F.col("_mp").eqNullSafe(F.col("_rp")), F.col("_mt").eqNullSafe(F.col("_rt"))]
    joined = m.join(r, on, "full")
    same = F.col("months_score").eqNullSafe(F.col("rows_score")) & F.col("months_end").eqNullSafe(F.col("rows_end"))
    return joined.where(~same).select(
        F.coalesce("_mp", "_rp").alias("platform"),
        F.when(F.col("_mi").isNotNull(), F.col("_mt")).otherwise(F.col("_rt")).alias("item_type"),
        F.coalesce("_mi", "_ri").alias("item_id"),
        "months_score",
        "months_end",
        "rows_score",
        "rows_end",
        "n_keys",
    )


def scoring_attrition(lines: DataFrame, peers: DataFrame, params: Params = DEFAULTS, small_peers: bool = False) -> DataFrame:
    """Why listed items of the peer platforms get no first-year score, counted per platform.

    ``lines`` are the distinct lines of the chosen publication years, ``peers`` the cohort.
    Each item is in one of four counts: no line of the scoring metric, such lines but no
    month with downloads, a first year that ends after the last reported month, or scored.
    """
    listed = keep_keys(lines, peers, ["platform"], broadcast=small_peers)
    scoring = F.col("metric") == params.metric
    named = listed.where("item_id IS NOT NULL").withColumn("scoring", F.coalesce(scoring, F.lit(False)))
    sums = [F.sum(F.when(F.col("scoring"), F.col(c))).alias(c) for c in MONTH_COLUMNS]
    years = named.groupBy(*ITEM, "report_year").agg(F.max("scoring").alias("scoring"), *sums)
    used = [F.when(F.col(c) > 0, month_start("report_year", j)) for j, c in enumerate(MONTH_COLUMNS, start=1)]
    items = years.groupBy(*ITEM).agg(F.max("scoring").alias("scoring"), F.min(F.least(*used)).alias("first_month"))
    ends = F.add_months("first_month", params.horizon - 1)
    state = F.when(~F.col("scoring"), "n_other_metric").when(F.col("first_month").isNull(), "n_never_downloaded")
    state = state.when(ends > F.lit(params.observed_through), "n_too_recent").otherwise("n_scored")
    states = ("n_other_metric", "n_never_downloaded", "n_too_recent", "n_scored")
    counted = items.withColumn("state", state).groupBy(F.col("platform").alias("_p")).agg(
        F.count(F.lit(1)).alias("n_items"), *[F.count_if(F.col("state") == s).alias(s) for s in states]
    )
    unnamed = listed.where("item_id IS NULL").groupBy(F.col("platform").alias("_q")).agg(F.count(F.lit(1)).alias("n_lines_without_id"))
    out = peers.select("platform").join(counted, F.col("platform") == F.col("_p"), "left").join(unnamed, F.col("platform") == F.col("_q"), "left")
    return out.select("platform", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_items", *states, "n_lines_without_id")])


def projected_scores(
    months: DataFrame, params: Params = DEFAULTS, step: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """First-year downloads to expect of items that are too recent to be scored.

    ``months`` has one row per item and month (see ``item_months``). An item's downloads so
    far are multiplied by how much the scored items of its type gained from the same number
    of months to the whole first year; a type without scored items takes all of them.
    ``step`` may store the items' first years, which are read three times.
    Columns: platform, item_type, item_id, first_month, months_seen, downloads_so_far,
    basis_items, factor, projected.
    """
    first = F.min(F.when(F.col("downloads") > 0, F.col("month"))).over(Window.partitionBy(*ITEM))
    last = F.lit(params.observed_through)
    started = months.withColumn("first_month", first).where((F.col("month") >= F.col("first_month")) & (F.col("month") <= last))
    since = lambda end: (12 * (F.year(end) - F.year("first_month")) + F.month(end) - F.month("first_month") + 1).cast("int")
    used = started.select(*ITEM, "first_month", since(F.col("month")).alias("nth"), since(last).alias("months_seen"), F.coalesce("downloads", F.lit(0)).alias("n"))
    used = step(used.where(F.col("nth") <= params.horizon))

    # How many downloads scored items had after each number of months: a few rows per type.
    scored = used.where(F.col("months_seen") >= params.horizon)
    gained = scored.groupBy("item_type", "nth").agg(F.sum("n").alias("n"), F.count_if(F.col("nth") == 1).alias("items"))
    of_type = gained.groupBy("item_type").agg(F.collect_list(F.struct("nth", "n")).alias("by_month"), F.sum("items").alias("basis_items"))
    overall = gained.groupBy("nth").agg(F.sum("n").alias("n"), F.sum("items").alias("items"))
    overall = overall.agg(F.collect_list(F.struct("nth", "n")).alias("all_months"), F.coalesce(F.sum("items"), F.lit(0)).alias("all_items"))

    recent = used.where(F.col("months_seen") < params.horizon).groupBy(*ITEM, "first_month", "months_seen").agg(F.sum("n").alias("downloads_so_far"))
    # One row for all items, so that it can go to every task.
    (whole,) = overall.collect()
    fallback = F.array(*[F.struct(F.lit(r["nth"]).alias("nth"), F.lit(r["n"]).cast("long").alias("n")) for r in whole["all_months"]])
    based = attach(recent, of_type, ["item_type"], how="left")
    by_month = F.coalesce("by_month", fallback) if whole["all_months"] else F.col("by_month")
    total = lambda kept: F.aggregate(F.filter(by_month, kept), F.lit(0).cast("long"), lambda a, x: a + x["n"])
    factor = share(total(lambda x: F.lit(True)), total(lambda x: x["nth"] <= F.col("months_seen")))
    return based.withColumn("factor", factor).select(
        *ITEM,
        "first_month",
        "months_seen",
        F.col("downloads_so_far").cast("long").alias("downloads_so_far"),
        F.coalesce("basis_items", F.lit(whole["all_items"])).cast("long").alias("basis_items"),
        "factor",
        (F.col("downloads_so_far") * F.col("factor")).alias("projected"),
    )
