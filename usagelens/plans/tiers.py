"""Type-normalised tiers of first-year scores and platform scorecards.

Scores are compared only with scores of the same item type: an item is in the
top 50, 25 or 10 % of its type when its score is at least the type's median,
75th or 90th percentile (exact, linearly interpolated). Thresholds are one
aggregate per type whose buffer grows with the number of distinct scores, not
with the number of items; the small threshold table is then joined back to
the items (broadcast when Spark's size check allows), so no item type is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, Params
from usagelens.functions.columns import share
from usagelens.operators.joins import attach, keep_keys
from usagelens.operators.ranking import top_k_with_ties

PROBS = (0.5, 0.75, 0.9)
BANDS = ("top10", "top10_25", "top25_50", "below_median")


def type_thresholds(scores: DataFrame, by: tuple[str, ...] = ("item_type",)) -> DataFrame:
    """Exact median, 75th and 90th percentile and item count per item type, or per group of ``by``."""
    q = F.percentile(F.col("score").cast("double"), list(PROBS))
    return (
        scores.groupBy(*by)
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_items"))
        .select(
            *by,
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p75"),
            F.col("_q")[2].cast("double").alias("p90"),
            F.col("n_items").cast("long").alias("n_items"),
        )
    )


def approx_type_thresholds(scores: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate percentiles per type from a mergeable quantile sketch.

    Each returned value is a score of the type whose rank lies within
    ``relative_error`` times the item count of the exact rank. The sketch is
    ten times finer than the bound asks for; counts are exact.
    """
    accuracy = max(100, int(round(10 / relative_error)))
    q = F.percentile_approx(F.col("score"), list(PROBS), accuracy)
    return (
        scores.groupBy("item_type")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_items"))
        .select(
            "item_type",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p75"),
            F.col("_q")[2].cast("double").alias("p90"),
            F.col("n_items").cast("long").alias("n_items"),
        )
    )


def tier_flags(
    scores: DataFrame, thresholds: DataFrame, params: Params = DEFAULTS, by: tuple[str, ...] = ("item_type",)
) -> DataFrame:
    """Each scored item with the thresholds of its type (its group of ``by``) and its three tier flags."""
    flagged = attach(scores, thresholds.drop("n_items"), list(by))
    return flagged.select(
        *[c for c in by if c != "item_type"],
        "platform",
        "item_type",
        "item_id",
        "score",
        "p50",
        "p75",
        "p90",
        (F.col("score") >= F.col("p90")).cast("int").alias("top10"),
        (F.col("score") >= F.col("p75")).cast("int").alias("top25"),
        (F.col("score") >= F.col("p50")).cast("int").alias("top50"),
    )


def _tier_counts(flags: DataFrame, by: list[str]) -> DataFrame:
    counted = flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("top10").cast("long").alias("n_top10"),
        F.sum("top25").cast("long").alias("n_top25"),
        F.sum("top50").cast("long").alias("n_top50"),
    )
    return counted.select(
        *by,
        F.col("n_items").cast("long").alias("n_items"),
        "n_top10",
        "n_top25",
        "n_top50",
        *[share(F.col(f"n_top{t}"), F.col("n_items")).alias(f"share_top{t}") for t in (10, 25, 50)],
    )


def platform_scorecard(flags: DataFrame) -> DataFrame:
    """Per platform: scored items, items in each tier and the tier shares."""
    return _tier_counts(flags, ["platform"])


def platform_tiers_by_type(flags: DataFrame) -> DataFrame:
    """The scorecard broken down by item type."""
    return _tier_counts(flags, ["platform", "item_type"])


def scorecard_by_publication_year(flags: DataFrame) -> DataFrame:
    """The scorecard of each publication year, with platforms ranked by their top-10 share (1, 1, 3)."""
    rank = F.rank().over(Window.partitionBy("publication_year").orderBy(F.desc("share_top10")))
    return _tier_counts(flags, ["publication_year", "platform"]).withColumn("top10_rank", rank)


def threshold_drift(thresholds: DataFrame) -> DataFrame:
    """Median and 90th percentile per type and publication year, over those of the year before.

    A ratio is NULL when the year before has no scored item of the type or a value of 0.
    """
    w = Window.partitionBy("item_type").orderBy("publication_year")
    follows = F.lag("publication_year").over(w).cast("int") == F.col("publication_year").cast("int") - 1
    ratio = lambda p: share(F.col(p), F.when(follows, F.lag(p).over(w))).alias(f"{p}_ratio")
    return thresholds.select("item_type", "publication_year", "n_items", "p50", "p90", ratio("p50"), ratio("p90"))


def focus_type_gap(flags: DataFrame, common: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Tier shares of each focus platform and of all peers together, per common item type.

    One aggregate per type counts both sides; a focus platform without items of
    a type has 0 items and NULL shares.
    """
    tops = ("top10", "top25", "top50")

    def focus(name: str) -> Column:
        own = F.col("platform") == name
        shares = [F.avg(F.when(own, F.col(t))).alias(f"focus_{t}") for t in tops]
        return F.struct(F.lit(name).alias("platform"), F.count_if(own).alias("focus_items"), *shares)

    names = dict.fromkeys((params.focus_a, params.focus_b))
    by_type = keep_keys(flags, common, ["item_type"], null_safe=True).groupBy("item_type").agg(
        F.count(F.lit(1)).alias("peer_items"),
        *[F.avg(t).alias(f"peer_{t}") for t in tops],
        F.array(*[focus(n) for n in names]).alias("_focus"),
    )
    return by_type.withColumn("_f", F.explode("_focus")).select(
        "_f.platform",
        "item_type",
        "_f.focus_items",
        "peer_items",
        *[f"_f.focus_{t}" for t in tops],
        *[f"peer_{t}" for t in tops],
        *[(F.col(f"_f.focus_{t}") - F.col(f"peer_{t}")).alias(f"gap_{t}") for t in tops],
    )


def tier_bands(scorecard: DataFrame, params: Params = DEFAULTS, tolerance: float = 1e-9) -> DataFrame:
    """Four disjoint tier bands per reported platform, in long form.

    ``totals_one`` checks that the four shares add up to 1 within ``tolerance``.
    """
    reported = scorecard.where(F.col("n_items") > params.scored_over)
    wide = reported.select(
        "platform",
        "share_top10",
        F.col("share_top10").alias("top10"),
        (F.col("share_top25") - F.col("share_top10")).alias("top10_25"),
        (F.col("share_top50") - F.col("share_top25")).alias("top25_50"),
        (F.lit(1.0) - F.col("share_top50")).alias("below_median"),
    )
    total = F.col("top10") + F.col("top10_25") + F.col("top25_50") + F.col("below_median")
    wide = wide.withColumn("totals_one", F.abs(total - F.lit(1.0)) <= F.lit(tolerance))
    long = wide.unpivot(["platform", "share_top10", "totals_one"], list(BANDS), "band", "share")
    order = F.array_position(F.array(*[F.lit(b) for b in BANDS]), F.col("band")).cast("int")
    return long.select(
        "platform",
        "band",
        order.alias("band_order"),
        F.col("share").cast("double").alias("share"),
        "share_top10",
        "totals_one",
    )


def band_stack_bounds(bands: DataFrame) -> DataFrame:
    """Lower and upper bound of each band when a platform's bands are stacked.

    Bands stack from the top tier down; the last upper bound is 1.
    """
    w = Window.partitionBy("platform").orderBy("band_order").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("share").over(w), F.lit(0.0))
    return bands.withColumn("lower", lower).select(
        "platform", "band", "share", "lower", (F.col("lower") + F.col("share")).alias("upper")
    )


def top_items(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring items of each platform, ties kept."""
    return top_k_with_ties(scores, "score", k, ["platform"], rank_name="item_rank").select(
        "platform", "item_type", "item_id", "score", "item_rank"
    )


def score_percentile_rank(scores: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Percentile rank of each score within its item type.

    ``pct_rank`` is the number of smaller scores of the type over ``n - 1``.
    Instead of sorting a whole type in one task, scores are first counted per
    type and value; the running count runs over that small table, which is
    joined back to the items on type and score.
    """
    counts = scores.groupBy("item_type", "score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("item_type").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        "item_type",
        "score",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy("item_type")).alias("_total"),
    )
    ranked = ranked.select(
        "item_type",
        "score",
        F.when(F.col("_total") <= 1, F.lit(0.0))
        .otherwise(F.col("_below").cast("double") / (F.col("_total") - 1).cast("double"))
        .alias("pct_rank"),
    )
    joined = attach(scores, ranked, ["item_type", "score"])
    return joined.select("platform", "item_type", "item_id", "score", "pct_rank")


def author_reach(flags: DataFrame, lines: DataFrame) -> DataFrame:
    """Per platform and author: scored items, the sum of their scores, and how many are in the top tenth of their type.

    ``lines`` are those that the scores were made from; an item's authors are all names in
    any of them, separated by semicolons. Names are compared as written, but for white
    space around them. An item counts in full for each author.
    """
    item = ["platform", "item_type", "item_id"]
    texts = lines.select(*item, "authors").distinct()
    names = texts.select(*item, F.explode(F.split("authors", ";")).alias("author"))
    names = names.withColumn("author", F.btrim("author", F.lit(" \t\n\x0b\f\r"))).where("author != ''").distinct()
    named = attach(names, flags.select(*item, "score", "top10"), item)
    return named.groupBy("platform", "author").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("score").cast("long").alias("downloads"), F.sum("top10").cast("long").alias("n_top10")
    )
