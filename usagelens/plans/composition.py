"""What mix of item types platforms hold.

The commonest item types are chosen over all peer platforms; the type mix is
then shown for the reported platforms only, each platform's total taken over
the common types alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, Params
from usagelens.functions.columns import share
from usagelens.operators.joins import keep_keys
from usagelens.operators.ranking import share_of_group, top_k_with_ties


def common_item_types(scores: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Item types with the most scored items, ranked with ties (1, 1, 3)."""
    counts = scores.groupBy("item_type").agg(F.count(F.lit(1)).cast("long").alias("n_items"))
    return top_k_with_ties(counts, "n_items", params.top_types, rank_name="type_rank").select(
        "item_type", "n_items", F.col("type_rank").cast("int").alias("type_rank")
    )


def platform_type_mix(
    scores: DataFrame, reported: DataFrame, common: DataFrame, params: Params = DEFAULTS, small_reported: bool = False
) -> DataFrame:
    """Count and share of each common type among a reported platform's scored items.

    ``small_reported`` broadcasts the reported cohort (see ``keep_keys``).
    """
    kept = keep_keys(scores, reported, ["platform"], broadcast=small_reported)
    kept = keep_keys(kept, common, ["item_type"], null_safe=True)
    counts = kept.groupBy("platform", "item_type").agg(F.count(F.lit(1)).cast("long").alias("n_items"))
    w = Window.partitionBy("platform")
    return counts.select(
        "platform",
        "item_type",
        "n_items",
        F.sum("n_items").over(w).cast("long").alias("n_total"),
    ).withColumn("share", share(F.col("n_items"), F.col("n_total")))


def type_mix_order(mix: DataFrame) -> DataFrame:
    """Presentation order of the common types by their mean share, ascending."""
    means = mix.groupBy("item_type").agg(F.avg("share").alias("mean_share"))
    order = Window.orderBy(F.col("mean_share").asc(), F.col("item_type").asc_nulls_last())
    return means.select("item_type", "mean_share", F.row_number().over(order).cast("int").alias("type_order"))


def item_type_composition(item_reports: DataFrame) -> DataFrame:
    """Distinct items per platform and item type, with their share of the platform.

    An item listed under two types counts in both.
    """
    ids = item_reports.where(F.col("item_id").isNotNull())
    counts = ids.groupBy("platform", "item_type").agg(F.count_distinct("item_id").cast("long").alias("n_items"))
    return share_of_group(counts, "n_items", ["platform"]).select("platform", "item_type", "n_items", "share")


def comparable_platforms(mix: DataFrame) -> DataFrame:
    """Size ratio and mix distance of every ordered pair of platforms in a type mix.

    The distance is half the summed differences of the shares: 0 for equal mixes, 1 for
    platforms without a common type. It is taken from whole numbers, as one less the part
    of both mixes that overlaps, so only types that both have are paired; an entry without
    items under a key that all share makes sure that every two platforms meet.
    """
    count = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(18,0)")
    present = mix.select("platform", "item_type", F.lit(True).alias("typed"), count("n_items").alias("n"), "n_total")
    shared = mix.select("platform", F.lit(None).cast("string").alias("item_type"), F.lit(False).alias("typed"), count(F.lit(0)).alias("n"), "n_total").distinct()
    a = present.union(shared)
    b = a.toDF("other", "other_type", "other_typed", "other_n", "other_total")
    met = a.join(b, (F.col("typed") == F.col("other_typed")) & F.col("item_type").eqNullSafe(F.col("other_type"))).where("platform != other")
    overlap = F.sum(F.least(F.col("n") * count("other_total"), F.col("other_n") * count("n_total")))
    pairs = met.groupBy("platform", "other", "n_total", "other_total").agg(overlap.alias("overlap"))
    whole = count("n_total") * count("other_total")
    return pairs.select(
        "platform",
        "other",
        "n_total",
        "other_total",
        share(F.col("other_total"), F.col("n_total")).alias("size_ratio"),
        share(whole - F.col("overlap"), whole).alias("mix_distance"),
    )


def chart_numbers(bands: DataFrame, mix: DataFrame, countries: DataFrame) -> DataFrame:
    """The numbers of the four charts in one long table: result, subject, category and value."""
    row = lambda df, result, subject, category, value: df.select(
        F.lit(result).alias("result"), F.col(subject).alias("subject"), F.col(category).alias("category"), F.col(value).cast("double").alias("value")
    )
    out = row(bands, "tier bands", "platform", "band", "share")
    out = out.union(row(mix, "type counts", "platform", "item_type", "n_items"))
    out = out.union(row(mix, "type shares", "platform", "item_type", "share"))
    return out.union(row(countries, "origins", "segment", "country", "share"))
