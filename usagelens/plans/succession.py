"""Items that remain once merged and withdrawn ids are followed to their end.

Platforms merge an item id into another one, which may be merged again later. Each id
keeps a pointer to where it leads; in every round all pointers move to where their target
points, so chains of dozens of ids are followed in a few rounds, however they are logged.
A round that finishes no further id leaves only those that lead into a circle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, Params
from usagelens.operators.dedup import distinct_lines
from usagelens.operators.joins import attach
from usagelens.plans.trends import line_total

ID = ("platform", "item_id")


def counting_changes(changes: DataFrame) -> DataFrame:
    """The latest valid change of each id: withdrawn, or merged into a named id. Columns: platform, item_id, into_id (NULL if withdrawn)."""
    valid = changes.where((F.col("change") == "withdrawn") | ((F.col("change") == "merged") & F.col("into_id").isNotNull()))
    into = F.when(F.col("change") == "merged", F.col("into_id"))
    latest = F.max_by(F.struct(into.alias("into_id")), F.struct("changed_at", "change_id"))
    return valid.groupBy(*ID).agg(latest.alias("c")).select(*ID, "c.into_id")


def survivors(latest: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Where each merged id ends: platform, item_id, survivor and in_circle (then it survives as itself).

    ``step`` stores what a round returns.
    """
    merged = latest.where("into_id IS NOT NULL").select(*ID, F.col("into_id").alias("at"))
    targets = merged.select(F.col("platform").alias("_p"), F.col("item_id").alias("_i"))
    here = (F.col("platform") == F.col("_p")) & (F.col("at") == F.col("_i"))
    pointers = step(merged.join(targets, here, "left").select(*ID, "at", F.col("_i").isNull().alias("done")))
    left = pointers.where("NOT done").count()
    while left:
        ahead = pointers.select(F.col("platform").alias("_p"), F.col("item_id").alias("_i"), F.col("at").alias("_at"), F.col("done").alias("_done"))
        moved = pointers.where("NOT done").join(ahead, here).select(*ID, F.col("_at").alias("at"), F.col("_done").alias("done"))
        pointers = step(pointers.where("done").union(moved))
        before, left = left, pointers.where("NOT done").count()
        if left == before:
            break
    return pointers.select(*ID, F.when(F.col("done"), F.col("at")).otherwise(F.col("item_id")).alias("survivor"), (~F.col("done")).alias("in_circle"))


def surviving_items(item_reports: DataFrame, latest: DataFrame, ends: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One row per surviving item of any reported id, with all that was reported under its former ids."""
    named = item_reports.where("platform IS NOT NULL AND item_id IS NOT NULL")
    lines = distinct_lines(named, keep=[*ID, "report_year", "metric", line_total().alias("_total")])
    reported = lines.groupBy(*ID).agg(
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
        F.coalesce(F.sum(F.when(F.col("metric") == params.metric, F.col("_total"))), F.lit(0)).alias("downloads"),
    )
    led = attach(reported, ends, ID, null_safe=False, how="left").withColumn("survivor", F.coalesce("survivor", "item_id"))
    joined = led.groupBy("platform", "survivor").agg(
        F.sort_array(F.collect_set("item_id")).alias("reported_ids"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("downloads").cast("long").alias("downloads"),
        F.coalesce(F.bool_or("in_circle"), F.lit(False)).alias("in_circle"),
    )
    withdrawn = latest.where("into_id IS NULL").select("platform", F.col("item_id").alias("survivor"), F.lit(True).alias("withdrawn"))
    stated = attach(joined, withdrawn, ("platform", "survivor"), null_safe=False, how="left")
    status = F.when(F.col("in_circle"), "circle").when(F.col("withdrawn"), "withdrawn").otherwise("current")
    return stated.select("platform", F.col("survivor").alias("item_id"), status.alias("status"), "reported_ids", "first_year", "last_year", "downloads")
