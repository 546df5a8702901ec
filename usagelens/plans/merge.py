"""Incremental merge of delivered item files into a usage table.

Files are applied in delivery order (``delivered_at``, then ``file_id``). A
file sets the downloads of each (platform, item_id, metric, month) for which
it has a non-empty cell, summing its own distinct lines; the value of the
latest applied file wins and empty cells never overwrite. Because the result
only depends on which files were applied, one run per batch of files gives
the same table as one run over all of them.

The table is kept by year of the month. A run reads and rewrites only the years
that its files report; the other years stay in the versions that wrote them last.
Each run writes a new committed version holding its years and the list of applied
files; a run that fails midway leaves no committed version, so the table stays as
it was and the next run redoes the same files.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.config import MONTH_COLUMNS
from usagelens.operators.dedup import distinct_lines
from usagelens.operators.reshape import month_totals
from usagelens.sources.tables import commit_version, latest_partitions, latest_version, new_version_dir

KEY = ("platform", "item_id", "metric", "month")
STATE_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
APPLIED_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())])


def file_values(item_reports: DataFrame, files: DataFrame) -> DataFrame:
    """The values each file sets: per file and key, the sum of its distinct lines' cells.

    All files' values of an item come to one task, so that the latest can be chosen there.
    """
    keys = ["platform", "item_id", "metric", "file_id", "delivered_at"]
    delivered = item_reports.where(F.col("item_id").isNotNull()).join(files, "file_id")
    lines = distinct_lines(delivered, exclude=(), keep=[*keys, "report_year", *MONTH_COLUMNS])
    return month_totals(lines, keys, together=KEY[:3], counted=False)


def apply_files(state: DataFrame, values: DataFrame) -> DataFrame:
    """Keep, per key, the value of the latest delivered file among state and new values."""
    both = state.unionByName(values.select(*STATE_SCHEMA.fieldNames()))
    order = F.struct(F.col("delivered_at"), F.col("file_id"))
    latest = F.max_by(F.struct("downloads", "file_id", "delivered_at"), order)
    return both.groupBy(*KEY).agg(latest.alias("_v")).select(*KEY, "_v.downloads", "_v.file_id", "_v.delivered_at")


def usage_table(spark: SparkSession, state_dir: str, years: Collection[int] | None = None) -> DataFrame:
    """The merged table as of the last complete run, or only the given years of it."""
    folders = latest_partitions(spark, state_dir, "usage", "year")
    chosen = [path for year, path in sorted(folders.items()) if years is None or int(year) in years]
    return spark.read.schema(STATE_SCHEMA).parquet(*chosen) if chosen else spark.createDataFrame([], STATE_SCHEMA).limit(0)


def applied_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The files that complete runs have applied."""
    version = latest_version(spark, state_dir)
    return spark.read.parquet(f"{version}/applied") if version else spark.createDataFrame([], APPLIED_SCHEMA)


def merge_run(
    spark: SparkSession, item_reports: DataFrame, report_files: DataFrame, state_dir: str, max_files: int | None = None
) -> int:
    """Apply up to ``max_files`` pending item files in delivery order; returns how many were applied."""
    applied = applied_files(spark, state_dir)
    items_files = report_files.where(F.col("report_kind") == "items").select("file_id", "delivered_at")
    pending = items_files.join(applied.select("file_id"), "file_id", "left_anti").orderBy("delivered_at", "file_id")
    if max_files is not None:
        pending = pending.limit(max_files)
    batch = pending.collect() if max_files is not None else None
    if batch is not None:
        if not batch:
            return 0
        pending = spark.createDataFrame(batch, APPLIED_SCHEMA)
    n = pending.count() if batch is None else len(batch)
    if n == 0:
        return 0
    # A handful of years, however many lines there are.
    reported = item_reports.join(pending, "file_id", "left_semi").select("report_year").distinct().collect()
    state = usage_table(spark, state_dir, {r.report_year for r in reported})
    merged = apply_files(state, file_values(item_reports, pending))
    version = new_version_dir(state_dir)
    merged.withColumn("year", F.year("month")).write.partitionBy("year").parquet(f"{version}/usage")
    applied.unionByName(pending).write.parquet(f"{version}/applied")
    commit_version(spark, version)
    return n


def merge_all(
    spark: SparkSession, item_reports: DataFrame, report_files: DataFrame, state_dir: str, runs: int = 1
) -> DataFrame:
    """Apply every pending item file in about ``runs`` runs and return the usage table."""
    total = report_files.where(F.col("report_kind") == "items").count()
    per_run = max(1, math.ceil(total / max(1, runs)))
    while merge_run(spark, item_reports, report_files, state_dir, per_run if runs > 1 else None):
        pass
    return usage_table(spark, state_dir).select(*KEY, "downloads", "file_id")
