"""Item report lines as a stream, kept as up-to-date monthly downloads.

The stream removes copies of a line (equal in all columns but ``file_id``)
with a stateful ``dropDuplicates``; without a watermark its state keeps a 128-bit digest
of every line seen, so a copy is dropped however late it arrives. The digest is taken
of the line as JSON, whose names tell which columns are missing. The state lives in
the checkpoint, so a restart neither loses nor repeats lines. Since it grows with every
line, it is kept in RocksDB, on disk, and not in the executors' memory.

A micro-batch takes files up to a given size, not a given number of them. Each batch
opens and saves the state of every partition, which for many small files would take
longer than their lines.

Each micro-batch appends the non-empty month cells of its new lines to a cell
table, one folder per batch id. A batch that is re-run after a failure writes
the same rows again; readers take one committed folder per batch id, so the
sink is idempotent. The monthly result is an aggregate over that table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from usagelens.config import MONTH_COLUMNS
from usagelens.functions.columns import month_start
from usagelens.operators.dedup import line_columns
from usagelens.operators.reshape import month_cells
from usagelens.sources.tables import commit_version, committed_folders

CELL_COLUMNS = ("platform", "metric", "item_id")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells = month_cells(batch, list(CELL_COLUMNS))
        target = f"{sink_dir}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        cells.write.parquet(target)
        commit_version(spark, target)

    return write


def start_usage_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sink_dir: str,
    checkpoint_dir: str,
    batch_bytes: int = 1 << 30,
) -> StreamingQuery:
    """Stream the Parquet table at ``path``, one file or a folder of them, into ``sink_dir``.

    Files arriving later are picked up by the next run; the checkpoint remembers
    which files were read. A batch takes files of about ``batch_bytes`` in all, one at least.
    """
    # A stream reads folders; the pattern lets it take a table that is a single file too.
    lines = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path}*")
    digest = F.unhex(F.md5(F.to_json(F.struct(*line_columns(lines)))))
    kept = lines.select(*CELL_COLUMNS, "report_year", *MONTH_COLUMNS, digest.alias("_digest"))
    distinct = kept.dropDuplicates(["_digest"])
    writer = distinct.writeStream.foreachBatch(_batch_writer(sink_dir)).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    chosen = spark.conf.get(STATE_STORE)
    # A stream takes the session's settings when it starts; a checkpoint keeps the store it began with.
    spark.conf.set(STATE_STORE, ON_DISK if chosen == IN_MEMORY else chosen)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, chosen)


def committed_cells(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    """Month cells of every committed batch, one folder per batch id."""
    chosen: dict[str, str] = {}
    for name, path in committed_folders(spark, sink_dir, "b"):
        chosen.setdefault(name.split("-")[0], path)
    if not chosen:
        return None
    return spark.read.parquet(*sorted(chosen.values()))


def monthly_usage(cells: DataFrame) -> DataFrame:
    """Downloads and distinct downloaded items per platform, metric and month.

    The cells of an item's year go back into one row before they are shuffled. Cells
    without a month have a column of their own.
    """
    number = F.coalesce(F.month("month"), F.lit(0))
    sums = [F.sum(F.when(number == j, F.col("downloads"))).alias(f"n{j}") for j in range(13)]
    years = cells.groupBy(*CELL_COLUMNS, F.year("month").alias("year")).agg(*sums)
    months = [F.struct(month_start("year", max(j, 1)).alias("month"), F.col(f"n{j}").alias("n")) for j in range(13)]
    of_items = years.select(*CELL_COLUMNS, F.inline(F.array(*months))).where(F.col("n").isNotNull())
    return of_items.groupBy("platform", "metric", "month").agg(
        F.sum("n").cast("long").alias("downloads"), F.count("item_id").cast("long").alias("n_items")
    )
