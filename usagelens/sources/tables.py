"""Reading the report tables and publishing result tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Results that must be kept are written as Parquet tables under a shared folder,
by default the one the session names in ``spark.checkpoint.dir``.

Publishing never deletes anything: each write goes to a fresh version folder,
which is marked committed only after Spark finished writing it. A table's
current content is its newest committed version, so a failed or interrupted
write leaves the table as it was, and a later write replaces earlier output
for every reader.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

ITEM_REPORTS = "item_reports"
COUNTRY_REPORTS = "country_reports"
REPORT_FILES = "report_files"
PLATFORM_REGISTRY = "platform_registry"
ITEM_ID_CHANGES = "item_id_changes"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Folder for kept results and checkpoints, shared by all executors.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When a local session names none, as in tests, a fresh folder is created
    and set as the checkpoint folder. A cluster session must name one: a
    folder on one machine is not shared by the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        found = tempfile.mkdtemp(prefix="usagelens-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


COMMIT_MARKER = "_COMMITTED"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_dir(table_dir: str) -> str:
    """A fresh, not yet existing version folder of the table at ``table_dir``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, version_dir: str) -> None:
    """Mark a completely written version folder as the table's newest content."""
    fs, jpath = filesystem(spark, f"{version_dir}/{COMMIT_MARKER}")
    fs.create(jpath, False).close()


def committed_folders(spark: SparkSession, parent: str, prefix: str) -> list[tuple[str, str]]:
    """(name, path) of the committed sub-folders of ``parent`` whose names start with ``prefix``."""
    fs, jpath = filesystem(spark, parent)
    if not fs.exists(jpath):
        return []
    done = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(prefix) and fs.exists(p.suffix("/" + COMMIT_MARKER)):
            done.append((p.getName(), p.toString()))
    return sorted(done)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    done = committed_folders(spark, table_dir, "v-")
    return done[-1][1] if done else None


def latest_partitions(spark: SparkSession, table_dir: str, part: str, column: str) -> dict[str, str]:
    """For each value of ``column``, its folder in the newest committed version that wrote it.

    Looks in the sub-folder ``part`` of each version, a table partitioned by ``column``.
    """
    found = {}
    for _, version in committed_folders(spark, table_dir, "v-"):
        fs, jpath = filesystem(spark, f"{version}/{part}")
        for status in fs.listStatus(jpath):
            name, _, value = status.getPath().getName().partition("=")
            if name == column:
                found[value] = status.getPath().toString()
    return found


def publish_table(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``table_dir``.

    Returns the table as read back from storage, so callers continue from the
    written data and not from the lineage that produced it.
    """
    version = new_version_dir(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    commit_version(df.sparkSession, version)
    return df.sparkSession.read.parquet(version)


def publish_parts(parts: Mapping[int, DataFrame], table_dir: str, column: str) -> DataFrame:
    """Write one table from a DataFrame for each value of ``column``, as ``publish_table`` does partitioned by it.

    Spark sorts rows by the column when it writes partitions; here nothing is sorted.
    """
    version = new_version_dir(table_dir)
    for value, df in parts.items():
        df.drop(column).write.option("compression", "zstd").parquet(f"{version}/{column}={value}")
    spark = next(iter(parts.values())).sparkSession
    commit_version(spark, version)
    return spark.read.parquet(version)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a published table, or None."""
    version = latest_version(spark, table_dir)
    return spark.read.parquet(version) if version else None


def table_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Location of the published table ``name`` under ``base`` (default: the shared folder)."""
    return f"{(base or shared_dir(spark)).rstrip('/')}/usagelens/{name}"
