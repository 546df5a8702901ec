"""Cutting a long plan with a table in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from usagelens.sources.tables import publish_table, shared_dir, table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder that all executors share, and read back."""
    return publish_table(df, table_path(df.sparkSession, f"steps/{name}-{uuid.uuid4().hex[:8]}"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint; for small tables that a loop computes anew."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_1``, ``name_2`` and so on that isn't a column of ``df`` in any case."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (name, *(f"{name}_{k}" for k in range(1, len(taken) + 2))) if n.lower() not in taken)
