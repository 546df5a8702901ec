"""Removal of repeated report lines.

Report lines repeat within a file, and whole files are resent under a new
``file_id``. A line is the same line when it is equal in every column except the
file it came from. ``dropDuplicates`` keeps a map-side partial aggregate, so a
heavily repeated line collapses before the shuffle instead of landing whole on
one task.

A line's titles and long author lists needn't be shuffled to compare it. Where a result
uses few columns, lines are told apart by a 128-bit hash of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_columns(df: DataFrame, exclude: tuple[str, ...] = ("file_id",)) -> list[str]:
    """Columns that make up the content of a line."""
    return [c for c in df.columns if c not in exclude]


def line_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a line, ``_h1`` and ``_h2``, which together tell different lines apart.

    Hashing skips missing values, so which ones are missing is hashed too.
    """
    missing = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(salt), *columns, *missing).alias(name) for salt, name in (("a", "_h1"), ("b", "_h2"))]


def distinct_lines(
    df: DataFrame, exclude: tuple[str, ...] = ("file_id",), keep_file: str | None = None, keep: Sequence[str | Column] | None = None
) -> DataFrame:
    """One row per distinct line, comparing all columns but ``exclude`` (NULLs equal).

    With ``keep_file='min'`` the smallest ``file_id`` of the copies is kept, which
    makes the result deterministic; otherwise the excluded columns are dropped.
    ``keep`` names the columns to return, which must follow from the line: lines are
    still compared in all columns, but only these are shuffled.
    """
    cols = line_columns(df, exclude)
    if keep is not None:
        return df.select(*keep, *line_hashes(cols)).distinct().drop("_h1", "_h2")
    if keep_file == "min":
        return df.groupBy(*cols).agg(F.min("file_id").alias("file_id")).select(*df.columns)
    return df.select(*cols).distinct()
