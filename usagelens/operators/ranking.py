"""Top-k lists that keep ties, and shares within groups.

``rank() <= k`` is planned with a ``WindowGroupLimit`` below the exchange, so
each task forwards only its own top rows per group; a hot group never ships all
its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.columns import share


def top_k_with_ties(
    df: DataFrame,
    order: str | Column,
    k: int,
    partition_by: Sequence[str] = (),
    rank_name: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Rows whose rank (1, 1, 3 style) within ``partition_by`` is at most ``k``.

    Ordering is descending by default with NULLs last.
    """
    o = F.col(order) if isinstance(order, str) else order
    o = o.asc_nulls_last() if ascending else o.desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(o) if partition_by else Window.orderBy(o)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def share_of_group(df: DataFrame, value: str, partition_by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Add ``value`` divided by the group's sum of non-NULL values (NULL when 0)."""
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(name, share(F.col(value), F.sum(value).over(w)))
