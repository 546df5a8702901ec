"""Join helpers with NULL-safe key matching.

The small sides joined here (the registry, cohorts, per-type thresholds) are
aggregates computed inside the same plan. A side is broadcast explicitly only
when the caller proves a bound on its rows that is at most
``BROADCAST_ROW_LIMIT``, such as a cohort, which can hold no more platforms than
the registry. Otherwise Spark decides: it broadcasts a side only when its size
is known to be under ``spark.sql.autoBroadcastJoinThreshold`` (from file
statistics, or from the finished shuffle stage under adaptive execution) and
falls back to a sort-merge join, with adaptive skew splitting, beyond it.
Counting such a side up front would run its whole lineage twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.dedup import line_hashes

# Most key rows ever broadcast to every executor on a proven bound.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(bound: int) -> bool:
    """True when a side proven to hold at most ``bound`` rows may be broadcast."""
    return bound <= BROADCAST_ROW_LIMIT


def _condition(df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: bool):
    if null_safe:
        return [df[c].eqNullSafe(other[f"_k_{c}"]) for c in on]
    return [df[c] == other[f"_k_{c}"] for c in on]


def keep_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    null_safe: bool = False,
    how: str = "left_semi",
    broadcast: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns occur in ``keys`` (a semi join).

    With ``null_safe`` a NULL key matches a NULL key, as a missing item type
    does when it is a group of its own. ``how='left_anti'`` keeps the others.
    ``broadcast`` ships the keys to every executor, so ``df`` is not shuffled
    by its key; pass it only when the keys' row count is proven small.
    """
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in on]).distinct()
    if broadcast:
        k = F.broadcast(k)
    return df.join(k, _condition(df, k, on, null_safe), how)


def attach(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    null_safe: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Join the columns of a keyed table ``other`` to ``df`` on ``on``.

    Keys match NULL-safely by default; the key columns of ``other`` are dropped.
    """
    renamed = other.select(*[F.col(c).alias(f"_k_{c}") for c in on], *[c for c in other.columns if c not in on])
    joined = df.join(renamed, _condition(df, renamed, on, null_safe), how)
    return joined.drop(*[f"_k_{c}" for c in on])


def full_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full join on nullable keys: NULL meets NULL, and repeated keys give every combination.

    Spark splits a key with very many rows over several tasks in inner and anti joins, but
    not in a full join. So the matching rows and the rows of either side alone are joined
    one by one and put together. The other columns of both sides must have different names.
    Keys are compared by their 128-bit hashes, so that long titles are shuffled only in rows
    that are returned.
    """
    hashes = ["_h1", "_h2"]
    lhs, rhs = (df.select("*", *line_hashes(on)) for df in (left, right))
    both = attach(lhs, rhs.drop(*on), hashes, null_safe=False)
    only_left = keep_keys(lhs, rhs, hashes, how="left_anti")
    only_right = keep_keys(rhs, lhs, hashes, how="left_anti")
    return both.unionByName(only_left, allowMissingColumns=True).unionByName(only_right, allowMissingColumns=True).drop(*hashes)
