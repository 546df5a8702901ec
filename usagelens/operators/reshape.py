"""Wide-to-long reshaping of item report lines.

An item report line holds twelve month cells ``m01`` to ``m12`` of its report
year. ``unpivot`` turns them into rows with an ``Expand`` node, which is a
narrow, codegen-friendly step: no shuffle, and the month date is computed from
the report year and the cell position.

Where cells are only summed, ``month_totals`` adds them up in their twelve columns
first, so that a shuffle carries one row a group and year instead of twelve.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.config import MONTH_COLUMNS
from usagelens.functions.columns import month_start


def unpivot_months(
    df: DataFrame,
    ids: Sequence[str],
    value: str = "downloads",
    year: str = "report_year",
    keep_empty: bool = True,
) -> DataFrame:
    """One row per line and month: ``ids``, ``month`` (date) and the cell as ``value``.

    Empty cells stay as NULL rows unless ``keep_empty`` is false.
    """
    id_cols = list(dict.fromkeys([*ids, year]))
    long = df.select(*id_cols, *[F.col(c).cast("long").alias(c) for c in MONTH_COLUMNS]).unpivot(
        id_cols, list(MONTH_COLUMNS), "_cell", value
    )
    long = long.withColumn("month", month_start(F.col(year), F.substring("_cell", 2, 2).cast("int")))
    if not keep_empty:
        long = long.where(F.col(value).isNotNull())
    return long.select(*ids, "month", value)


def month_cells(df: DataFrame, ids: Sequence[str], value: str = "downloads") -> DataFrame:
    """Non-empty month cells of each line, as ``ids``, ``month`` and ``value``."""
    return unpivot_months(df, ids, value=value, keep_empty=False)


def month_flags(holds: Callable[[str], Column]) -> Column:
    """One number for the twelve month columns: bit 0 is set if ``holds`` of January's is true, and so on."""
    bits = [F.when(holds(c), F.lit(1 << j)).otherwise(F.lit(0)) for j, c in enumerate(MONTH_COLUMNS)]
    return sum(bits[1:], bits[0])


def month_totals(df: DataFrame, keys: Sequence[str], keep_empty: bool = False, together: bool | Sequence[str] = False, counted: bool = True) -> DataFrame:
    """``keys``, ``month``, ``downloads`` and ``n_cells`` (filled cells) of each group and month.

    A month without a filled cell has no row, or one with NULL ``downloads`` if
    ``keep_empty`` is true. Lines without a report year have no months.

    Without ``counted`` there is no ``n_cells``, which halves the rows that are shuffled.

    With ``together`` the years of a group are brought to one task before they become
    months, so that windows and aggregates over ``keys`` need no further shuffle. ``together`` may also
    name some of ``keys``, for aggregates over those.
    """
    cells = [F.sum(c).cast("long").alias(c) for c in MONTH_COLUMNS]
    if counted:
        cells += [F.count(c).alias(f"n_{c}") for c in MONTH_COLUMNS]
    sums = df.where(F.col("report_year").isNotNull()).groupBy(*keys, "report_year").agg(*cells)
    if together:
        # A group has one row a year by now, so no key is hot.
        sums = sums.repartition(*(keys if together is True else together))
    months = [
        F.struct(
            month_start(F.col("report_year"), F.lit(j)).alias("month"), F.col(c).alias("downloads"), *([F.col(f"n_{c}").alias("n_cells")] if counted else [])
        )
        for j, c in enumerate(MONTH_COLUMNS, 1)
    ]
    long = sums.select(*keys, F.inline(F.array(*months)))
    return long if keep_empty else long.where(F.col("downloads").isNotNull())
