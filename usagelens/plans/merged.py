"""Yearly item reports side by side: one wide table of items over all report years.

Two ways lead there. ``joined_reports`` joins the reports of the years in full, as they
are: every row of a key meets every row of that key in the other years. ``merged_items``
sums the lines of a key first and turns the years into columns, so it has one row for each
item key whatever the reports repeat; it needs one shuffle for all years and is what the
analyses build on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, ITEM_KEY, MONTH_COLUMNS, Params
from usagelens.functions.columns import MONTH_NAMES
from usagelens.operators.joins import full_join

MERGE_KEY = (*ITEM_KEY, "platform")
YEAR_COLUMNS = ("uri", "period_total")


def month_labels(year: int) -> list[str]:
    """Column labels of a report year's months, ``Jan-2021`` to ``Dec-2021``."""
    return [f"{names[0].capitalize()}-{year}" for names in MONTH_NAMES]


def yearly_report(lines: DataFrame, year: int) -> DataFrame:
    """The report lines of one year: key columns, link, stated total and labelled months."""
    cells = [F.col(c).alias(label) for c, label in zip(MONTH_COLUMNS, month_labels(year))]
    return lines.where(F.col("report_year") == year).select(*MERGE_KEY, *YEAR_COLUMNS, *cells)


def with_year_suffixes(reports: Mapping[int, DataFrame], on: Sequence[str]) -> dict[int, DataFrame]:
    """The reports with ``_<year>`` behind each column that two of them share; keys and other names stay."""
    seen = Counter(c for df in reports.values() for c in df.columns if c not in on)
    renamed = lambda df, year: df.withColumnsRenamed({c: f"{c}_{year}" for c in df.columns if seen[c] > 1})
    return {year: renamed(df, year) for year, df in reports.items()}


def joined_reports(
    reports: Mapping[int, DataFrame], on: Sequence[str] = MERGE_KEY, step: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """All reports joined in full on the nullable columns ``on``, in order of their years.

    ``step`` may store what each join returns, so that the next one reads it and doesn't
    compute it again.
    """
    named = with_year_suffixes(reports, on)
    years = sorted(named)
    out = named[years[0]]
    for year in years[1:]:
        out = step(full_join(out, named[year], on))
    return out


def merged_items(lines: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """One row per item key with a column for each month of ``report_years``.

    A month cell is the sum over the key's lines, NULL if all are empty; so is
    ``period_total_<year>``. ``n_lines`` counts the lines and ``first_report_year`` is the
    first year that lists the key.
    """
    sums = []
    for year in params.report_years:
        own = lambda c, year=year: F.sum(F.when(F.col("report_year") == year, F.col(c)))
        sums += [own(c).alias(label) for c, label in zip(MONTH_COLUMNS, month_labels(year))]
        sums.append(own("period_total").alias(f"period_total_{year}"))
    counted = [F.count(F.lit(1)).alias("n_lines"), F.min("report_year").alias("first_report_year")]
    return lines.groupBy(*MERGE_KEY).agg(*counted, *sums)
