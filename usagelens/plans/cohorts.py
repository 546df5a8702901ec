"""Which platforms are compared.

The *peer cohort* is the set of registered platforms of the chosen country and
organisation types that list more than ``listed_over`` distinct items in the
chosen publication years. Thresholds and scorecards are pooled over it. The
*reported cohort*, a subset with more than ``scored_over`` scored items, is the
one shown in the band and type-mix results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, ITEM_KEY, Params
from usagelens.operators.dedup import distinct_lines
from usagelens.operators.joins import keep_keys


def of_publication_years(item_reports: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """The lines of the chosen publication years, repeats included."""
    return item_reports.where(F.trim("publication_year").isin(list(params.publication_years)))


def publication_year_lines(item_reports: DataFrame, params: Params = DEFAULTS, keep: Sequence[str] | None = None) -> DataFrame:
    """Distinct lines (all columns but ``file_id``) of the chosen publication years, or only their columns ``keep``.

    The year filter runs first so that it reaches the Parquet scan and shrinks
    the deduplication shuffle.
    """
    return distinct_lines(of_publication_years(item_reports, params), keep=keep)


def eligible_platforms(registry: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Registry platforms whose country and organisation type match exactly."""
    return (
        registry.where((F.col("org_country") == params.org_country) & F.col("org_type").isin(list(params.org_types)))
        .select("platform")
        .distinct()
    )


def peer_cohort(lines: DataFrame, registry: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Eligible platforms with more than ``listed_over`` distinct item keys.

    ``lines`` are those of the chosen publication years; repeats don't matter. Keys
    compare NULL equal to NULL. Columns: platform, n_items, size_rank.
    """
    eligible = eligible_platforms(registry, params)
    on_eligible = keep_keys(lines, eligible, ["platform"])
    counts = (
        distinct_lines(on_eligible.select("platform", *ITEM_KEY), exclude=(), keep=["platform"])
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .where(F.col("n_items") > params.listed_over)
    )
    return counts.withColumn("size_rank", F.rank().over(Window.orderBy(F.desc("n_items")))).select(
        "platform", "n_items", "size_rank"
    )


def reported_cohort(scorecard: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Scorecard platforms with more than ``scored_over`` scored items.

    ``display_order`` sorts them by their top-10 share, then by name.
    """
    return (
        scorecard.where(F.col("n_items") > params.scored_over)
        .withColumn(
            "display_order",
            F.row_number().over(Window.orderBy(F.col("share_top10").asc(), F.col("platform").asc())),
        )
        .select("platform", "n_items", "share_top10", "display_order")
    )
