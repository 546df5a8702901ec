"""Reusable DataFrame operators: deduplication, reshaping, joins, ranking."""

from usagelens.operators.dedup import distinct_lines, line_columns
from usagelens.operators.joins import attach, full_join, keep_keys
from usagelens.operators.ranking import share_of_group, top_k_with_ties
from usagelens.operators.reshape import month_cells, month_totals, unpivot_months

__all__ = [
    "attach",
    "distinct_lines",
    "full_join",
    "keep_keys",
    "line_columns",
    "month_cells",
    "month_totals",
    "share_of_group",
    "top_k_with_ties",
    "unpivot_months",
]
