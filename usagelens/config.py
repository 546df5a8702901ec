"""Default parameters of the analyses.

Every analysis takes a ``Params`` value; the defaults below reproduce the
standard comparison of UK university repositories. Override single fields with
``DEFAULTS.replace(listed_over=100)``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Monthly cell columns of an item report line, January to December.
MONTH_COLUMNS = tuple(f"m{j:02d}" for j in range(1, 13))

# Columns that identify an item across yearly reports (besides the platform).
ITEM_KEY = (
    "title",
    "authors",
    "doi",
    "publication_year",
    "metric",
    "item_type",
    "publisher",
    "item_id",
)

# Descriptive columns of an item (the item key without the metric).
ITEM_DESCRIPTION = ("title", "authors", "doi", "publication_year", "item_type", "publisher")

UNIQUE_REQUESTS = "Unique_Item_Requests"
TOTAL_REQUESTS = "Total_Item_Requests"


@dataclasses.dataclass(frozen=True)
class Params:
    """Tunable constants of the platform comparison."""

    # Years whose downloads the item reports hold.
    report_years: tuple[int, ...] = (2020, 2021, 2022, 2023)
    # Publication years (as text, compared after trimming) of the items compared.
    publication_years: tuple[str, ...] = ("2020", "2021", "2022")
    # Registry filter that defines the eligible platforms.
    org_country: str = "UK"
    org_types: tuple[str, ...] = ("University", "University consortium")
    # A peer platform lists more than this many distinct item keys (strict).
    listed_over: int = 2000
    # Metric used for scoring and for country origins.
    metric: str = UNIQUE_REQUESTS
    # Length of the first-use window in months.
    horizon: int = 12
    # Last month covered by the reports; windows ending later are not scored.
    observed_through: dt.date = dt.date(2023, 12, 1)
    # A reported platform has more than this many scored items (strict).
    scored_over: int = 1000
    # Number of commonest item types kept for the type mix (ties kept).
    top_types: int = 10
    # Number of top countries kept per list (ties kept).
    top_countries: int = 12
    # Number of top items kept per platform (ties kept).
    top_items: int = 10
    # Focus platforms: one research repository and one theses repository.
    focus_a: str = "Aldermoor Consortium Research Online"
    focus_b: str = "Bellhaven Theses Online"
    # Item type that separates theses from other outputs in origin lists.
    split_type: str = "Thesis or Dissertation"
    # Files delivered after this instant (UTC) count as late deliveries.
    late_cutoff: dt.datetime = dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    # Files arriving more than this many days after their report year are late.
    late_after_days: int = 60
    # Relative error allowed for approximate answers.
    approx_error: float = 0.01

    def replace(self, **changes) -> "Params":
        return dataclasses.replace(self, **changes)


DEFAULTS = Params()
