"""Small report tables built in tests, in the layout of the real tables.

Every name, title and count here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ITEM_SCHEMA = (
    "file_id bigint, report_year int, title string, authors string, doi string, publication_year string, "
    "metric string, item_type string, publisher string, item_id string, platform string, uri string, "
    "period_total bigint, " + ", ".join(f"m{j:02d} bigint" for j in range(1, 13))
)
COUNTRY_SCHEMA = (
    "file_id bigint, report_year int, platform string, item_type string, country string, metric string, "
    "period_total bigint"
)
REGISTRY_SCHEMA = "platform string, org_country string, org_type string, registered_at timestamp"

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
UNIQUE = "Unique_Item_Requests"


def item_line(item_id, platform, item_type, publication_year, year, cells, *, metric=UNIQUE, title=None, doi="x", file_id=None):
    """One item report line of ``year``; ``cells`` maps month number (1-12) to a count."""
    months = [cells.get(j) for j in range(1, 13)]
    stated = [m for m in months if m is not None]
    return (
        file_id if file_id is not None else year,
        year,
        title or f"Title of {item_id}",
        "Doe, J.",
        None if doi is None else f"10.1/{item_id}",
        publication_year,
        metric,
        item_type,
        "Press",
        item_id,
        platform,
        None,
        sum(stated) if stated else None,
        *months,
    )


def compact_items(spark: SparkSession, rows: list[tuple[str, str, str | None, str, str]]) -> DataFrame:
    """Item reports from (item_id, platform, item_type, publication_year, cells) rows.

    ``cells`` reads like ``"Jan-2020=4 Dec-2020=6"``; an item gets one line in
    each report year where it has a cell.
    """
    lines = []
    for item_id, platform, item_type, pub_year, cells in rows:
        by_year: dict[int, dict[int, int]] = {}
        for cell in cells.split():
            label, count = cell.split("=")
            mon, year = label.split("-")
            by_year.setdefault(int(year), {})[MONTHS.index(mon) + 1] = int(count)
        for year, cs in sorted(by_year.items()):
            lines.append(item_line(item_id, platform, item_type, pub_year, year, cs, doi=None if item_id == "a2" else "x"))
    return spark.createDataFrame(lines, ITEM_SCHEMA)


def registry(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    stamp = dt.datetime(2019, 1, 1)
    return spark.createDataFrame([(p, c, t, stamp) for p, c, t in rows], REGISTRY_SCHEMA)


def country_lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Country reports from (platform, item_type, country, metric, total) rows of 2021."""
    return spark.createDataFrame([(1, 2021, *r) for r in rows], COUNTRY_SCHEMA)
