"""Queries whose result SQL cannot state exactly, checked against brute force.

The by-row score is recomputed row by row in plain Python; the catalog is
checked against every line of its item; the sketch-based queries are checked
against the exact answers within their stated error.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from reports import compact_items, item_line, registry
from usagelens import DEFAULTS, jobs
from usagelens.config import ITEM_KEY
from usagelens.plans import cohorts, scoring

SMALL = DEFAULTS.replace(listed_over=10, scored_over=5)


def _months(start: dt.date, end: dt.date) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def brute_force_by_rows(lines: pd.DataFrame, params) -> dict[str, tuple]:
    """Score by merged rows: one merged row per item key, every reported month present."""
    key_cols = ["platform", *ITEM_KEY]
    cells: dict[tuple, dict[dt.date, int | None]] = defaultdict(dict)
    first_year: dict[tuple, int] = {}
    for rec in lines.to_dict("records"):
        key = tuple(None if pd.isna(rec[c]) else rec[c] for c in key_cols)
        first_year[key] = min(first_year.get(key, 9999), rec["report_year"])
        for j in range(1, 13):
            m = dt.date(rec["report_year"], j, 1)
            v = rec[f"m{j:02d}"]
            v = None if pd.isna(v) else int(v)
            old = cells[key].get(m)
            cells[key][m] = v if old is None else (old if v is None else old + v)
    calendar = _months(dt.date(min(params.report_years), 1, 1), params.observed_through)
    by_id: dict[str, list] = defaultdict(list)
    for key, cs in cells.items():
        order_key = tuple((v is not None, v if v is not None else "") for v in key)
        for m in calendar:
            by_id[key[-1]].append(((m, first_year[key], order_key), key, m, cs.get(m)))
    out = {}
    for item_id, rows in by_id.items():
        rows.sort(key=lambda r: r[0])
        total, ordinal = 0, 0
        for _, key, m, v in rows:
            total += v or 0
            if total >= 1:
                ordinal += 1
                if ordinal == params.horizon:
                    n_keys = len({r[1] for r in rows})
                    out[item_id] = (key[0], key[6], key[5], m, total, n_keys)
                    break
    return out


def test_title_change_counts_two_merged_rows(spark):
    """One download every month of 2020 and 2021, title edited in 2021."""
    every = {j: 1 for j in range(1, 13)}
    items = spark.createDataFrame(
        [
            item_line("e1", "Alpha", "Article", "2020", 2020, every, title="First title"),
            item_line("e1", "Alpha", "Article", "2020", 2021, every, title="First title, revised edition"),
        ],
        compact_items(spark, []).schema,
    )
    p = DEFAULTS.replace(listed_over=0)
    reg = registry(spark, [("Alpha", "UK", "University")])
    lines = cohorts.publication_year_lines(items, p)
    cohort = cohorts.peer_cohort(lines, reg, p)
    by_months = scoring.first_year_scores(scoring.item_months(scoring.scoring_lines(lines, cohort, p)), p).collect()
    assert [(r.score, r.end_month) for r in by_months] == [(12, dt.date(2020, 12, 1))]
    by_rows = scoring.first_period_by_rows(lines, cohort, p).collect()
    assert [(r.score, r.end_month, r.n_keys) for r in by_rows] == [(6, dt.date(2020, 6, 1), 2)]
    diff = scoring.score_unit_differences(
        scoring.first_year_scores(scoring.item_months(scoring.scoring_lines(lines, cohort, p)), p),
        scoring.first_period_by_rows(lines, cohort, p),
    ).collect()
    assert [tuple(r) for r in diff] == [
        ("Alpha", "Article", "e1", 12, dt.date(2020, 12, 1), 6, dt.date(2020, 6, 1), 2)
    ]


def test_score_unit_differences_lists_exactly_the_disagreements(spark, data_dir):
    tables = f"{data_dir}/odd"
    months = {(r.platform, r.item_type, r.item_id): (r.score, r.end_month) for r in jobs.first_year_downloads(spark, tables, SMALL).collect()}
    rows = {(r.platform, r.item_type, r.item_id): (r.score, r.end_month) for r in jobs.first_period_usage_by_rows(spark, tables, SMALL).collect()}
    want = {k for k in months.keys() | rows.keys() if months.get(k, (None, None)) != rows.get(k, (None, None))}
    got = jobs.score_unit_differences(spark, tables, SMALL).collect()
    assert len(got) == len(want)
    assert {(r.platform, r.item_type, r.item_id) for r in got} == want


def test_months_stay_in_one_row_while_they_are_counted(spark, data_dir):
    """Sorting a row for each month took many times the memory; only the month that is reached becomes a row."""
    plan = jobs.first_period_usage_by_rows(spark, f"{data_dir}/sf0.001", SMALL)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Window")]
    assert "Generate inline(" in above and "Generate" not in plan[len(above) :]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_period_by_rows_matches_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {
        r.item_id: (r.platform, r.item_type, r.metric, r.end_month, r.score, r.n_keys)
        for r in jobs.first_period_usage_by_rows(spark, tables, SMALL).collect()
    }
    peers = {r.platform for r in jobs.peer_cohort(spark, tables, SMALL).collect()}
    raw = pd.read_parquet(f"{tables}/item_reports.parquet")
    chosen = raw[raw["publication_year"].str.strip().isin(SMALL.publication_years)].drop(columns=["file_id"])
    chosen = chosen.drop_duplicates()
    chosen = chosen[chosen["item_id"].notna() & chosen["platform"].isin(peers)]
    want = brute_force_by_rows(chosen, SMALL)
    assert len(got) > 0
    assert {k: v[3:] for k, v in got.items()} == {k: v[3:] for k, v in want.items()}
    # platform, type and metric come from the picked row, which may differ on a tie of keys
    assert set(got) == set(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_catalog_takes_latest_preferred_line(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = jobs.item_catalog(spark, tables).toPandas()
    raw = pd.read_parquet(f"{tables}/item_reports.parquet")
    raw = raw[raw["item_id"].notna()]
    desc = ["title", "authors", "doi", "publication_year", "item_type", "publisher"]
    allowed: dict[tuple, set] = {}
    facts: dict[tuple, tuple] = {}
    for (platform, item_id), g in raw.groupby(["platform", "item_id"], dropna=False):
        latest = g[g["report_year"] == g["report_year"].max()]
        unique = latest[latest["metric"] == "Unique_Item_Requests"]
        pick = unique if len(unique) else latest
        key = (None if pd.isna(platform) else platform, item_id)
        allowed[key] = {
            tuple(None if pd.isna(v) else (v.lower() if c == "doi" else v) for c, v in zip(desc, row))
            for row in pick[desc].itertuples(index=False)
        }
        facts[key] = (int(g["report_year"].max()), int(g["report_year"].min()), int(g["report_year"].nunique()))
    assert len(got) == len(allowed)
    for rec in got.to_dict("records"):
        key = (rec["platform"], rec["item_id"])
        assert (rec["latest_year"], rec["first_year"], rec["n_years"]) == facts[key]
        assert tuple(None if pd.isna(rec[c]) else rec[c] for c in desc) in allowed[key]


def test_approx_thresholds_are_close_scores(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.item_type: r for r in jobs.type_thresholds(spark, tables, SMALL).collect()}
    scores = jobs.first_year_downloads(spark, tables, SMALL).toPandas()
    approx = jobs.approx_type_thresholds(spark, tables, SMALL).collect()
    assert {r.item_type for r in approx} == set(exact)
    for r in approx:
        s = scores[scores["item_type"].isna()] if r.item_type is None else scores[scores["item_type"] == r.item_type]
        values = sorted(s["score"].tolist())
        n = len(values)
        assert r.n_items == exact[r.item_type].n_items == n
        assert r.p50 <= r.p75 <= r.p90
        for p, v in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in values
            # v fills the rank positions below+1 .. at_or_below; one of them must be close to p n
            below, at_or_below = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            nearest = min(max(p * n, below + 1), at_or_below)
            assert abs(nearest - p * n) <= 0.01 * n + 1


def test_approx_distinct_items_within_error(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    got = {(r.platform, r.report_year): r for r in jobs.approx_distinct_items(spark, tables).collect()}
    raw = pd.read_parquet(f"{tables}/item_reports.parquet", columns=["platform", "report_year", "item_id"])
    for (platform, year), g in raw.groupby(["platform", "report_year"], dropna=False):
        r = got[(None if pd.isna(platform) else platform, int(year))]
        assert r.n_lines == len(g)
        exact = g["item_id"].dropna().nunique()
        if exact <= 300:
            assert r.items_estimate == exact
        else:
            assert abs(r.items_estimate - exact) <= 0.05 * exact
    assert len(got) == raw.groupby(["platform", "report_year"], dropna=False).ngroups
