"""Merging yearly reports: hand-checked rows, missing and repeated keys, clashing columns and hot keys."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd
from reports import ITEM_SCHEMA, item_line

from usagelens.operators.joins import full_join
from usagelens.plans import merged

REPORT = "key string, part string, uri string, total_{y} long"


def test_one_row_per_key_with_a_column_for_each_month(spark):
    lines = [
        item_line("a", "P", "Article", "2020", 2020, {1: 5, 12: 1}, doi=None),
        item_line("a", "P", "Article", "2020", 2021, {1: 7}, doi=None),
        item_line("a", "P", "Article", "2020", 2021, {1: 2, 2: 4}, doi=None),
        item_line("a", "P", "Article", "2020", 2023, {3: 9}),
    ]
    rows = merged.merged_items(spark.createDataFrame(lines, ITEM_SCHEMA)).collect()
    by_doi = {r.doi: r.asDict() for r in rows}
    assert len(rows) == 2 and set(by_doi) == {None, "10.1/a"}
    first = by_doi[None]
    filled = {k: v for k, v in first.items() if "-" in k and v is not None}
    assert filled == {"Jan-2020": 5, "Dec-2020": 1, "Jan-2021": 9, "Feb-2021": 4}
    assert [first[f"period_total_{y}"] for y in (2020, 2021, 2022, 2023)] == [6, 13, None, None]
    assert (first["n_lines"], first["first_report_year"], by_doi["10.1/a"]["Mar-2023"]) == (3, 2020, 9)


def test_clashing_columns_carry_their_year_and_others_keep_their_names(spark):
    reports = {y: spark.createDataFrame([("a", None, f"u{y}", y)], REPORT.format(y=y)) for y in (2021, 2020)}
    joined = merged.joined_reports(reports, ["key", "part"])
    assert joined.columns == ["key", "part", "uri_2020", "total_2020", "uri_2021", "total_2021"]
    assert [tuple(r) for r in joined.collect()] == [("a", None, "u2020", 2020, "u2021", 2021)]


def test_missing_keys_match_and_repeated_keys_multiply(spark):
    """Against a full join in SQL, over keys that are null in one column, both or none."""
    keys = [(None, None), (None, "x"), ("a", None), ("a", "x"), ("b", "x"), (None, "x"), ("c", None), ("c", None)]
    left = [(*k, i) for i, k in enumerate(keys)]
    right = [(*k, 100 + i) for i, k in enumerate(keys[1:4] + keys[5:] + [("only", None), (None, None), (None, None)])]
    got = full_join(spark.createDataFrame(left, "k string, p string, l long"), spark.createDataFrame(right, "k string, p string, r long"), ["k", "p"])
    con = duckdb.connect()
    con.register("a", pd.DataFrame(left, columns=["k", "p", "l"], dtype=object))
    con.register("b", pd.DataFrame(right, columns=["k", "p", "r"], dtype=object))
    want = con.execute(
        "SELECT CASE WHEN l IS NULL THEN b.k ELSE a.k END, CASE WHEN l IS NULL THEN b.p ELSE a.p END, l, r"
        " FROM a FULL JOIN b ON a.k IS NOT DISTINCT FROM b.k AND a.p IS NOT DISTINCT FROM b.p"
    ).fetchall()
    assert Counter(map(tuple, got.collect())) == Counter((k, p, l and int(l) if l is not None else None, r and int(r)) for k, p, l, r in want)


def test_keys_are_shuffled_as_hashes(spark):
    """No side is shuffled or made distinct by the text of its keys."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        side = lambda value: spark.range(5).selectExpr("string(id) k", "'x' p", f"id {value}")
        plan = full_join(side("l"), side("r"), ["k", "p"])._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
        assert shuffles and all("hashpartitioning(_" in line for line in shuffles)
    finally:
        spark.conf.set(name, before)


def test_a_key_with_most_rows_is_split_over_tasks(spark):
    """Half of all rows miss every key column; adaptive execution deals them to several tasks."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        side = lambda n, name: spark.range(n).repartition(16).selectExpr("if(id % 2 = 0, null, string(id)) k", "if(id % 2 = 0, null, 'x') p", f"id {name}")
        joined = full_join(side(40_000, "l"), side(3, "r"), ["k", "p"])
        assert len(joined.collect()) == 20_000 * 2 + 20_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
