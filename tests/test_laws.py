"""Laws the results obey on any input, checked on the copy with nulls and repeats."""

from __future__ import annotations

from collections import defaultdict

import pytest

from usagelens import DEFAULTS, jobs

SCALED = DEFAULTS.replace(listed_over=100, scored_over=50)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


def test_tiers_are_nested(spark, tables):
    for r in jobs.tier_flags(spark, tables, SCALED).collect():
        assert r.top10 <= r.top25 <= r.top50
    for r in jobs.type_thresholds(spark, tables, SCALED).collect():
        assert r.p50 <= r.p75 <= r.p90


def test_bands_total_one_and_stack_to_one(spark, tables):
    bands = jobs.platform_tier_bands(spark, tables, SCALED).collect()
    assert bands
    totals = defaultdict(float)
    for r in bands:
        assert r.totals_one
        assert r.share >= -1e-12
        totals[r.platform] += r.share
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())
    for r in jobs.band_stack_bounds(spark, tables, SCALED).collect():
        assert r.lower <= r.upper <= 1.0 + 1e-9


def test_running_totals_never_decrease(spark, tables):
    series = defaultdict(list)
    for r in jobs.monthly_series(spark, tables, SCALED).collect():
        series[(r.platform, r.item_type, r.item_id)].append((r.month, r.downloads, r.running_total))
    assert series
    for rows in series.values():
        rows.sort()
        totals = [t for _, _, t in rows]
        assert totals == sorted(totals)
        assert totals[-1] == sum(d or 0 for _, d, _ in rows)


def test_type_mix_shares_total_one(spark, tables):
    shares = defaultdict(float)
    for r in jobs.platform_type_mix(spark, tables, SCALED).collect():
        shares[r.platform] += r.share
    assert all(abs(s - 1.0) < 1e-9 for s in shares.values())


def test_partition_count_changes_nothing(spark, tables):
    before = sorted(map(str, jobs.platform_tier_scorecard(spark, tables, SCALED).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(str, jobs.platform_tier_scorecard(spark, tables, SCALED).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
