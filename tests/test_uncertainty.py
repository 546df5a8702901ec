"""Intervals of the scorecard against plain resampling of single items."""

from __future__ import annotations

import numpy as np

from usagelens import DEFAULTS, jobs
from usagelens.plans import uncertainty

SCHEMA = "platform string, item_type string, item_id string, score long"


def plain_shares(items: list[tuple], times: int) -> dict[str, np.ndarray]:
    """Top-tenth shares of each platform over resamples of its items, drawn one by one."""
    platform, kind = (np.array([str(r[k]) for r in items]) for k in (0, 1))
    score = np.array([r[3] for r in items], dtype=float)
    rng = np.random.default_rng(5)
    own = {p: np.flatnonzero(platform == p) for p in np.unique(platform)}
    shares = {p: np.empty(times) for p in own}
    for t in range(times):
        drawn = {p: rng.choice(x, len(x)) for p, x in own.items()}
        every = np.concatenate(list(drawn.values()))
        limit = {k: np.percentile(score[every[kind[every] == k]], 90) for k in np.unique(kind[every])}
        for p, x in drawn.items():
            shares[p][t] = np.mean([score[i] >= limit[kind[i]] for i in x])
    return shares


def test_intervals_hold_the_share_of_plain_resamples(spark):
    rng = np.random.default_rng(2)
    sizes = {"a": 90, "b": 40, "c": 7, "d": 1}
    items = [(p, ("thesis", "article", None)[i % 3], f"{p}{i}", int(rng.geometric(0.05 if p == "b" else 0.1))) for p, n in sizes.items() for i in range(n)]
    drawn = uncertainty.resampled_scores(spark.createDataFrame(items, SCHEMA)).cache()
    totals = {(r.platform, r.n) for r in drawn.groupBy("platform", "resample").agg({"n": "sum"}).toDF("platform", "resample", "n").collect()}
    assert totals == set(sizes.items())
    got = {r.platform: r for r in uncertainty.top_share_intervals(drawn).collect()}
    shares = plain_shares(items, 4000)
    assert set(got) == set(shares)
    for p, s in shares.items():
        low, high = got[p].low - 1e-9, got[p].high + 1e-9
        assert 0 <= got[p].low <= got[p].high <= 1
        assert np.mean(s < low) <= 0.05 and np.mean(s <= low + 2e-9) >= 0.01
        assert np.mean(s > high) <= 0.05 and np.mean(s >= high - 2e-9) >= 0.01


def test_equal_scores_are_all_at_the_top_and_nothing_gives_nothing(spark):
    same = spark.createDataFrame([("a", "x", str(i), 3) for i in range(5)], SCHEMA)
    row = uncertainty.top_share_intervals(uncertainty.resampled_scores(same, 60)).first()
    assert (row.platform, row.low, row.high) == ("a", 1.0, 1.0)
    assert uncertainty.top_share_intervals(uncertainty.resampled_scores(same.limit(0), 60)).collect() == []


def test_shares_are_those_of_the_scorecard(spark, data_dir):
    params = DEFAULTS.replace(listed_over=10, scored_over=5)
    got = jobs.scorecard_uncertainty(spark, f"{data_dir}/sf0.001", params, 200)
    card = jobs.platform_tier_scorecard(spark, f"{data_dir}/sf0.001", params)
    assert got.columns == ["platform", "n_items", "share_top10", "low", "high"]
    rows = got.collect()
    assert rows and {r[:3] for r in rows} == {tuple(r) for r in card.select("platform", "n_items", "share_top10").collect()}
