"""Worked examples small enough to check by hand, from report lines to results."""

from __future__ import annotations

import datetime as dt

import pytest

from reports import compact_items, country_lines, registry
from usagelens import DEFAULTS
from usagelens.plans import cohorts, composition, origins, scoring, tiers

ITEMS = [
    ("a1", "Alpha", "Article", "2020", "Jan-2020=4 Dec-2020=6 Jan-2021=99"),
    ("a2", "Alpha", "Article", "2020", "Nov-2020=5 Oct-2021=15 Nov-2021=99"),
    ("a3", "Alpha", "Thesis or Dissertation", "2021", "Jan-2021=0 Mar-2021=7"),
    ("a4", "Alpha", "Article", "2022", "Feb-2023=50"),
    ("a5", "Alpha", "Article", "n.d.", "Jan-2020=9"),
    ("b1", "Beta", "Article", "2021", "Jun-2021=30"),
    ("b2", "Beta", "Article", "2022", "Jan-2023=1 Dec-2023=39"),
    ("b3", "Beta", "Thesis or Dissertation", "2020", "May-2020=7"),
    ("b4", "Beta", None, "2022", "Jul-2022=3"),
    ("g1", "Gamma", "Article", "2020", "Jan-2020=500"),
    ("g2", "Gamma", "Article", "2020", "Jan-2020=500"),
    ("d1", "Delta", "Article", "2020", "Jan-2020=500"),
    ("d2", "Delta", "Article", "2020", "Jan-2020=500"),
    ("t1", "Tiny", "Article", "2020", "Jan-2020=500"),
]
REGISTRY = [
    ("Alpha", "UK", "University"),
    ("Beta", "UK", "University consortium"),
    ("Gamma", "UK", "Research institute"),
    ("Delta", "IE", "University"),
    ("Tiny", "UK", "University"),
]
PARAMS = DEFAULTS.replace(listed_over=1, scored_over=3, top_types=2)


@pytest.fixture(scope="module")
def chain(spark):
    items = compact_items(spark, ITEMS)
    lines = cohorts.publication_year_lines(items, PARAMS)
    cohort = cohorts.peer_cohort(lines, registry(spark, REGISTRY), PARAMS)
    scores = scoring.first_year_scores(scoring.item_months(scoring.scoring_lines(lines, cohort, PARAMS)), PARAMS)
    flags = tiers.tier_flags(scores, tiers.type_thresholds(scores), PARAMS)
    card = tiers.platform_scorecard(flags)
    return {"cohort": cohort, "scores": scores, "flags": flags, "card": card, "spark": spark}


def test_peer_cohort_is_strict_and_filters_registry(chain):
    got = {(r.platform, r.n_items) for r in chain["cohort"].collect()}
    assert got == {("Alpha", 4), ("Beta", 4)}


def test_first_year_scores_and_flags(chain):
    got = {
        r.item_id: (r.end_month, r.score, r.top10, r.top25, r.top50)
        for r in chain["scores"].join(chain["flags"].select("item_id", "top10", "top25", "top50"), "item_id").collect()
    }
    d = dt.date
    assert got == {
        "a1": (d(2020, 12, 1), 10, 0, 0, 0),
        "a2": (d(2021, 10, 1), 20, 0, 0, 0),
        "a3": (d(2022, 2, 1), 7, 1, 1, 1),
        "b1": (d(2022, 5, 1), 30, 0, 0, 1),
        "b2": (d(2023, 12, 1), 40, 1, 1, 1),
        "b3": (d(2021, 4, 1), 7, 1, 1, 1),
        "b4": (d(2023, 6, 1), 3, 1, 1, 1),
    }


def test_type_thresholds_interpolate(chain):
    got = {r.item_type: (r.p50, r.p75, r.p90, r.n_items) for r in tiers.type_thresholds(chain["scores"]).collect()}
    assert got == {
        "Article": (25.0, 32.5, 37.0, 4),
        "Thesis or Dissertation": (7.0, 7.0, 7.0, 2),
        None: (3.0, 3.0, 3.0, 1),
    }


def test_scorecard_counts(chain):
    got = {(r.platform, r.n_items, r.n_top10, r.n_top25, r.n_top50) for r in chain["card"].collect()}
    assert got == {("Alpha", 3, 1, 1, 1), ("Beta", 4, 3, 3, 4)}
    for r in chain["card"].collect():
        assert r.share_top10 == pytest.approx(r.n_top10 / r.n_items)


def test_scores_by_publication_year(chain):
    rows = [
        ("2020", "Alpha", "Article", "a1", 10), ("2020", "Beta", "Article", "b1", 30),
        ("2021", "Alpha", "Article", "a2", 50), ("2020", "Alpha", None, "a3", 0), ("2021", "Alpha", None, "a4", 5),
        ("2020", "Alpha", "Book", "a5", 4), ("2022", "Beta", "Book", "b2", 8),
    ]
    scores = chain["spark"].createDataFrame(rows, "publication_year string, platform string, item_type string, item_id string, score long")
    by = ("publication_year", "item_type")
    limits = tiers.type_thresholds(scores, by)
    got = {(r.item_type, r.publication_year): (r.n_items, r.p50, r.p90, r.p50_ratio) for r in tiers.threshold_drift(limits).collect()}
    assert got == {
        ("Article", "2020"): (2, 20.0, 28.0, None),
        ("Article", "2021"): (1, 50.0, 50.0, 2.5),
        (None, "2020"): (1, 0.0, 0.0, None),
        (None, "2021"): (1, 5.0, 5.0, None),
        ("Book", "2020"): (1, 4.0, 4.0, None),
        ("Book", "2022"): (1, 8.0, 8.0, None),
    }
    card = tiers.scorecard_by_publication_year(tiers.tier_flags(scores, limits, by=by)).collect()
    assert {(r.publication_year, r.platform, r.n_items, r.n_top10, r.top10_rank) for r in card} == {
        ("2020", "Alpha", 3, 2, 2), ("2020", "Beta", 1, 1, 1), ("2021", "Alpha", 2, 2, 1), ("2022", "Beta", 1, 1, 1),
    }


def test_focus_platforms_against_peers(chain):
    p = PARAMS.replace(focus_a="Alpha", focus_b="Absent")
    common = composition.common_item_types(chain["scores"], p)
    got = {(r.platform, r.item_type): (r.focus_items, r.peer_items, r.focus_top50, r.peer_top50, r.gap_top50) for r in tiers.focus_type_gap(chain["flags"], common, p).collect()}
    assert got == {
        ("Alpha", "Article"): (2, 4, 0.0, 0.5, -0.5),
        ("Alpha", "Thesis or Dissertation"): (1, 2, 1.0, 1.0, 0.0),
        ("Absent", "Article"): (0, 4, None, 0.5, None),
        ("Absent", "Thesis or Dissertation"): (0, 2, None, 1.0, None),
    }


def test_bands_of_reported_platforms(chain):
    bands = tiers.tier_bands(chain["card"], PARAMS).collect()
    assert {r.platform for r in bands} == {"Beta"}
    assert [r.share for r in sorted(bands, key=lambda r: r.band_order)] == pytest.approx([0.75, 0.0, 0.25, 0.0])
    assert all(r.totals_one for r in bands)
    bounds = tiers.band_stack_bounds(tiers.tier_bands(chain["card"], PARAMS)).collect()
    assert max(r.upper for r in bounds) == pytest.approx(1.0)


@pytest.mark.parametrize(("top_types", "want"), [(2, {"Article": 2, "Thesis or Dissertation": 1}), (3, {"Article": 2, "Thesis or Dissertation": 1, None: 1})])
def test_type_mix_totals_over_common_types(chain, top_types, want):
    p = PARAMS.replace(top_types=top_types)
    reported = cohorts.reported_cohort(chain["card"], p)
    mix = composition.platform_type_mix(chain["scores"], reported, composition.common_item_types(chain["scores"], p), p).collect()
    assert {r.item_type: r.n_items for r in mix} == want
    assert {r.n_total for r in mix} == {sum(want.values())}


COUNTRIES = [
    ("Alpha", "Article", "GB", "Unique_Item_Requests", 50),
    ("Alpha", "Article", "GB", "Total_Item_Requests", 999),
    ("Alpha", "Article", "US", "Unique_Item_Requests", 25),
    ("Alpha", "Article", "DE", "Unique_Item_Requests", 25),
    ("Alpha", "Article", "FR", "Unique_Item_Requests", 5),
    ("Beta", "Article", "US", "Unique_Item_Requests", 25),
    ("Beta", "Thesis or Dissertation", "GB", "Unique_Item_Requests", 10),
    ("Beta", "Thesis or Dissertation", "US", "Unique_Item_Requests", 30),
    ("Beta", "Thesis or Dissertation", "IN", "Unique_Item_Requests", 80),
    ("Beta", "Thesis or Dissertation", "IN", "Unique_Item_Requests", None),
    ("Beta", None, "FR", "Unique_Item_Requests", 70),
    ("Gamma", "Article", "CN", "Unique_Item_Requests", 500),
]


def test_origin_comparison(spark):
    rows = origins.distinct_country_rows(country_lines(spark, COUNTRIES))
    peers = spark.createDataFrame([("Alpha",), ("Beta",)], "platform string")
    p = DEFAULTS.replace(focus_a="Alpha", focus_b="Beta", top_countries=2)
    got = {(r.segment, r.country): (r.downloads, round(r.share, 6)) for r in origins.origin_comparison(rows, peers, p).collect()}
    assert got == {
        ("A", "GB"): (50, 0.5),
        ("A", "DE"): (25, 0.25),
        ("A", "US"): (25, 0.25),
        ("B", "FR"): (70, 0.56),
        ("B", "US"): (55, 0.44),
        ("peer theses", "US"): (30, 0.75),
        ("peer theses", "GB"): (10, 0.25),
        ("peer other", "GB"): (50, 0.5),
        ("peer other", "US"): (50, 0.5),
    }


def test_zero_total_segment_has_null_share(spark):
    rows = country_lines(spark, [("Alpha", "Article", "GB", "Unique_Item_Requests", 0)])
    got = origins.platform_origins(rows, "Alpha", DEFAULTS).collect()
    assert [(r.country, r.downloads, r.share) for r in got] == [("GB", 0, None)]


def test_shuffled_input_gives_same_scores(spark, chain):
    items = compact_items(spark, list(reversed(ITEMS))).repartition(5)
    lines = cohorts.publication_year_lines(items, PARAMS)
    cohort = cohorts.peer_cohort(lines, registry(spark, REGISTRY), PARAMS)
    scores = scoring.first_year_scores(scoring.item_months(scoring.scoring_lines(lines, cohort, PARAMS)), PARAMS)
    assert sorted(scores.collect(), key=str) == sorted(chain["scores"].collect(), key=str)
