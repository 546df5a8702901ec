"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import re

import pytest

from usagelens.llm import near_duplicates

from .texts import SCHEMA, WORD, made_up, odd_table


def shingle_set(text: str | None, width: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(WORD, lower)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows: list[tuple], width: int) -> dict[int, tuple[int, int]]:
    sets = {r[0]: shingle_set(r[1], width) for r in rows}
    group = {d: d for d in sets}

    def root(d: int) -> int:
        while group[d] != d:
            d = group[d]
        return d

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    rows = made_up(width, 150)
    got = near_duplicates.link_groups(odd_table(spark, rows), width).collect()
    assert len(got) == len(rows) + 3
    want = brute_force(rows, width)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len({c for _, c in want.values()}) < len(rows) - 10


def test_keep_one_keeps_columns_and_the_first_of_each_group(spark):
    rows = made_up(4, 60)
    docs = odd_table(spark, rows)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (_, c) in brute_force(rows, 5).items() if d == c)


def test_keep_one_of_repeated_rows_and_rows_without_id(spark):
    text = [" ".join(f"{x}{i}" for i in range(60)) for x in "abc"]
    rows = [(5, text[0])] * 3 + [(None, text[0]), (None, text[1]), (None, text[1]), (None, text[1] + " more"), (7, text[2]), (9, text[2]), (8, ""), (8, "")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept) == [(0, "b"), (5, "a"), (7, "c"), (8, "")]


def test_empty_table(spark):
    assert near_duplicates.link_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_successive_versions_of_a_text_are_one_group(spark):
    """Each version replaces a few words of the one before, so only neighbours are alike."""
    words = [f"w{i}" for i in range(120)]
    versions = []
    for k in range(60):
        versions.append((100 + k, " ".join(words), "en", "s", 0))
        words[5 * k % 120 : 5 * k % 120 + 5] = [f"v{k}x{i}" for i in range(5)]
    got = {r.doc_id: r.component_id for r in near_duplicates.link_groups(spark.createDataFrame(versions, SCHEMA)).collect()}
    assert got == {d: c for d, (_, c) in brute_force(versions, 5).items()} and set(got.values()) == {100}


def test_a_column_with_the_name_of_a_helper_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "mine"), (2, "a b c d e f", "too")], "doc_id long, text string, row_name string")
    assert [tuple(r) for r in near_duplicates.keep_one(docs).collect()] == [(1, "a b c d e f", "mine")]
