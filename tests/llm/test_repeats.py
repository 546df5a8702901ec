"""Removed bytes and words against brute force over all windows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from usagelens.llm import repeated_bytes, repeated_words
from usagelens.llm.blocks import range_edges

from .texts import SCHEMA, WORD, made_up, odd_table


def bytes_left(rows: list[tuple], width: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            first.setdefault(data[i : i + width], doc_id)
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        keep = [True] * len(data)
        for i in range(len(data) - width + 1):
            if first[data[i : i + width]] < doc_id:
                keep[i : i + width] = [False] * width
        spans = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        out.append((doc_id, len(data), keep.count(False), spans, bytes(b for b, k in zip(data, keep) if k)))
    return sorted(out)


def words_left(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(r[0], re.findall(WORD, r[1] or "")) for r in rows]
    seen = Counter(tuple(w[i : i + width]) for _, w in texts for i in range(len(w) - width + 1))
    out = []
    for doc_id, w in texts:
        keep = [True] * len(w)
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                keep[i : i + width] = [False] * width
        out.append((doc_id, len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)))
    return sorted(out)


@pytest.mark.parametrize("width", [50, 33])
def test_bytes_equal_brute_force(spark, width):
    rows = made_up(width, 100)
    table = odd_table(spark, rows)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeats(table, width).collect())
    want = bytes_left([tuple(r)[:5] for r in table.collect()], width)
    assert got == want
    assert sum(r[2] for r in got) > 1000


def test_bytes_of_unknown_documents_stay(spark):
    text = "an invented sentence that is longer than fifty bytes, twice over" * 2
    rows = [(None, text, None, None, None), (3, text, None, None, None), (3, text + "!", None, None, None), (5, text, None, None, None)]
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeated_bytes.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, len(text)): 0, (3, len(text)): 0, (3, len(text) + 1): 0, (5, len(text)): len(text)}


@pytest.mark.parametrize("cells", [1 << 10, 1 << 20])
def test_words_equal_brute_force(spark, cells):
    table = odd_table(spark, made_up(9, 100))
    got = sorted(tuple(r) for r in repeated_words.remove_repeats(table, 35, cells).collect())
    assert got == words_left([tuple(r)[:5] for r in table.collect()], 35)
    assert 0 < sum(r[2] for r in got) < sum(r[1] for r in got)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_bytes.remove_repeats(empty).collect() == []
    assert repeated_words.remove_repeats(empty, cells=1 << 10).collect() == []


def test_buckets_spread_over_all_key_ranges():
    data = np.random.default_rng(1).integers(97, 123, 300_000).astype(np.uint8)
    _, sizes, _, names, _ = repeated_bytes.pieces_of(data, np.array([0, len(data)]), 50)
    order = np.argsort(names)
    shares = np.add.reduceat(sizes[order], range_edges(names[order], 20)[:-1]) / sizes.sum()
    assert shares.min() > 0.04 and shares.max() < 0.06
