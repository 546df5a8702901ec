"""Fingerprints, candidate search and components against brute force over all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from usagelens.llm import fingerprint_groups, linked

from .texts import SCHEMA, WORD, made_up, odd_table


def simhash(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(keys: list[int], near) -> dict[int, int]:
    """The smallest key that each can reach."""
    group = {k: k for k in keys}

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    for a in keys:
        for b in keys:
            if a < b and near(a, b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: root(k) for k in keys}


def test_groups_equal_brute_force(spark):
    rows = made_up(2, 150)
    got = fingerprint_groups.link_groups(odd_table(spark, rows)).collect()
    prints = {r[0]: simhash(r[1]) for r in rows}
    group = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter((r[0], f"{prints[r[0]]:016x}", group[r[0]]) for r in rows + rows[:3])
    assert 10 < len(set(group.values())) < len(rows) - 10


@pytest.mark.parametrize("limit", [4, 1024])
def test_no_near_pair_is_lost_whatever_the_cut(spark, monkeypatch, limit):
    """Clustered values, with lists long enough to be split, under every number of parts."""
    monkeypatch.setattr(fingerprint_groups, "LIST", limit)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)}
    signed = {v: v - 2**64 if v >= 2**63 else v for v in values}
    want = reachable(sorted(signed.values()), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    prints = spark.createDataFrame([(v,) for v in signed.values()], "print long")
    plans = [[(32, 32, 1), (0, 32, 1)], [(40, 24, 1), (16, 24, 0), (0, 16, 0)], [(40, 24, 1), (16, 24, 1)], [(48, 16, 0), (32, 16, 0), (16, 16, 0), (0, 16, 0)]]
    for plan in plans:
        monkeypatch.setattr(fingerprint_groups, "allocate", lambda *_: [fingerprint_groups.Part(*p) for p in plan])
        found = {r.member: r.component for r in linked.components(fingerprint_groups.near_links(prints)).collect()}
        assert {v: found.get(v, v) for v in want} == want


def test_thresholds_cover_the_radius_and_grow_wider_parts_with_the_corpus():
    even = np.full((8, 256), 1000)
    for radius in (0, 1, 3, 5):
        for n in (100, 10**6, 10**9):
            parts = fingerprint_groups.allocate(even, n, radius)
            assert sum(p.threshold + 1 for p in parts) == radius + 1
    widths = [max(p.bits for p in fingerprint_groups.allocate(even, n, 3)) for n in (10**4, 10**9)]
    assert widths == [16, 32]
    # Two bytes that hardly ever differ select nothing, so they are not looked up.
    dull = even.copy()
    dull[:2, 1:] = 0
    assert all(p.shift != 48 for p in fingerprint_groups.allocate(dull, 10**7, 3) if p.bits == 16)


def test_correlated_bits_stand_together():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2, (4000, 8))
    bits = np.concatenate([base[:, k % 8 : k % 8 + 1] for k in range(64)], axis=1) ^ (rng.random((4000, 64)) < 0.1)
    order = fingerprint_groups.correlated_order(bits.T @ bits, len(bits))
    assert sorted(order) == list(range(64))
    assert all(len({b % 8 for b in order[k : k + 8]}) == 1 for k in range(0, 64, 8))


def test_chains_take_few_rounds(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(linked, "checkpointed", lambda df: calls.append(1) or df.checkpoint())
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5000), (7001, 7000)]
    found = {r.member: r.component for r in linked.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1001)} | {7000: 7000, 7001: 7000}
    assert (len(calls) - 1) / 4 <= 12


def test_rows_without_id_and_no_rows(spark):
    rows = [(None, "a b c d"), (4, "a b  C d"), (3, None), (None, ""), (None, "quite another text")]
    got = fingerprint_groups.link_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (0, 4), (3, 3), (4, 4)]
    assert fingerprint_groups.link_groups(spark.createDataFrame([], SCHEMA)).collect() == []
