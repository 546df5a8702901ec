"""Leaked items against a comparison of every window, or a shorter text as a whole, with every item."""

from __future__ import annotations

import random
import re
from collections import Counter

from usagelens.llm import decontamination

from .texts import SCHEMA, WORD, made_up, odd_table, prose


def bag(words: list[str]) -> Counter:
    n = min(5, len(words))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def brute_force(text: str | None, items: dict[int, str | None]) -> set[int]:
    words, found = re.findall(WORD, (text or "").lower()), set()
    for item, its in items.items():
        want = re.findall(WORD, (its or "").lower())
        for i in range(max(1, len(words) - len(want) + 1) if want and words else 0):
            a, b = bag(words[i : i + len(want)]), bag(want)
            if (a & b).total() >= 0.8 * (a | b).total():
                found.add(item)
    return found


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = {i: " ".join(prose(rng, rng.choice([20, 30, 31, 60]))) for i in range(25)} | {90: None, 91: "", 92: "Zq zr zs", 93: "a " * 30}
    rows = made_up(12, 60)[:-1]
    for i in range(40):
        words = items[i % 25].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        if i % 5 == 0:
            words.insert(len(words) - 4, "more")
        rows.append((3000 + i, " ".join(prose(rng, 40) + words + prose(rng, 30)).upper(), "en", "s", 0))
    rows += [(4000, "x zq zr zs", "en", "s", 0), (4001, "zq zr", "en", "s", 0), (4002, "a " * 100, "en", "s", 0)]
    for i in range(25):
        words = items[i].split()
        rows += [(5000 + 10 * i + k, " ".join(words[k // 2 : len(words) - k]), "en", "s", 0) for k in range(1, 10)]
    rows += [(6000 + k, "a " * k, "en", "s", 0) for k in range(20, 30)]
    docs = odd_table(spark, rows)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = {r[0]: brute_force(r[1], items) for r in rows}
    for per_pass in (1000, 10):
        got = decontamination.leaks(docs, benchmark, items_per_pass=per_pass).collect()
        assert {r.doc_id: {x.item_id for x in r.items} for r in got} == want
    assert 5 < sum(bool(x) for d, x in want.items() if d < 5000) < 50
    assert 50 < sum(bool(x) for d, x in want.items() if d >= 5000) < 200
    assert want[6000 + 24] == set() and want[6000 + 25] == {93}
    clean = decontamination.keep_clean(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.select("doc_id").collect()} == {d for d, x in want.items() if not x}
    assert decontamination.leaks(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0
    assert decontamination.leaks(spark.createDataFrame([], SCHEMA), benchmark).count() == 0


def test_rows_are_judged_apart_whatever_their_id(spark):
    """Rows without an id, or with one id and different texts, under any number of passes."""
    items = [(i, " ".join(f"i{i}w{k}" for k in range(20))) for i in range(12)]
    rows = [(None, "quite clean"), (None, items[0][1]), (5, "clean too"), (5, f"{items[3][1]} and {items[11][1]}"), (5, items[7][1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' held_items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (100, 3):
        got = decontamination.leaks(docs, benchmark, items_per_pass=per_pass).collect()
        held = sorted((r.doc_id or 0, [x.item_id for x in r.items]) for r in got)
        assert held == [(0, []), (0, []), (0, [0]), (5, []), (5, [3, 11]), (5, [7])]
        clean = decontamination.keep_clean(docs, benchmark, items_per_pass=per_pass)
        assert sorted((r.doc_id or 0, r.text or "") for r in clean.collect()) == [(0, ""), (0, "quite clean"), (5, "clean too")] and clean.columns == docs.columns
