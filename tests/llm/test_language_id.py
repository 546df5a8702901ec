"""Held-out accuracy, forward-backward against all label sequences, and odd texts."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from usagelens.llm import language_id

from .texts import SCHEMA


def test_marginals_equal_all_label_sequences():
    rng = np.random.default_rng(3)
    emission, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([0, 2, 2, 6, 7])
    chance, pairs = language_id.marginals(emission, first, moves)
    want, want_pairs = np.zeros_like(chance), np.zeros_like(pairs)
    for a, b in zip(first[:-1], first[1:]):
        paths = {p: np.exp(sum(emission[a + i, x] for i, x in enumerate(p)) + sum(moves[x, y] for x, y in zip(p, p[1:]))) for p in product(range(3), repeat=b - a)}
        for path, weight in paths.items():
            for i, x in enumerate(path):
                want[a + i, x] += weight / sum(paths.values())
            for x, y in zip(path, path[1:]):
                want_pairs[x, y] += weight / sum(paths.values())
    assert np.allclose(chance, want) and np.allclose(pairs, want_pairs)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    field = language_id.fit(docs.where("doc_id % 4 != 0"), per_language=50)
    got = language_id.identify(docs.where("doc_id % 4 = 0"), field).join(docs, "doc_id")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_rare_language_is_learned(spark):
    # Two made-up languages, one of them in 2 of 3,000 documents.
    docs = [(i, "kolo mako tolo pako " * 3, "aa") for i in range(2998)] + [(i, "strin grint blist " * 3, "bb") for i in (5000, 5001)]
    field = language_id.fit(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert field.languages == ["aa", "bb"]
    got = language_id.identify(spark.createDataFrame([(1, "grint strin blist")], "doc_id long, text string"), field).first()
    assert got.lang_pred == "bb"


def test_switched_and_odd_texts(spark):
    # Two made-up languages.
    a, b = "kolo mako tolo pako " * 10, "strin grint blist "
    docs = [(i, a if i % 2 else b * 12, "aa" if i % 2 else "bb", None, None) for i in range(20)]
    field = language_id.fit(spark.createDataFrame(docs + [(99, None, "aa", None, None), (98, "x", None, None, None)], SCHEMA))
    odd = [(1, a + b, None), (2, None, None), (3, "12 -- …", None), (4, "", None), (1, a + b, None), (None, "STRIN", None)]
    table = spark.createDataFrame(odd, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language_id.identify(table, field).collect()}
    assert (got[1].lang_pred, got[None].lang_pred) == ("aa", "bb") and 0.02 < got[1].shares["bb"] < 0.2
    assert {(got[i].lang_pred, got[i].score) for i in (2, 3, 4)} == {("und", 0.0)}
    nothing = language_id.fit(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language_id.identify(table, nothing).collect()} == {"und"}
    assert language_id.identify(table.limit(0), field).count() == 0
