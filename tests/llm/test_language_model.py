"""Scores against a model counted in plain Python, and against words alone on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from usagelens.llm import language_model

from .texts import SCHEMA, WORD, made_up, odd_table


def tokens(text: str | None) -> list[str]:
    return ["<s>", *re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "</s>"]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_counts(spark, order):
    table = odd_table(spark, made_up(3, 90))
    learn = F.col("doc_id") % 3 != 0
    got = {(r.doc_id, r.n_tokens): r for r in language_model.score(table, learn, order=order).collect()}
    rows = [(r.doc_id, tokens(r.text)) for r in table.collect()]
    assert len(got) == len({(d, len(t) - 1) for d, t in rows})
    counts = Counter()
    for doc_id, t in rows:
        if doc_id % 3:
            counts.update(tuple(t[i : i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1))
    singles = {run[0]: c for run, c in counts.items() if len(run) == 1}
    n = sum(singles.values()) - singles["<s>"]

    def chance(t: list[str], i: int, k: int) -> float:
        """Of word ``i`` after the ``k - 1`` words before it."""
        if k == 1:
            return (singles.get(t[i], 0) + 1) / (n + len(singles) - 1 + 1)
        before = tuple(t[i - k + 1 : i])
        return (counts[(*before, t[i])] + 5 * chance(t, i, k - 1)) / (counts[before] + 5)

    for doc_id, t in rows:
        r = got[doc_id, len(t) - 1]
        assert r.train_tokens == n and r.in_training == (doc_id % 3 != 0)
        assert r.n_known == sum(w in singles for w in t[1:])
        places = range(1, len(t))
        assert math.isclose(r.word_score, sum(math.log10(chance(t, i, 1)) for i in places), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(t, i, min(order, i + 1))) for i in places), rel_tol=1e-9)


def test_contexts_of_two_words_foretell_unseen_texts_better(spark):
    """Each made-up word follows from the two before it together, and from neither alone."""
    draw = random.Random(5)
    texts = []
    for i in range(120):
        numbers = [draw.randrange(12), draw.randrange(12)]
        while len(numbers) < 60:
            numbers.append((numbers[-1] * 5 + numbers[-2] * 7 + (draw.random() < 0.1)) % 12)
        texts.append((i, " ".join(f"w{x}" for x in numbers), None, None, None))
    docs = spark.createDataFrame(texts, SCHEMA)
    pairs, triples = (
        language_model.score(docs, F.col("doc_id") % 3 != 0, order=order).where("NOT in_training").agg(F.sum("score")).first()[0]
        for order in (2, 3)
    )
    assert triples > 0.6 * pairs


def test_nothing_to_learn_or_score(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.score(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA)
    assert language_model.score(one, F.lit(None).cast("boolean")).first().word_score == 0.0
