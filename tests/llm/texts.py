"""Made-up documents for tests: random words, exact and near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = r"[^\x20\x09-\x0D]+"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n)]


def made_up(seed: int = 1, n: int = 120) -> list[tuple]:
    """Rows with a third of near copies, exact copies, a passage in many documents, and odd texts."""
    rng = random.Random(seed)
    base, passage = prose(rng, 150), prose(rng, 60)
    texts: list[str | None] = []
    for i in range(n):
        words = prose(rng, rng.randint(1, 300))
        if i % 3 == 0:
            words = [w if rng.random() > 0.03 * (i % 5) else f"x{rng.random()}" for w in base]
        if i % 4 == 1:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 12) :]
        texts.append(rng.choice([" ", " ", "\n"]).join(words))
    texts += [None, "", " \t\n", "one", "one", "One two", "one TWO", texts[3], texts[4], "é ü ß " * 40, "ab" * 400, "ab" * 300]
    texts.append(" ".join(prose(rng, 6000)))
    return [(7 * i % 1009, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]


def odd_table(spark, rows: list[tuple]):
    """The rows as a table with repeated rows, null columns and further columns of clashing names."""
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(5)
    return df.selectExpr("*", "cast(null as string) block", "1 kept", "doc_id length", "text words", "'x' component_id")
