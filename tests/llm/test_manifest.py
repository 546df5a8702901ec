"""Trees and proofs against ones built in one list, and changed rows that no longer lead to the root."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from usagelens.llm import manifest

from .texts import SCHEMA, odd_table

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of its path from below."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, k in zip(paths, at):
            low = k - k % 3
            path.append(("".join(level[low:k]), "".join(level[k + 1 : low + 3])))
        level = [digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
        at = [k // 3 for k in at]
    return level[0], paths


def brute_force(rows: list[tuple]) -> list[tuple]:
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(by_source[s])]) for s in names]
    root, above = tree([top for top, _ in trees])
    out = []
    for name, (top, paths), more in zip(names, trees, above):
        out += [(known and doc_id or None, name, x, top, root, path + more) for (known, doc_id, x), path in zip(sorted(by_source[name]), paths)]
    return sorted(out, key=str)


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_proofs_equal_brute_force(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "DEPTH", depth)
    sources = [None, "", "b", "é", "Z"] + [f"s{k}" for k in range(depth)]
    rows = [(i + 1, sources[i % len(sources)] if i % 3 else "b", "en", i, f"text\n{i}") for i in range(70)]
    rows += [(500, "alone", None, None, None), (None, "b", "en", 1, ""), (7, "b", "en", 1, "again"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(4)
    docs = docs.withColumn("leaf", manifest.leaf([F.col(c) for c in COLUMNS])).withColumn("rank", F.lit("other"))
    got = manifest.prove(docs, "leaf", keep=["rank", "text"]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    found = sorted([(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got], key=str)
    assert found == brute_force(rows)
    assert all(r.folded == r.root and r["rank"] == "other" for r in got)


def test_a_changed_row_does_not_fold_into_the_root(spark):
    docs = odd_table(spark, [(i, f"text {i}", "en", f"s{i % 3}", i) for i in range(20)])
    values = lambda text: manifest.leaf([F.col("doc_id"), F.col("source"), text])
    docs = docs.withColumn("leaf", values(F.col("text"))).withColumn("changed", values(F.concat("text", F.lit("."))))
    got = manifest.prove(docs, "leaf", keep=["changed"]).select("root", manifest.fold(F.col("changed"), F.col("proof")).alias("folded")).collect()
    assert len(got) == 23 and all(r.folded != r.root for r in got)


def test_one_row_and_no_rows(spark):
    one = manifest.prove(spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string"), "leaf").collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [("x", "x", "x", [])]
    assert manifest.prove(spark.createDataFrame([], SCHEMA + ", leaf string"), "leaf").collect() == []
