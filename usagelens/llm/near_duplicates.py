"""Near-duplicate documents by bottom-k sketches of word shingles, without losing a link.

A document's set holds its distinct runs of ``width`` words, each a 63-bit hash.
Two documents are linked when the overlap of their sets reaches ``similarity``.

One order of all shingles, rare ones first and then by hash, is shared by the whole
corpus. Sets as similar as asked must share one of their first
``size - ceil(similarity * size) + 1`` shingles in any such order, so only that
bottom part of each set enters the inverted lists. Documents with equal sets form
one class and are represented by their smallest id.

Links are confirmed in two steps. First each class is compared with the one it
shares most lists with, which joins large families of copies by a star of links
and not by all their pairs. Then every pair of a list that is still in different
components is compared: the smallest hashes of both sets estimate the overlap of
their union and dismiss hopeless pairs, and the full sets decide the rest.

Null, empty and wordless texts have an empty set and no links; a text of fewer
than ``width`` words counts as one shingle. Repeated rows each get their own row.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.blocks import in_blocks, with_totals
from usagelens.llm.linked import components
from usagelens.llm.sequences import owners, shingles, text_buffers, words_of
from usagelens.llm.storage import checkpointed, stored, unused_name

#: Smallest hashes compared before full sets, and the share of them below which a pair is dismissed.
SKETCH, DISMISS = 64, 0.5


def shingle_sets(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of the distinct shingles of each text, sorted."""
    words = words_of(*text_buffers(column), lower=True)
    sizes = np.diff(words.first)
    doc = owners(words.first)
    n = max(0, len(doc) - width + 1)
    whole = doc[:n] == doc[width - 1 :]
    doc, found = doc[:n][whole], shingles(words.hashes, width)[whole]
    for k in range(1, width):
        short = np.flatnonzero(sizes == k)
        at = words.first[short]
        if len(at):
            doc = np.concatenate([doc, short])
            found = np.concatenate([found, shingles(words.hashes[at[:, None] + np.arange(k)].ravel(), k)[::k]])
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order] >> np.uint64(1)
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return doc[new], found[new]


def sketches(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """doc_id, n_shingles, n_shared (shingles that other documents hold too), class_key, the full set and its bottom part.

    Documents that share nothing of their bottom part carry no set.
    """

    def key_counts(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.unique(shingle_sets(table["text"], width)[1], return_counts=True)]

    def use(table: pa.Table, totals: np.ndarray) -> pa.Table:
        doc, found = shingle_sets(table["text"], width)
        keys = np.unique(found)
        spread = totals[np.searchsorted(keys, found)]
        size = np.bincount(doc, minlength=table.num_rows)
        first = np.concatenate([[0], np.cumsum(size)])
        order = np.lexsort((found, spread, doc))
        shared = np.bincount(doc, weights=spread > 1, minlength=table.num_rows).astype(np.int64)
        rows = {"doc_id": table["doc_id"], "n_shingles": pa.array(size, pa.int64()), "n_shared": pa.array(shared)}
        names, sets, bottoms = [], [], []
        for k in range(table.num_rows):
            a, n = first[k], int(size[k])
            bottom = order[a : a + n - math.ceil(similarity * n - 1e-9) + 1] if n else order[:0]
            bottom = found[bottom[spread[bottom] > 1]].view(np.int64)
            whole = found[a : a + n]
            names.append(hashlib.md5(whole.tobytes()).digest() if len(bottom) else None)
            sets.append(whole.view(np.int64) if len(bottom) else None)
            bottoms.append(bottom if len(bottom) else None)
        rows |= {
            "class_key": pa.array(names, pa.binary()),
            "shingles": pa.array(sets, pa.list_(pa.int64())),
            "bottom": pa.array(bottoms, pa.list_(pa.int64())),
        }
        return pa.table(rows)

    schema = "doc_id long, n_shingles long, n_shared long, class_key binary, shingles array<long>, bottom array<long>"
    return with_totals(in_blocks(docs), key_counts, use, schema)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are as similar as asked."""
    one = lambda side: sets.select(F.col("member").alias(side), F.col("shingles").alias(f"set_{side}"))
    small = lambda side: sets.select(F.col("member").alias(side), F.slice("shingles", 1, SKETCH).alias(f"low_{side}"))
    union = F.slice(F.array_sort(F.array_union("low_a", "low_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("low_a", "low_b")))
    likely = pairs.join(small("a"), "a").join(small("b"), "b").where(both >= DISMISS * F.size(union)).select("a", "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b") - shared
    return likely.join(one("a"), "a").join(one("b"), "b").where(shared >= F.ceil(total * similarity - 1e-9)).select("a", "b")


def link_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable by links) and kept, one row per document."""
    found = stored(sketches(docs, width, similarity), "shingle_sets")
    classes = found.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("member"))
    chosen = found.join(classes, "class_key").where("doc_id = member").dropDuplicates(["member"])
    sets = stored(chosen.select("member", "n_shingles", "n_shared", "shingles", "bottom"), "class_sets")
    lists = sets.select("member", "n_shingles", "n_shared", F.size("bottom").alias("weight"), F.posexplode("bottom").alias("place", "shingle"))
    # What a set can still share from this shingle on, if it shares none of its rarer ones.
    lists = lists.select("member", "n_shingles", "weight", "shingle", (F.col("n_shared") - F.col("place")).alias("left"))
    pivots = lists.groupBy("shingle").agg(F.max_by("member", F.struct("weight", -F.col("member"))).alias("pivot"), F.count("*").alias("n"))
    lists = checkpointed(lists.join(pivots.where("n > 1").drop("n"), "shingle"))

    votes = lists.where("pivot != member").groupBy("member", "pivot").count()
    best = votes.groupBy("member").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("pivot"))
    pairs = best.select(F.least("member", "pivot").alias("a"), F.greatest("member", "pivot").alias("b")).distinct()
    stars = checkpointed(confirmed(pairs, sets, similarity))
    joined = components(stars)

    placed = lists.join(joined, "member", "left").withColumn("component", F.coalesce("component", "member"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = placed.join(mixed.select("shingle"), "shingle")
    kept = ("member", "component", "n_shingles", "left")
    side = lambda s: open_lists.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in kept])
    least_overlap = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (similarity / (1 + similarity)) - 1e-6
    may_link = F.least("left_a", "left_b") >= least_overlap
    apart = (F.col("member_a") < F.col("member_b")) & (F.col("component_a") != F.col("component_b"))
    pairs = side("a").join(side("b"), "shingle").where(apart & may_link)
    rest = confirmed(pairs.select(F.col("member_a").alias("a"), F.col("member_b").alias("b")).distinct(), sets, similarity)

    linked = components(stars.union(rest))
    groups = classes.join(linked, "member", "left").select("class_key", F.coalesce("component", "member").alias("component_id"))
    grouped = found.where("class_key IS NOT NULL").join(groups, "class_key").select("doc_id", "n_shingles", "component_id")
    alone = found.where("class_key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def keep_one(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without near copies, and the smallest id of each group, with all their columns.

    Of rows that repeat both doc_id and text one is kept. Rows without a doc_id are
    compared like all others, named by a hash of their text above usual ids, so that
    a copy with a doc_id is kept before them.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    name = unused_name(docs, "row_name")
    named = docs.withColumn(name, F.coalesce("doc_id", unnamed))
    groups = link_groups(named.select(F.col(name).alias("doc_id"), "text"), width, similarity)
    rows = groups.groupBy(F.col("doc_id").alias(name)).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    single = named.join(rows.where("NOT kept OR n > 1").select(name), name, "left_anti")
    repeated = named.join(rows.where("kept AND n > 1").select(name), name, "left_semi")
    return single.union(repeated.dropDuplicates([name, "text"]).select(single.columns)).select(docs.columns)
