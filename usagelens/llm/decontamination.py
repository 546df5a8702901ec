"""Benchmark decontamination: documents that hold a benchmark item, word for word or nearly.

Every window of a document that is as long as an item can match it. Windows are
compared by their runs of five words, A-Z lower-cased:

1. Only windows made up mostly of runs that occur in items of their length can be
   similar enough; the rest of the corpus is passed over after one lookup a word.
2. The SimHash fingerprints of the remaining windows are looked up in a multi-index of
   the items' fingerprints: two fingerprints at most ``RADIUS`` bits apart agree in at
   least one of eight blocks but for ``RADIUS // 8`` bits, so none of them is missed.
3. The weighted Jaccard similarity of both bags of runs, where a run counts as often
   as it occurs, decides.

A document with fewer words than an item is compared with it as a whole, by the same
similarity.

Items go to the tasks in passes of at most ``items_per_pass``, so benchmarks of any size
can be used. Items of fewer than five words match only word for word, items without
words never. A null or empty text matches nothing; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.sequences import Words, owners, portions, ranges, shingles, text_buffers, words_of
from usagelens.llm.storage import unused_name

RUN = 5
#: Similar bags of runs differ in about 10 of 64 bits; 24 is five standard deviations more.
RADIUS, BLOCKS = 24, 8
_BIT_COUNTS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def fingerprints(runs: np.ndarray) -> np.ndarray:
    """SimHash of each row of hashed runs, as eight bytes."""
    bits = np.unpackbits(runs.view(np.uint8).reshape(*runs.shape, 8), axis=-1)
    return np.packbits(bits.sum(axis=1, dtype=np.int64) * 2 > runs.shape[1], axis=-1)


def numbered(runs: np.ndarray) -> np.ndarray:
    """Hashes of each run with the number of its repeat, so that as sets they overlap as the bags of runs do."""
    runs = np.sort(runs)
    return runs + (np.arange(len(runs)) - np.searchsorted(runs, runs)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class SameLength:
    """The items of one length in words, indexed by the blocks of their fingerprints."""

    def __init__(self, n_words: int, items: list[tuple[int, np.ndarray]], similarity: float):
        self.n_words, self.width = n_words, min(RUN, n_words)
        self.ids = [i for i, _ in items]
        self.bags = [Counter(runs.tolist()) for _, runs in items]
        self.runs = np.unique(np.concatenate([runs for _, runs in items]))
        self.n_runs = n_words - self.width + 1
        self.similarity = similarity
        # Bags of equal size with this similarity share at least so many runs.
        self.least = math.ceil(2 * self.n_runs * similarity / (1 + similarity) - 1e-9)
        # Every item's numbered runs, sorted, and the item that each belongs to.
        repeats = np.concatenate([numbered(runs) for _, runs in items])
        order = np.argsort(repeats)
        self.repeats, self.owner = repeats[order], (order // self.n_runs).astype(np.int32)
        self.prints = fingerprints(np.stack([runs for _, runs in items]))
        near = _BIT_COUNTS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // BLOCKS
        #: For each block and value, the items whose block is near enough.
        self.index = [near[:, self.prints[:, k]] for k in range(BLOCKS)]

    def matches(self, runs: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(first word, item id, similarity) of the windows among ``runs`` that match; ``inside`` marks runs within one text."""
        hits = np.concatenate([[0], np.cumsum(np.isin(runs, self.runs) & inside)])
        breaks = np.concatenate([[0], np.cumsum(~inside)])
        n = self.n_runs
        starts = np.flatnonzero((hits[n:] - hits[:-n] >= self.least) & (breaks[n:] == breaks[:-n]))
        for at in range(0, len(starts), 4096):
            some = starts[at : at + 4096]
            windows = runs[some[:, None] + np.arange(n)]
            prints = fingerprints(windows)
            likely = np.zeros((len(some), len(self.ids)), dtype=bool)
            for k in range(BLOCKS):
                likely |= self.index[k][prints[:, k]]
            for w, i in zip(*np.nonzero(likely)):
                if _BIT_COUNTS[prints[w] ^ self.prints[i]].sum() <= RADIUS:
                    bag = Counter(windows[w].tolist())
                    shared = (bag & self.bags[i]).total()
                    value = shared / (2 * n - shared)
                    if value >= self.similarity - 1e-9:
                        yield int(some[w]), self.ids[i], value

    def like_whole(self, runs: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item id, similarity) of the items that match a whole text of fewer words, given by its runs."""
        mine = numbered(runs)
        low, high = np.searchsorted(self.repeats, mine), np.searchsorted(self.repeats, mine, "right")
        shared = np.bincount(self.owner[ranges(low, high - low)], minlength=len(self.ids))
        values = shared / (len(runs) + self.n_runs - shared)
        for i in np.flatnonzero(values >= self.similarity - 1e-9):
            yield self.ids[i], float(values[i])


def index_items(rows: list[tuple[int, str | None]], similarity: float) -> list[SameLength]:
    by_length = defaultdict(list)
    for item_id, text in rows:
        hashes = words_of(*text_buffers(pa.array([text], pa.string())), lower=True).hashes
        if len(hashes):
            by_length[len(hashes)].append((item_id, shingles(hashes, min(RUN, len(hashes)))))
    return [SameLength(n, items, similarity) for n, items in sorted(by_length.items())]


def find_items(words: Words, index: list[SameLength]) -> dict[int, dict[int, float]]:
    """For each text that holds items, their ids and best similarities."""
    found: dict[int, dict[int, float]] = defaultdict(dict)
    doc = owners(words.first)
    for width in sorted({group.width for group in index}):
        groups = [g for g in index if g.width == width]
        known = np.unique(np.concatenate([g.runs for g in groups]))
        runs = shingles(words.hashes, width)
        inside = doc[: len(runs)] == doc[width - 1 :] if len(runs) else np.zeros(0, dtype=bool)
        marks = np.zeros(1 << 20, dtype=bool)
        marks[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(marks[(runs & np.uint64(0xFFFFF)).astype(np.int64)] & inside)
        hits = np.bincount(doc[maybe[np.isin(runs[maybe], known)]], minlength=len(words.first) - 1)
        n_runs = np.diff(words.first) - width + 1
        for group in groups:
            for d in np.flatnonzero((n_runs < group.n_runs) & (hits >= group.similarity * group.n_runs - 1e-9) & (hits > 0)):
                found[int(d)].update(group.like_whole(runs[words.first[d] : words.first[d] + n_runs[d]]))
        chosen = hits >= min(g.least for g in groups)
        keep = np.flatnonzero(chosen[doc[: len(runs)]])
        if not len(keep):
            continue
        for group in groups:
            if len(keep) >= group.n_runs:
                for at, item, value in group.matches(runs[keep], inside[keep]):
                    mine = found[int(doc[keep[at]])]
                    mine[item] = max(value, mine.get(item, 0.0))
    return found


def with_items(docs: DataFrame, benchmark: DataFrame, name: str, similarity: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """``docs`` with a column ``name``: the (item_id, similarity) that each row's text holds, in order of the ids.

    Every pass adds what it finds to the row itself, so rows that share a doc_id or have
    none are judged apart.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
    passes = -(-items.count() // items_per_pass)
    held = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
    out = docs.withColumn(name, F.expr("cast(array() as array<struct<item_id: long, similarity: double>>)"))
    for k in range(passes):
        # Passes are dealt by hash, so each collects about items_per_pass items at most.
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()]
        index = docs.sparkSession.sparkContext.broadcast(index_items(rows, similarity))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in portions(batch):
                    hits = find_items(words_of(*text_buffers(part.column("text")), lower=True), index.value)
                    *others, found = part.columns
                    if hits:
                        new = [[{"item_id": i, "similarity": v} for i, v in hits.get(d, {}).items()] for d in range(part.num_rows)]
                        found = pa.array([sorted(a + b, key=lambda x: x["item_id"]) for a, b in zip(found.to_pylist(), new)], held)
                    yield pa.RecordBatch.from_arrays([*others, found], batch.schema.names)

        out = out.mapInArrow(search, out.schema)
    return out


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """doc_id and ``items``, the (item_id, similarity) that each document holds: one row per document."""
    return with_items(docs.select("doc_id", "text"), benchmark, "items", similarity, items_per_pass).select("doc_id", "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, items_per_pass: int = 20_000) -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    name = unused_name(docs, "held_items")
    return with_items(docs, benchmark, name, similarity, items_per_pass).where(F.size(name) == 0).select(docs.columns)
