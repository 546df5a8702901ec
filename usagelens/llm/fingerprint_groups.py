"""Near-duplicate documents by SimHash: groups linked by fingerprints that differ in few bits.

A text's fingerprint has 64 bits; each is 1 if it is set in over half of the hashes of the
text's word shingles. Documents with one fingerprint are one entry of the search, so copies
cost nothing. Fingerprints at most ``radius`` bits apart are found without comparing all:

1. Bits that tend to be equal together are put side by side, and the fingerprint is cut
   into parts of whole bytes, so that what the parts say is as independent as it can be.
2. Each part gets a threshold of its own. By the pigeonhole principle no pair is missed as
   long as the thresholds, each plus one, add up to the radius plus one: then two
   fingerprints within the radius differ in some part by no more than that part's
   threshold. Parts where many fingerprints look alike get a low one, or none at all. The
   thresholds with the least expected work are found by dynamic programming over counts
   of candidates, estimated from how often each byte value occurs in the corpus.
3. Fingerprints meet under the values of their parts, and under the values that the
   threshold allows around them, and are compared in full there.

Within such a list only links that join what was still apart are returned, never all its
pairs. A list of more than ``LIST`` fingerprints is split into pieces, each two of which
are compared by themselves, so that a family of near copies is spread over many tasks.

Null, empty and wordless texts have the fingerprint 0 and are linked like any other; a text
of fewer than ``width`` words is one shingle. Repeated rows each get a row. Rows without a
``doc_id`` are linked too, but never name a group; a group of such rows alone has none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from usagelens.llm.linked import components
from usagelens.llm.sequences import SLICE, owners, portions, text_buffers
from usagelens.llm.storage import stored

SEED, BITS = 42, 64
#: Longest list of fingerprints compared at once, and the work of comparing two against that of shuffling one.
LIST, PAIR_COST = 1024, 0.01
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where(_SPACE, 0x20, np.arange(256)).astype(np.uint8)
_LOWER[65:91] += 32


def bits_of(prints: np.ndarray) -> np.ndarray:
    """One row of 64 bits for each value, the highest bit first."""
    return np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def from_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(">u8").ravel().astype(np.uint64)


def simhashes(column: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each text, A-Z lower-cased and words joined by single spaces."""
    data, offsets = text_buffers(column)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    # One space is kept behind each word, none elsewhere.
    kept = np.append(solid, False)
    kept[ends] = True
    kept = kept[:-1]
    place = np.append(0, np.cumsum(kept))
    joined = _LOWER[data[kept]].tobytes()
    starts, ends = place[starts], place[ends]

    doc, sizes = owners(first), np.diff(first)
    at = np.arange(max(0, len(doc) - width + 1))
    at = at[doc[at] == doc[at + width - 1]]
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    shingles = ((at, at + width - 1, doc[at]), (first[short], first[short + 1] - 1, short))
    counts = np.zeros((len(sizes), BITS), dtype=np.int64)
    for low, high, of in shingles:
        for k in range(0, len(low), SLICE // 8):
            some = slice(k, k + SLICE // 8)
            words = [joined[a:b] for a, b in zip(starts[low[some]].tolist(), ends[high[some]].tolist())]
            hashes = np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))
            docs, edges = np.unique(of[some], return_index=True)
            counts[docs] += np.add.reduceat(bits_of(hashes), edges, axis=0, dtype=np.int64)
    total = np.where(sizes < width, np.minimum(sizes, 1), sizes - width + 1)
    return from_bits(counts * 2 > total[:, None])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and print, the fingerprint as a signed 64-bit number: one row per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                prints = simhashes(part.column("text"), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, print long")


def summed(prints: DataFrame, count, size: int) -> np.ndarray:
    """The sum over all tasks of ``count(prints)``, an array of ``size`` integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    rows = prints.select("print").mapInArrow(read, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(size, dtype=np.int64)
    out[[r["place"] for r in rows]] = [r["n"] for r in rows]
    return out


def correlated_order(together: np.ndarray, n: int) -> np.ndarray:
    """The bits in an order where each follows the ones that it agrees with most, byte by byte.

    ``together`` counts for every two bits how many of ``n`` fingerprints have both set.
    """
    share = together / max(1, n)
    own = np.diag(share)
    spread = np.sqrt(own * (1 - own)) + 1e-9
    alike = np.abs(share - np.outer(own, own)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    order, left = [], set(range(BITS))
    while left:
        group = order[len(order) // 8 * 8 :] or order[-8:]
        best = max(left, key=lambda b: (alike[b, group].sum() if group else alike[b].sum(), -b))
        order.append(best)
        left.remove(best)
    return np.array(order)


class Part(NamedTuple):
    """Bits of the ordered fingerprint that are looked up together, and how many of them may differ."""

    shift: int
    bits: int
    threshold: int


def distances(histogram: np.ndarray) -> np.ndarray:
    """Chance that two fingerprints differ in 0 to 8 bits of a byte with these value counts."""
    share = histogram / max(1, histogram.sum())
    apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    return np.bincount(apart.ravel(), weights=np.outer(share, share).ravel(), minlength=9)


def allocate(histograms: np.ndarray, n: int, radius: int) -> list[Part]:
    """The cut into parts, and their thresholds, with the least expected work for ``n`` fingerprints."""
    chances = [distances(h) for h in histograms]
    plans = []
    for sizes in ((8,), (4, 4), (3, 3, 2), (2, 2, 2, 2)):
        if len(sizes) > radius + 1:
            continue
        # best[s]: least work of the parts so far whose thresholds, each plus one, add up to s.
        best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        at = 0
        for size in sizes:
            chance = np.ones(1)
            for k in range(at, at + size):
                chance = np.convolve(chance, chances[k])
            at += size
            longer: dict[int, tuple[float, list[Part]]] = {}
            for used, (work, parts) in best.items():
                for threshold in range(-1, radius - used + 1):
                    rows = n * sum(math.comb(8 * size, k) for k in range(threshold + 1))
                    pairs = n * n * chance[: threshold + 1].sum()
                    total = work + rows + PAIR_COST * pairs
                    if used + threshold + 1 not in longer or total < longer[used + threshold + 1][0]:
                        longer[used + threshold + 1] = total, [*parts, Part(BITS - 8 * at, 8 * size, threshold)]
            best = longer
        plans.append(best[radius + 1])
    return [p for p in min(plans, key=lambda x: x[0])[1] if p.threshold >= 0]


def joined_lists(values: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For each value of the lists the first one of its list that links lead to, as positions."""
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values)) - 1
    group = np.arange(len(values))
    active, lag = group, 1
    while len(active := active[left[active] >= lag]):
        a = active[group[active] != group[active + lag]]
        a = a[np.bitwise_count(values[a] ^ values[a + lag]) <= radius]
        while len(a := a[group[a] != group[a + lag]]):
            x, y = group[a], group[a + lag]
            np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(group, further := group[group]):
                group = further
        lag += 1
    return group


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all of the different ``prints`` within ``radius`` bits, directly or by others."""
    n = prints.count()
    together = summed(prints, lambda x: (lambda bits: (bits.T @ bits).astype(np.int64).ravel())(bits_of(x).astype(np.float64)), BITS * BITS)
    order = correlated_order(together.reshape(BITS, BITS), n)
    back = np.argsort(order)

    def bytes_counted(x: np.ndarray) -> np.ndarray:
        values = from_bits(bits_of(x)[:, order]).astype(">u8").view(np.uint8).reshape(-1, 8)
        return np.bincount((values + np.arange(8) * 256).ravel(), minlength=2048)

    parts = allocate(summed(prints, bytes_counted, 2048).reshape(8, 256), n, radius)

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = from_bits(bits_of(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))[:, order])
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["print"])

    def values(k: int, part: Part):
        own = F.shiftrightunsigned("print", part.shift).bitwiseAND(F.lit(2**part.bits - 1 if part.bits < 64 else -1))
        near = [sum(1 << b for b in some) for r in range(1, part.threshold + 1) for some in combinations(range(part.bits), r)]
        masks = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m).cast("long") for m in [0, *near]])
        return F.transform(masks, lambda m: F.struct(F.lit(k).alias("part"), own.bitwiseXOR(m).alias("value"), (m == 0).alias("own")))

    looked_up = F.explode(F.concat(*[values(k, p) for k, p in enumerate(parts)])).alias("v")
    entries = prints.select("print").mapInArrow(reorder, "print long").select("print", looked_up).select("print", "v.*")
    long_lists = entries.groupBy("part", "value").count().where(F.col("count") > LIST)
    long_lists = long_lists.select("part", "value", F.ceil(F.col("count") / LIST).alias("pieces"))
    split = entries.join(long_lists, ["part", "value"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    # Every piece of a long list meets each other piece once.
    piece = F.pmod(F.xxhash64("print"), F.col("pieces"))
    split = split.withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    lists = split.groupBy("part", "value", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
    lists = lists.agg(F.collect_set("print").alias("prints"), F.bool_or("own").alias("own")).where("own AND size(prints) > 1").select("prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                some = batch.column(0).slice(k, 256)
                own = some.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                to = joined_lists(own, pa.compute.list_value_length(some).to_numpy(zero_copy_only=False), radius)
                moved = np.flatnonzero(to != np.arange(len(to)))
                ends = [pa.array(from_bits(bits_of(own[x])[:, back]).view(np.int64)) for x in (moved, to[moved])]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return lists.mapInArrow(compare, "a long, b long")


def link_groups(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to."""
    found = stored(fingerprints(docs, width), "fingerprints")
    prints = stored(found.groupBy("print").agg(F.min("doc_id").alias("first")), "different_fingerprints")
    linked = components(near_links(prints, radius))
    placed = prints.join(linked, prints["print"] == linked["member"], "left").withColumn("place", F.coalesce("component", "print"))
    named = placed.groupBy("place").agg(F.min("first").alias("component_id"))
    groups = placed.join(named, "place").select("print", "component_id")
    text = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return found.join(groups, "print").select("doc_id", text, "component_id")
