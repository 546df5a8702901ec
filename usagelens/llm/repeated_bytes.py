"""Suffix-array removal: bytes inside a string that an earlier document holds too.

Texts are UTF-8 bytes. Every byte covered by a string of ``width`` bytes that also
starts in a document with a smaller doc_id is removed; strings are judged on the
texts as given, overlap freely and never cross documents.

The suffixes of the corpus are sorted one bucket at a time, up to ``width`` bytes:

- The bucket of a suffix is named by the smallest hash among the short grams of its
  first ``width`` bytes, so equal strings share a bucket, and neighbouring suffixes
  mostly do. Each block of documents sends such runs of suffixes as one piece of
  text, and only the first document's copy where a piece repeats in the block.
- Within a bucket, a difference cover modulo 7 picks three of seven places,
  counted from the gram that names the bucket. The strings that start there are
  ranked first. Any suffix then compares by its leading eight bytes, and long ties
  are settled by the rank of the cover place at most three bytes further on.

A task sorts a few of its buckets at a time, and the comparison is by bytes.
A null or empty text has nothing to remove, and rows without a doc_id are left as
they are and remove nothing elsewhere. Rows that repeat a doc_id are not earlier
than each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.blocks import exchange, in_blocks, in_order, partitions, range_edges
from usagelens.llm.sequences import Runs, byte_codes, pack, ranges, sliding_min, text_buffers, unpack

#: Length of the grams that name buckets.
GRAM = 16
#: Pieces whose suffixes are sorted together, unless one bucket holds more.
PIECES_AT_ONCE = 20_000
#: Compression of the pieces' text, which makes up most of what is exchanged.
LEVEL = 6
#: Suffixes whose grams are hashed at a time.
SPAN = 1 << 18
#: An odd factor that spreads the smallest hashes, which crowd near zero, over all key ranges.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: A difference cover modulo 7, and how far each remainder is from the next place of the cover.
PERIOD, COVER, TO_COVER = 7, (0, 1, 3), np.array([0, 0, 1, 0, 3, 2, 1])


def pieces_of(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that one gram names: first suffix, number of suffixes, gram's distance, bucket, text hash."""
    found = []
    index = np.uint64((1 << 22) - 1)
    for low in range(0, len(data), SPAN):
        part = data[low : low + SPAN + width - 1]
        if len(part) < width:
            break
        n = len(part) - width + 1
        runs = Runs(byte_codes(part))
        grams = runs.windows(GRAM)
        smallest = sliding_min((grams & ~index) | np.arange(len(grams), dtype=np.uint64), width - GRAM + 1)[:n]
        gram = (smallest & index).astype(np.int64)
        cut = np.zeros(n + width, dtype=np.int64)
        ends = offsets[np.searchsorted(offsets, low, side="right") : np.searchsorted(offsets, low + len(part), side="left")] - low
        np.add.at(cut, np.maximum(ends - width + 1, 0), 1)
        np.add.at(cut, np.minimum(ends, n), -1)
        inside = np.cumsum(cut[:n]) == 0
        new = np.ones(n, dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, n))
        starts, sizes = starts[inside[starts]], sizes[inside[starts]]
        at = gram[starts]
        found.append((starts + low, sizes, at - starts, grams[at] * SPREAD >> np.uint64(1), runs.between(starts, starts + sizes + width - 1)))
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def merged(starts: np.ndarray, ends: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, in order; ranges at least ``gap`` apart stay separate."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(starts), dtype=bool)
    new[1:] = starts[1:] >= reach[:-1] + gap
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(first) else reach


def equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the keys, the first one foremost, and where a new combination begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, new


def ranks(*keys: np.ndarray) -> np.ndarray:
    order, new = equal_runs(*keys)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new)
    return rank


def first_documents(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, grams: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """For each suffix of the pieces of a bucket, the smallest doc_id that has its first ``width`` bytes.

    Pieces lie in ``text`` from ``starts``; ``sizes`` counts their suffixes and
    ``grams`` says how far into each piece the gram lies.
    """
    eight = np.ndarray((max(0, len(text) - 7),), dtype=">u8", buffer=text.tobytes(), strides=(1,)).astype(np.uint64)
    tail = width - PERIOD
    reach = sizes + PERIOD - 1
    place = ranges(starts, reach)
    phase = (place - np.repeat(starts + grams, reach)) % PERIOD
    cover = place[np.isin(phase, COVER)]
    steps = [*range(0, tail - 7, 8), tail - 8]
    rank = np.zeros(len(text), dtype=np.int64)
    rank[cover] = ranks(*[eight[cover + k] for k in steps])

    suffix = ranges(starts, sizes)
    to_cover = TO_COVER[(suffix - np.repeat(starts + grams, sizes)) % PERIOD]
    order, new = equal_runs(eight[suffix], rank[suffix + to_cover], to_cover, eight[suffix + width - 8])
    smallest = np.minimum.reduceat(np.repeat(docs, sizes)[order], np.flatnonzero(new)) if len(order) else docs[:0]
    first = np.empty(len(order), dtype=np.int64)
    first[order] = smallest[np.cumsum(new) - 1]
    return first


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the other bytes: one row per document."""
    n = partitions(docs)

    def ask(table: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets = text_buffers(table["text"])
        starts, sizes, grams, names, hashes = pieces_of(data, offsets, width)
        row = np.searchsorted(offsets, starts, side="right") - 1
        ids = table["doc_id"].to_numpy()
        known = ~np.isnan(ids) if ids.dtype.kind == "f" else np.ones(len(ids), dtype=bool)
        ids = table["doc_id"].fill_null(0).to_numpy()
        use = known[row]
        starts, sizes, grams, names, hashes, row = (x[use] for x in (starts, sizes, grams, names, hashes, row))
        doc = ids[row]
        order, new = equal_runs(hashes, doc)
        same = np.zeros(len(order), dtype=bool)
        same[1:] = hashes[order[1:]] == hashes[order[:-1]]
        group = np.cumsum(~same) - 1
        repeat = np.empty(len(order), dtype=bool)
        repeat[order] = doc[order] > doc[order[np.flatnonzero(~same)]][group] if len(order) else same
        # A piece that an earlier document of the block holds is settled; its bounds travel with no text.
        done_from, done_to = merged(starts[repeat], starts[repeat] + sizes[repeat] + width - 1)
        send = np.flatnonzero(~repeat)
        send = send[np.argsort(names[send] >> np.uint64(31), kind="stable")]
        edges = range_edges(names[send], n) if len(send) else np.zeros(n + 1, np.int64)
        out = {k: [] for k in ("part", "docs", "at", "sizes", "grams", "text")}
        for k in np.flatnonzero(np.diff(edges)):
            some = np.sort(send[edges[k] : edges[k + 1]])
            out["part"].append(k)
            out["docs"].append(pack(np.diff(doc[some], prepend=0)))
            out["at"].append(pack(np.diff(starts[some], prepend=0)))
            out["sizes"].append(pack(sizes[some].astype(np.uint8)))
            out["grams"].append(pack(grams[some].astype(np.uint8)))
            out["text"].append(pack(data[ranges(starts[some], sizes[some] + width - 1)], LEVEL))
        asker = table["block"][0].as_py()
        if len(done_from):
            out["part"].append(asker)
            out["at"].append(pack(np.concatenate([done_from, done_to])))
            for k in ("docs", "sizes", "grams", "text"):
                out[k].append(None)
        columns = {k: pa.array(v, pa.int32() if k == "part" else pa.binary()) for k, v in out.items()}
        return pa.table({"asker": pa.array([asker] * len(out["part"]), pa.int32()), **columns})

    def answer(table: pa.Table) -> pa.Table:
        sent = table.filter(pa.compute.is_valid(table["text"]))
        done = table.filter(pa.compute.is_null(table["text"])).select(["asker", "part", "at"]).to_pylist()
        out = [(r["asker"], r["part"], r["at"]) for r in done]
        if sent.num_rows:
            blobs = {k: sent[k].to_pylist() for k in ("docs", "at", "sizes", "grams", "text")}
            doc = [np.cumsum(unpack(x, np.int64)) for x in blobs["docs"]]
            ends = np.cumsum([len(x) for x in doc])
            doc, at = np.concatenate(doc), np.concatenate([np.cumsum(unpack(x, np.int64)) for x in blobs["at"]])
            sizes, grams = (np.concatenate([unpack(x, np.uint8) for x in blobs[k]]).astype(np.int64) for k in ("sizes", "grams"))
            text = np.concatenate([unpack(x, np.uint8) for x in blobs["text"]])
            lengths = sizes + width - 1
            starts = np.cumsum(lengths) - lengths
            covered_from, covered_to, piece = compare(text, starts, sizes, grams, doc, at, width)
            asker = np.searchsorted(ends, piece, side="right")
            by_asker = np.argsort(asker, kind="stable")
            limits = np.searchsorted(asker[by_asker], np.arange(sent.num_rows + 1))
            askers, parts = sent["asker"].to_pylist(), sent["part"].to_pylist()
            for k in np.flatnonzero(np.diff(limits)):
                mine = by_asker[limits[k] : limits[k + 1]]
                out.append((askers[k], parts[k], pack(np.concatenate(merged(covered_from[mine], covered_to[mine])))))
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"asker": pa.array(columns[0], pa.int32()), "part": pa.array(columns[1], pa.int32()), "gone": pa.array(columns[2], pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")})
        table = in_order(table)
        data, offsets = text_buffers(table["text"])
        gone = [unpack(x, np.int64).reshape(2, -1) for x in answers["gone"].to_pylist()]
        starts, ends = np.concatenate(gone, axis=1) if gone else np.zeros((2, 0), np.int64)
        # Ranges that touch become one, but not across documents, which are moved apart for this.
        row = np.searchsorted(offsets, starts, side="right") - 1
        starts, ends = merged(starts + row, ends + row, gap=1)
        row = np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
        starts, ends = starts - row, ends - row
        keep = np.ones(len(data), dtype=bool)
        keep[ranges(starts, ends - starts)] = False
        left = np.concatenate([[0], np.cumsum(keep)])[offsets]
        data = data[keep]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": pa.array(np.diff(offsets) - np.diff(left), pa.int64()),
                "n_spans": pa.array(np.bincount(row, minlength=table.num_rows), pa.int64()),
                "kept": pa.array([data[a:b].tobytes() for a, b in zip(left[:-1], left[1:])], pa.binary()),
            }
        )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    asked = ", ".join(f"{k} binary" for k in ("docs", "at", "sizes", "grams", "text"))
    return exchange(in_blocks(docs), ask, asked, answer, "gone binary", finish, schema)


def compare(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, grams: np.ndarray, docs: np.ndarray, at: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges to remove because of the pieces of one key range, and the piece of each range.

    The range holds many buckets, one for each gram. They are sorted a few at a time,
    and a bucket of one piece has nothing to compare.
    """
    eight = np.ndarray((max(0, len(text) - 7),), dtype=">u8", buffer=text, strides=(1,))
    gram = starts + grams
    order, new = equal_runs(eight[gram], eight[gram + 8])
    first = np.flatnonzero(new)
    several = np.diff(np.append(first, len(order))) > 1
    shared = np.repeat(several, np.diff(np.append(first, len(order))))
    chosen, edges = order[shared], np.flatnonzero(np.append(new[shared], True))
    found, at_edge = [], 0
    while at_edge < len(edges) - 1:
        to = max(at_edge + 1, int(np.searchsorted(edges, edges[at_edge] + PIECES_AT_ONCE, side="right")) - 1)
        some = chosen[edges[at_edge] : edges[to]]
        lengths = sizes[some] + width - 1
        smallest = first_documents(text[ranges(starts[some], lengths)], np.cumsum(lengths) - lengths, sizes[some], grams[some], docs[some], width)
        piece = np.repeat(some, sizes[some])
        covered = smallest < docs[piece]
        # Neighbouring suffixes become one range.
        place, piece = ranges(at[some], sizes[some])[covered], piece[covered]
        begins = np.ones(len(place), dtype=bool)
        begins[1:] = (place[1:] != place[:-1] + 1) | (piece[1:] != piece[:-1])
        found.append((np.stack([place[begins], place[np.append(begins[1:], True)] + width]) if len(place) else np.zeros((2, 0), np.int64), piece[begins]))
        at_edge = to
    if not found:
        return (np.zeros(0, np.int64),) * 3
    bounds = np.concatenate([x for x, _ in found], axis=1)
    return bounds[0], bounds[1], np.concatenate([x for _, x in found])
