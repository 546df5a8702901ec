"""Substring removal: words inside a window of words that stands elsewhere too.

A window is ``width`` consecutive words of one document. Every word covered by a
window that also starts at another place of the corpus is removed, wherever that
place is; windows are judged on the texts as given.

Two passes read the corpus. The first counts windows in count-min sketches, one a
partition, which are merged cell by cell. Cells only ever overestimate, so a window
whose cell was hit once is certainly unique. The second pass counts exactly, over
the whole corpus, the windows that the merged sketch takes for repeated. The sketch
has a fixed size, ``cells`` bits for each of its rows, so it can be sent to every
task; on a corpus that overfills it more windows are counted exactly and the result
stays the same.

A null or empty text has no words. Texts of fewer than ``width`` words are kept.
Repeated rows are different places, so each loses the windows they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.blocks import in_blocks, with_totals
from usagelens.llm.sequences import (
    Runs,
    Words,
    owners,
    pack,
    pack_sorted,
    portions,
    ranges,
    text_buffers,
    unpack,
    unpack_sorted,
    words_of,
)

#: Bits of one sketch row, rows of the sketch, and pieces in which sketches are merged.
CELLS, ROWS, PIECES = 1 << 28, 2, 64


def windows_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and 63-bit hash of every window that lies within one text."""
    hashes = Runs(words.hashes).windows(width) >> np.uint64(1)
    doc = owners(words.first)
    at = np.flatnonzero(doc[: len(hashes)] == doc[width - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return at, hashes[at]


def cells_of(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    return ((hashes * np.uint64(2 * row + 1)) >> np.uint64(17 + 11 * row)) % np.uint64(cells)


def sketch(docs: DataFrame, width: int, cells: int = CELLS) -> list[np.ndarray]:
    """For each row of the merged sketch, one bit a cell: whether windows hit it more than once."""
    piece = cells // PIECES

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                _, hashes = windows_of(words_of(*text_buffers(part.column("text"))), width)
                for row in range(ROWS):
                    hit, times = np.unique(cells_of(hashes, row, cells), return_counts=True)
                    edges = np.searchsorted(hit, np.arange(PIECES + 1, dtype=np.uint64) * np.uint64(piece))
                    full = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "piece": pa.array([row * PIECES + k for k, _, _ in full], pa.int32()),
                            "hit": pa.array([pack_sorted(hit[a:b] - np.uint64(k * piece)) for k, a, b in full], pa.binary()),
                            "again": pa.array([pack(np.packbits(times[a:b] > 1)) for _, a, b in full], pa.binary()),
                        }
                    )

    def merge(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(piece, dtype=bool), np.zeros(piece, dtype=bool)
        for hit, again in zip(table["hit"].to_pylist(), table["again"].to_pylist()):
            cell = unpack_sorted(hit).astype(np.int64)
            twice[cell] |= once[cell] | np.unpackbits(unpack(again, np.uint8), count=len(cell)).astype(bool)
            once[cell] = True
        return pa.table({"piece": table["piece"][:1], "twice": pa.array([pack(np.packbits(twice))], pa.binary())})

    partials = docs.select("text").mapInArrow(partial, "piece int, hit binary, again binary")
    merged = partials.groupBy("piece").applyInArrow(merge, "piece int, twice binary")
    rows = [np.zeros(cells // 8, np.uint8) for _ in range(ROWS)]
    for r in merged.toLocalIterator():
        row, k = divmod(r.piece, PIECES)
        rows[row][k * piece // 8 : (k + 1) * piece // 8] = unpack(r.twice, np.uint8)
    return rows


def maybe_repeated(hashes: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Whether every row of the sketch has seen the hash's cell more than once."""
    found = np.ones(len(hashes), dtype=bool)
    for k, bits in enumerate(rows):
        cell = cells_of(hashes, k, len(bits) * 8).astype(np.int64)
        found &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def remove_repeats(docs: DataFrame, width: int = 35, cells: int = CELLS) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the other words joined by one space: one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch(docs, width, cells))

    def candidates(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = windows_of(words, width)
        found = maybe_repeated(hashes, shared.value)
        return at[found], hashes[found]

    def key_counts(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.unique(candidates(words_of(*text_buffers(table["text"])))[1], return_counts=True)]

    def use(table: pa.Table, totals: np.ndarray) -> pa.Table:
        data, offsets = text_buffers(table["text"])
        words = words_of(data, offsets)
        at, hashes = candidates(words)
        at = at[totals[np.searchsorted(np.unique(hashes), hashes)] > 1]
        cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_removed": pa.array(np.diff(removed[words.first]), pa.int64()),
                "kept": joined(data, words, ~gone),
            }
        )

    return with_totals(in_blocks(docs), key_counts, use, "doc_id long, n_words long, n_removed long, kept string")


def joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep]
    count = np.concatenate([[0], np.cumsum(keep)])[words.first]
    room = lengths + 1
    ends = np.concatenate([[0], np.cumsum(room)])
    out = np.full(int(ends[-1]), 0x20, dtype=np.uint8)
    out[ranges(ends[:-1], lengths)] = data[ranges(starts, lengths)]
    # The space after a text's last word belongs to no text.
    texts = [out[ends[a] : max(ends[a], ends[b] - 1)].tobytes() for a, b in zip(count[:-1], count[1:])]
    return pa.array(texts, pa.binary()).cast(pa.string())
