"""Hashing texts by the batch: words, runs of symbols and sampled anchors, as numpy arrays.

These helpers run inside Spark tasks on the buffers of an Arrow column. A word
is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. All hashes are 64 bits wide and depend on content alone, so
equal strings meet wherever their documents are processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

#: Bytes hashed at a time, so that working arrays stay small whatever the batch holds.
SLICE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and offsets of each text in them. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batch: pa.RecordBatch, column: str = "text", limit: int = 8 * SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``limit`` text bytes, or of one longer text."""
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may pick a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[:1] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class Runs:
    """Hashes of any runs of a symbol sequence, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse = _powers(1 << max(16, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` symbols, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


class Words(NamedTuple):
    """Words of a batch: hashes, byte starts and ends, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """All words of the texts in order; ``lower`` ignores the case of A-Z in hashes, ``apart`` marks the bytes between words."""
    space = apart[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    solid = ~space
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= space[:-1] | edge[1:-1]
    stops[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE, side="right")))
        piece = data[low : ends[to - 1]]
        runs = Runs(_BYTE_CODES[_LOWER[piece] if lower else piece])
        hashes[at:to] = runs.between(starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """One 64-bit symbol for each byte."""
    return _BYTE_CODES[data]


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words, by its first word."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """The text of each word, given the first word of each text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total) + shift


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """An integer array as compressed bytes; equal high bytes of neighbours cost next to nothing."""
    wide = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, wide).T
    return zstandard.ZstdCompressor(level=level).compress(planes.tobytes())


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    wide = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(wide, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as differences, without the low bits that are zero in all of them.

    The low bytes of differences between hashes are random and stay as they are. The
    high bytes are compressed, which they do better apart from the others.
    """
    used = int(np.bitwise_or.reduce(values))
    unused = max(0, (used & -used).bit_length() - 1)
    steps = np.diff(values >> np.uint64(unused), prepend=np.uint64(0))
    plain = min(7, int(np.median(steps)).bit_length() // 8) if len(steps) else 0
    planes = np.ascontiguousarray(steps).view(np.uint8).reshape(-1, 8).T
    high = zstandard.ZstdCompressor(level=1).compress(planes[plain:].tobytes())
    return bytes([unused, plain]) + high + planes[:plain].tobytes()


def unpack_sorted(blob: bytes) -> np.ndarray:
    unused, plain = blob[:2]
    high = np.frombuffer(zstandard.ZstdDecompressor().decompress(memoryview(blob)[2:]), np.uint8).reshape(8 - plain, -1)
    low = np.frombuffer(blob, np.uint8)[len(blob) - plain * high.shape[1] :].reshape(plain, high.shape[1])
    steps = np.ascontiguousarray(np.concatenate([low, high]).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64) << np.uint64(unused)


def pack_texts(column: pa.Array) -> pa.Array:
    """Each text compressed by itself. Nulls stay null."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.array([compress(x.as_buffer()) if x.is_valid else None for x in column], pa.binary())


def unpack_texts(column: pa.ChunkedArray) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([decompress(x.as_buffer()) if x.is_valid else None for x in column], pa.large_binary()).view(pa.large_string())
