"""The room that hashes and texts take when they are packed for an exchange."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from usagelens.llm.sequences import pack_sorted, pack_texts, unpack_sorted, unpack_texts


@pytest.mark.parametrize("size", [500, 5000, 50000])
@pytest.mark.parametrize("unused", [0, 10])
def test_sorted_hashes_take_hardly_more_room_than_they_must(size, unused):
    hashes = np.unique(np.random.default_rng(size).integers(0, 2 ** (63 - unused), size, dtype=np.uint64)) << np.uint64(unused)
    blob = pack_sorted(hashes)
    assert np.array_equal(unpack_sorted(blob), hashes)
    least = np.log2(2.0 ** (63 - unused) / size) + np.log2(np.e)
    assert 8 * (len(blob) - 40) / size < least + 1.2


@pytest.mark.parametrize("values", [[], [0], [0, 0], [2**64 - 1], [3, 2**63], [8, 8, 16], range(1000)])
def test_any_ascending_values_return(values):
    values = np.array(values, dtype=np.uint64)
    assert np.array_equal(unpack_sorted(pack_sorted(values)), values)


def test_texts_return_with_their_nulls():
    texts = ["one two", "", None, "é ü ß " * 40]
    packed = pack_texts(pa.array(texts))
    assert unpack_texts(pa.chunked_array([packed])).to_pylist() == texts
    assert len(packed[3].as_py()) < 40
