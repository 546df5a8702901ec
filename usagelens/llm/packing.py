"""Packing tokenized documents into sequences of fixed size, planned on the histogram of lengths.

Only documents longer than a sequence are cut, into full pieces and a rest. The plan
looks at how many pieces have each length, never at the pieces: lengths are taken
from the longest down, and all pieces of a length go to the sequences whose free room
they fit best, many equal sequences at a time. That gives runs of slots, at most a few
for each pair of a length and a free room, whatever the number of documents. A piece
then takes the slot with its rank among the pieces of its length. Ranks are counted
within small groups of pieces and shifted by the counts of the groups before, so a
length shared by most pieces is not numbered in one task.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.sequences import SLICE, portions, ranges, text_buffers, words_of
from usagelens.llm.storage import stored

#: How the tokenizer splits lower-case text; each part ends in one end-of-word token.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words without special tokens whose lower case and normal form are made character by character.
PLAIN = re.compile(r"(?!.*<\|)[\x21-\x7e\xa1-\xff\u2010-\u2027]+")
END_OF_WORD, CACHE = "</w>", 500_000


class WordEncoder:
    """Token ids of texts, encoding each different word once.

    The tokenizer drops white space and never joins what it separates, so a text's ids
    are those of its words. The parts of many words are encoded in one line and told
    apart by their end-of-word tokens; where the counts disagree, each is encoded alone.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        self.forget()

    def forget(self) -> None:
        #: Hashes of the known words in ascending order, the number of each, and where the ids of each number begin and end.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.flat, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_parts(self, parts: list[str]) -> dict[str, list[int]]:
        found: dict[str, list[int]] = {}
        lines = [parts[i : i + 256] for i in range(0, len(parts), 256)]
        for line, code in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = code.ids
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(line) and ends[-1] == len(ids):
                found.update(zip(line, (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
            else:
                found.update((part, self.whole(part)) for part in line)
        return found

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = [PARTS.findall(w.lower()) if PLAIN.fullmatch(w) else None for w in words]
        found = self.encode_parts(list(dict.fromkeys(chain.from_iterable(filter(None, parts)))))
        codes = [self.whole(w) if p is None else found[p[0]] if len(p) == 1 else [i for x in p for i in found[x]] for w, p in zip(words, parts)]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        order = np.argsort(hashes)
        place = np.searchsorted(self.known, hashes[order])
        self.number = np.insert(self.number, place, len(self.known) + order)
        self.known = np.insert(self.known, place, hashes[order])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(codes), np.uint32, int(sizes.sum()))])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_buffers(texts)
        words = words_of(data, offsets)
        if len(self.known) > CACHE:
            self.forget()
        code, different = pd.factorize(words.hashes)
        first = np.empty(len(different), dtype=np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        place = np.searchsorted(self.known, different)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != different) if len(self.known) else np.arange(len(different))
        if len(new):
            at = first[new]
            self.learn(different[new], lines_of(data, words.starts[at], words.ends[at]))
        entry = self.number[np.searchsorted(self.known, different)][code]
        sizes = self.bounds[entry + 1] - self.bounds[entry]
        ids = self.flat[ranges(self.bounds[entry], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.first]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def lines_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The given words as strings."""
    sizes = ends - starts
    to = np.cumsum(sizes + 1)
    out = np.full(int(to[-1]), 0x0A, dtype=np.uint8)
    out[ranges(to - sizes - 1, sizes)] = data[ranges(starts, sizes)]
    return out.tobytes().decode().split("\n")[:-1]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and vocabulary file."""
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer: str, size: int, end: int = 1, with_ids: bool = True) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if asked for, ids: one row per piece.

    A document's ids are those of its text, then ``end``; a null text is empty.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(tokenizer)
        for batch in batches:
            for part in portions(batch, limit=SLICE):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), codes.encode(part.column("text"))):
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), size)):
                        own = ids[start : start + size]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), own.astype(np.int32)))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[: len(names)], types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Slots(NamedTuple):
    """A run of equal slots: pieces of ``length`` from ``rank`` on, ``each`` to a sequence from ``sequence`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def plan(histogram: Mapping[int, int], size: int) -> list[Slots]:
    """Best-fit decreasing over the numbers of pieces of each length."""
    slots: list[Slots] = []
    #: Runs of sequences (first, number) by free room, and the rooms that have any in ascending order.
    room: dict[int, list[tuple[int, int]]] = {}
    used = 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            room.setdefault(free, []).append((first, number))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        fitting = [free for free in room if free >= length]
        heapq.heapify(fitting)
        while left:
            while fitting and not room.get(fitting[0]):
                room.pop(heapq.heappop(fitting), None)
            if fitting:
                free = fitting[0]
                first, number = room[free].pop()
            else:
                free, first, number = size, used, -(-left // (size // length))
                used += number
            each = min(free // length, left)
            full = min(number, left // each)
            slots.append(Slots(length, rank, each, first, size - free))
            rank, left = rank + full * each, left - full * each
            put(free - each * length, first, full)
            if full < number:
                if left:
                    slots.append(Slots(length, rank, left, first + full, size - free))
                    put(free - left * length, first + full, 1)
                    full, left = full + 1, 0
                if free < size:
                    put(free, first + full, number - full)
    return slots


def pack(cut: DataFrame, size: int) -> DataFrame:
    """``cut`` with sequence_id and offset, so that no sequence holds more than ``size`` tokens.

    ``cut`` has a ``length`` of 1 to ``size`` in every row; offsets leave no gaps.
    It should be stored, since it is read more than once. Equal rows get different slots.
    """
    groups = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4096))
    grouped = cut.withColumn("rank_group", groups)
    counts = grouped.groupBy("length", "rank_group").count()
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    # At most ``size`` rows, one for each length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = plan(histogram, size)
    ends = [after.rank if after.length == s.length else None for s, after in zip(slots, [*slots[1:], Slots(0, 0, 0, 0, 0)])]
    runs = [(*s, end) for s, end in zip(slots, ends)]
    schema = "length long, from_rank long, each long, first_sequence long, first_offset long, to_rank long"
    # The plan's size depends on the number of lengths alone, so it can go to every task.
    planned = F.broadcast(cut.sparkSession.createDataFrame(runs, schema))

    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("rank_within", F.row_number().over(within) - 1).join(firsts, ["length", "rank_group"])
    ranked = ranked.withColumn("rank", F.col("rank_within") + F.col("before"))
    in_run = (F.col("rank") >= F.col("from_rank")) & (F.col("to_rank").isNull() | (F.col("rank") < F.col("to_rank")))
    placed = ranked.join(planned.withColumnRenamed("length", "slot_length"), (F.col("length") == F.col("slot_length")) & in_run)
    step = F.col("rank") - F.col("from_rank")
    return placed.select(
        *cut.columns,
        (F.col("first_sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their place in sequences of ``size`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(pieces(docs, path, size, with_ids=with_ids), "pieces"), size)
