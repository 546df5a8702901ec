"""Token ids against the tokenizer on whole texts, and plans that are gapless, complete and tight."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from usagelens.llm import packing

from .texts import SCHEMA, made_up, odd_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts():
    odd = ["It's DON'T we''ve", "a  b\n\tc", "<|endoftext|> x<|endoftext|>y", "\u0130stanbul \u03a3\u0391\u03a3 \ufb01n e\u0301 \u0301x 12a3 \u2026!?'s"]
    odd += ["\u65e5\u672c \u8a9ea", "", "a\x1cb\x85c\xa0d\u2003e", "\u200b\ufeff x", "\xbd \xb2 \u2460 \U0001f44d\U0001f3fd", "\xc9T\xc9 \u1e9e"]
    texts = odd + [r[1] or "" for r in made_up(5, 20)] * 2
    whole = Tokenizer.from_file(VOCABULARY)
    assert [x.tolist() for x in packing.WordEncoder(VOCABULARY).encode(pa.array(texts))] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def placed(slots: list[packing.Slots], histogram: dict[int, int], size: int) -> dict[int, list[tuple[int, int]]]:
    bins = defaultdict(list)
    for length, n in histogram.items():
        runs = [s for s in slots if s.length == length]
        for rank in range(n):
            run = max((s for s in runs if s.rank <= rank), key=lambda s: s.rank)
            step = rank - run.rank
            bins[run.sequence + step // run.each].append((run.offset + step % run.each * length, length))
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= size
    return bins


def test_plans_fill_sequences_without_gaps():
    rng = random.Random(4)
    for size in (1, 7, 64, 500):
        for n in (1, 5, 300):
            histogram = Counter(min(size, 1 + int(size * rng.random() ** 3)) for _ in range(n))
            bins = placed(packing.plan(histogram, size), histogram, size)
            least = -(-sum(k * v for k, v in histogram.items()) // size)
            assert least <= len(bins) <= max(least + 1, 11 / 9 * max(least, sum(v for k, v in histogram.items() if 2 * k > size)) + 1)


def test_documents_are_packed_whole(spark):
    rows = made_up(6, 60)
    docs = odd_table(spark, rows)
    got = packing.pack_documents(docs, VOCABULARY, 100, with_ids=True).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    texts = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        texts[r.doc_id, r.piece].append(r)
    for doc_id, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for k in range(-(-len(ids) // 100)) for i in texts[doc_id, k][0].ids] == ids
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for items in bins.values():
        assert [o for o, _ in sorted(items)] == [sum(n for _, n in sorted(items)[:k]) for k in range(len(items))]
    assert len(bins) <= 1.05 * sum(r.length for r in got) / 100 + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).collect() == []
