"""Alignments against one that compares every two tokens of a text, with counts taken document by document."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from usagelens.llm import token_alignment

from .texts import SCHEMA, made_up, odd_table

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["<|endoftext|> a<|endoftext|>", "▁ stands for a space", "two  spaces\r\n\t", "\U0001f44d\U0001f3fd café 日本語", " ", "<s> <0x41> </s>", "x\x00y"]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def brute_force(texts: list[str | None]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    linked, rows = [], []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        names = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        sa, sb = spans(a_bytes), spans(b_bytes)
        linked.append([(a[i], b[j]) for i, x in enumerate(sa) for j, y in enumerate(sb) if x[0] < y[1] and y[0] < x[1]])
        groups, low = [], 0
        for end in sorted({e for _, e in sa} & {e for _, e in sb}):
            ids = [",".join(str(i) for i, (s, e) in zip(side, of) if low <= s and e <= end) for side, of in ((a, sa), (b, sb))]
            groups.append("|".join(ids))
            low = end
        rows.append((len(a), len(b), len(groups), len(linked[-1]), ";".join(groups)))
    count = Counter(pair for x in linked for pair in set(x))
    best: dict[int, int] = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(*r, sum(count[p] == best[p[0]] for p in x), sum(count[p] for p in x)) for r, x in zip(rows, linked)]


def test_equals_brute_force_on_odd_rows(spark):
    rows = [(r[0], r[1] and r[1][:1500], *r[2:]) for r in made_up(3, 40)]
    rows += [(2000 + k, t, "en", "s", 1) for k, t in enumerate(ODD)]
    got = token_alignment.align(odd_table(spark, rows), with_groups=True).collect()
    all_rows = rows + rows[:3]
    want = Counter((r[0], *x) for r, x in zip(all_rows, brute_force([r[1] for r in all_rows])))
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got) == want
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in got)


def test_long_texts_are_cut_without_changing_their_ids():
    codes = token_alignment.encoders(BYTES, PIECES)
    text = "It's one word after another, café and 12 more " * 30 + " " * 6000 + "end"
    whole = Tokenizer.from_file(BYTES).encode(" " + text, add_special_tokens=False).ids
    for at_once in (7, 100, 10**6):
        a, b = codes.encode(text, at_once)
        assert a.tolist() == whole and b.tolist() == codes.pieces.encode(text)


def test_common_ends_across_spans():
    a, b = token_alignment.np.array([2, 5, 9, 10, 40]), token_alignment.np.array([1, 5, 10, 39, 40])
    for span in (1, 5, 100):
        assert [x.tolist() for x in token_alignment.common_ends(a, b, span)] == [[2, 4, 5], [2, 3, 5]]


def test_empty_table(spark):
    assert token_alignment.align(spark.createDataFrame([], SCHEMA)).collect() == []
