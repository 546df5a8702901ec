"""How the tokens of two tokenizers cover the same text, and which ids stand for the same bytes.

Every text is encoded by a byte-level BPE vocabulary (A) and by a sentence-piece model
(B), both over one leading space and the text. Each token ends at a byte offset. The
offsets of either side go into a dictionary from end to token index; the keys that both
dictionaries hold, in order, cut the two id lists into groups that spell the same bytes.
Within a group every pair of tokens whose bytes overlap is a link. Last, each link is
weighed by the number of documents in the whole corpus that link the same two ids.

Documents are taken in blocks of about a megabyte. A block keeps its links as numbers
into the list of its different id pairs, so only that list is joined with the totals
of the corpus: a pair that stands in every document is one row a block.

A null or empty text, or one that a tokenizer doesn't give back byte for byte, has no
tokens: all counts are 0 and ``groups_sha256`` is the empty string. Repeated rows each
get a row and each count as a document; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.sequences import SLICE, pack, portions, unpack
from usagelens.llm.storage import stored

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between letters: no token of either vocabulary reaches over it, so long texts are cut there.
CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
LONG_GAP = re.compile(r"\s{5000}")
PIECE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 bytes are themselves, others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class Encoders:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            described = json.load(file)
        letters, special = byte_letters(), {t["id"] for t in described["added_tokens"]}
        plain = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=plain, special_tokens={})
        self.byte_path = byte_path
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := PIECE_BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.a_sizes = np.zeros(max(plain.values()) + 1, np.int64)
        self.a_sizes[list(plain.values())] = [len(t) for t in plain]
        self.b_sizes = np.array([len(t) for t in self.b_bytes])

    @cached_property
    def slow(self) -> Tokenizer:
        """The same vocabulary in a tokenizer that copes with long gaps; read only when a text has one."""
        tokenizer = Tokenizer.from_file(self.byte_path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str | None, at_once: int = SLICE) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, or none at all if either doesn't give the text back."""
        a, b = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        at = 0
        while text and at < len(text):
            cut = CUT.search(text, at + at_once)
            part = text[at : cut.start() if cut else len(text)]
            at = cut.end() if cut else len(text)
            spaced = " " + part
            gaps = len(part) >= 5000 and LONG_GAP.search(part)
            ids = self.slow.encode(spaced, add_special_tokens=False).ids if gaps else self.fast.encode_ordinary(spaced)
            own = self.pieces.encode(part)
            # A byte-level vocabulary holds every byte, so only the pieces can fail to give the text back.
            if b"".join(map(self.b_bytes.__getitem__, own)) != spaced.encode():
                return a[0], b[0]
            a.append(np.array(ids, np.int32))
            b.append(np.array(own, np.int32))
        return np.concatenate(a), np.concatenate(b)


@lru_cache(maxsize=2)
def encoders(byte_path: str, piece_path: str) -> Encoders:
    """One pair of tokenizers for each Python worker."""
    return Encoders(byte_path, piece_path)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, span: int = 1 << 12) -> tuple[np.ndarray, np.ndarray]:
    """Number of A and of B tokens up to each offset where both sides end; dictionaries hold ``span`` bytes at a time."""
    cuts_a, cuts_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    limits = np.arange(span, int(a_ends[-1]) + span, span) if len(a_ends) else np.zeros(0, np.int64)
    from_a = from_b = 0
    for to_a, to_b in zip(np.searchsorted(a_ends, limits, "right").tolist(), np.searchsorted(b_ends, limits, "right").tolist()):
        at_a = dict(zip(a_ends[from_a:to_a].tolist(), range(from_a + 1, to_a + 1)))
        at_b = dict(zip(b_ends[from_b:to_b].tolist(), range(from_b + 1, to_b + 1)))
        common = sorted(at_a.keys() & at_b.keys())
        cuts_a.append(np.fromiter(map(at_a.__getitem__, common), np.int64, len(common)))
        cuts_b.append(np.fromiter(map(at_b.__getitem__, common), np.int64, len(common)))
        from_a, from_b = to_a, to_b
    return np.concatenate(cuts_a), np.concatenate(cuts_b)


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(A token, B token) of every two tokens that share bytes, in order of the text.

    Two tokens share one unbroken stretch that ends where either of them ends, so each
    different end stands for one link.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def written_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> np.ndarray:
    """The ids in the order of their groups, as strings such as ``12,`` and ``7|``, which joined spell ``12,7|5;``."""
    signs = lambda n, last, sign: np.where(np.isin(np.arange(1, n + 1), last), sign, 0)
    kind = np.concatenate([signs(len(a), cuts_a, 1), signs(len(b), cuts_b, 2)])
    # A token stands behind all B tokens of earlier groups, a B token behind the A tokens of its own group too.
    group_a, group_b = np.searchsorted(cuts_a, np.arange(1, len(a) + 1)), np.searchsorted(cuts_b, np.arange(1, len(b) + 1))
    place = np.concatenate([np.arange(len(a)) + np.append(0, cuts_b)[group_a], np.arange(len(b)) + cuts_a[group_b]])
    top = int(max(a.max(initial=0), b.max(initial=0))) + 1
    out = np.empty(len(place), dtype=object)
    out[place] = number_texts(top)[kind * top + np.concatenate([a, b])]
    return out


@lru_cache(maxsize=4)
def number_texts(top: int) -> np.ndarray:
    return np.array([f"{i}{sign}" for sign in ",|;" for i in range(top)], dtype=object)


DOCUMENT = "doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, groups: string"


def aligned_block(part: pa.RecordBatch, codes: Encoders, with_groups: bool) -> dict:
    """One row of a block: its documents, its different id pairs, how many documents hold each, and all links."""
    both = [codes.encode(text.as_py()) for text in part.column("text")]
    a, b = (np.concatenate([x[k] for x in both]) for k in (0, 1))
    n_a, n_b = (np.array([len(x[k]) for x in both]) for k in (0, 1))
    a_ends, b_ends = np.cumsum(codes.a_sizes[a]), np.cumsum(codes.b_sizes[b])
    cuts_a, cuts_b = common_ends(a_ends, b_ends)
    link_a, link_b = links(a_ends, b_ends)
    to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
    # Texts end where both sides end, so groups and links never reach into another document.
    n_groups = np.diff(np.searchsorted(cuts_a, to_a, "right"), prepend=0)
    n_links = np.diff(np.searchsorted(link_a, to_a), prepend=0)
    code, pairs = pd.factorize(a[link_a].astype(np.int64) << 32 | b[link_b])
    holder = np.repeat(np.arange(len(both)), n_links)
    held = pd.unique(holder * max(1, len(pairs)) + code)
    written = written_groups(a, b, cuts_a, cuts_b)
    documents = []
    for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
        text = "".join(written[to_a[k] - n_a[k] + to_b[k] - n_b[k] : to_a[k] + to_b[k]].tolist())[:-1]
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        counts = {"n_a": n_a[k], "n_b": n_b[k], "n_groups": n_groups[k], "n_links": n_links[k]}
        documents.append({"doc_id": doc_id, **counts, "groups_sha256": digest, "groups": text if with_groups else None})
    holders = np.bincount(held % max(1, len(pairs)), minlength=len(pairs)).astype(np.int64)
    return {"documents": documents, "pairs": pairs, "holders": holders, "links": pack(code.astype(np.uint32))}


def align(
    docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None, with_groups: bool = False
) -> DataFrame:
    """Token, group and link counts of each document, with how usual its links are in the corpus.

    Columns: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of the groups written as
    ``a1,a2|b1;a3|b2,b3``), ``groups`` itself if ``with_groups``, n_best (links to the B
    ids that most documents link with their A id, ties included) and count_sum (documents
    that hold the link's id pair, summed over the links).
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model")
    block = f"documents array<struct<{DOCUMENT}>>, pairs array<long>, holders array<long>, links binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"]
        row = pa.struct([(n, pa.string() if n.startswith("groups") else pa.int64()) for n in names])
        types = {"documents": pa.list_(row), "pairs": pa.list_(pa.int64()), "holders": pa.list_(pa.int64()), "links": pa.binary()}
        for batch in batches:
            for part in portions(batch, limit=SLICE):
                found = aligned_block(part, encoders(*paths), with_groups)
                yield pa.RecordBatch.from_arrays([pa.array([found[n]], t) for n, t in types.items()], list(types))

    read_blocks = docs.select("doc_id", "text").mapInArrow(read, block)
    blocks = stored(read_blocks.withColumn("block", F.monotonically_increasing_id()), "aligned_blocks")

    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p"))
    listed = listed.select("block", "place", "p.pairs", "p.holders")
    totals = listed.groupBy("pairs").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    highest = totals.groupBy(F.col("a").alias("best_a")).agg(F.max("count").alias("highest"))
    weighed = totals.join(highest, F.col("a") == F.col("best_a")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = listed.join(weighed, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("w"))
    answered = blocks.drop("pairs", "holders").join(answers, "block", "left").select("documents", "links", "w.count", "w.best")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = batch.column("documents")[k].values
                code = unpack(batch.column("links")[k].as_py(), np.uint32)
                sizes = rows.field("n_links").to_numpy()
                ends = np.cumsum(sizes)
                columns = [rows.field(n) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups")]
                for name in ("best", "count"):
                    values = batch.column(name)[k].values
                    values = values.cast(pa.int64()).to_numpy() if values is not None else np.zeros(0, np.int64)
                    sums = np.append(0, np.cumsum(values[code]))
                    columns.append(pa.array(sums[ends] - sums[ends - sizes], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, [*(n.split(":")[0] for n in DOCUMENT.split(", ")), "n_best", "count_sum"])

    found = answered.mapInArrow(weigh, DOCUMENT.replace(":", "") + ", n_best long, count_sum long")
    return found if with_groups else found.drop("groups")
