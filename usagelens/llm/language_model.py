"""Language-model scores from a weighted backoff automaton of words.

Training counts every run of up to ``order`` words of the training documents, over
the whole corpus. A state of the automaton is a context: the last words read, back to
the start of the text or ``order - 1`` words at most. An arc for each counted run leads
to its last word with the run's smoothed probability; where a state has no arc for a
word, its failure arc pays the share of probability kept back and leads to the state
whose context is one word shorter. The state of no context has an arc for every word:

    P(word)           = (count(word) + 1) / (tokens + vocabulary + 1)
    P(word | context) = (count(context, word) + strength * P(word | shorter)) / (count(context) + strength)

A text is read once from left to right, and the logarithms of the arcs taken are
added up. A context that training never saw is no state; its failure arc is free. The
automaton is never gathered in one place: each block of documents receives the arcs
that its own texts can take, and all its texts advance together.

Runs are told apart by hashes. Those of several words are as wide as the size of the
corpus asks for: an unseen run is taken for a counted one in fewer than one of
``2 ** SPARE_BITS`` cases, however many there are. Single words keep 63 bits.

Words are runs of characters other than white space with A-Z lower-cased; the end
of a text counts as a token. A null or empty text is that one token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.blocks import in_blocks, partitions, range_edges, with_packed_texts, with_totals
from usagelens.llm.sequences import pack_sorted, portions, ranges, shingles, text_buffers, unpack_sorted, unpack_texts, words_of

#: Symbols before the first and after the last word of a text.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Bits of a run's hash beyond those that number all runs of the training documents.
SPARE_BITS = 24


class Tokens(NamedTuple):
    """Symbols of all texts, each text from START to END, and the place of each START."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def tokens_of(column: pa.Array | pa.ChunkedArray) -> Tokens:
    words = words_of(*text_buffers(column), lower=True)
    sizes = np.diff(words.first) + 2
    starts = np.cumsum(sizes) - sizes
    symbols = np.empty(int(sizes.sum()), dtype=np.uint64)
    symbols[starts] = START
    symbols[starts + sizes - 1] = END
    symbols[ranges(starts + 1, sizes - 2)] = words.hashes
    return Tokens(symbols, starts, sizes)


def vocabulary(docs: DataFrame) -> tuple[int, int]:
    """Tokens and different tokens of the documents."""
    n = partitions(docs)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                tokens = tokens_of(part.column("text"))
                keys = np.unique(shingles(tokens.symbols[tokens.symbols != START], 1) >> np.uint64(1))
                edges = range_edges(keys, n)
                full = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                counts = [0] * len(full)
                counts[:1] = [len(tokens.symbols) - len(tokens.sizes)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([k for k, _, _ in full], pa.int32()),
                        "tokens": pa.array(counts, pa.int64()),
                        "keys": pa.array([pack_sorted(keys[a:b]) for _, a, b in full], pa.binary()),
                    }
                )

    def count(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(x) for x in table["keys"].to_pylist()])
        return pa.table({"tokens": [sum(table["tokens"].to_pylist())], "words": [len(np.unique(keys))]})

    parts = docs.select("text").mapInArrow(distinct, "part int, tokens long, keys binary")
    total = parts.groupBy("part").applyInArrow(count, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return total[0] or 0, total[1] or 0


def score(docs: DataFrame, in_training: Column, strength: float = 5.0, order: int = 3) -> DataFrame:
    """Log10 probabilities of every text, learning from the documents where ``in_training`` holds.

    ``order`` is the number of words of the longest runs counted, at least one.

    Returns doc_id, in_training, n_tokens, n_known (tokens seen in training),
    train_tokens, word_score (words alone) and score (the automaton): one row per
    document. A null ``in_training`` counts as false.
    """
    in_training = F.coalesce(in_training, F.lit(False))
    n_train, n_words = vocabulary(docs.where(in_training))

    unused = np.uint64(max(0, 63 - SPARE_BITS - (order * n_train).bit_length()))

    def runs_of(tokens: Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each number of words, the places where a run of as many ends within a text, and the runs' keys."""
        depth = np.arange(len(tokens.symbols)) - np.repeat(tokens.starts, tokens.sizes)
        runs = []
        for width in range(1, order + 1):
            ends = np.flatnonzero(depth >= width - 1)
            keys = shingles(tokens.symbols, width)[ends - (width - 1)] >> np.uint64(1)
            runs.append((ends, keys if width == 1 else keys >> unused << unused))
        return runs

    def numbered(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The distinct keys of single words, then those of longer runs, each with the places of all runs among them."""
        sets = [np.concatenate([keys for _, keys in some]) for some in (runs[:1], runs[1:]) if some]
        return [np.unique(keys, return_inverse=True) for keys in sets]

    def key_counts(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        tokens = tokens_of(unpack_texts(table["text"]))
        runs = runs_of(tokens)
        learn = np.repeat(table["learn"].to_numpy(), tokens.sizes)
        learned = np.split(np.concatenate([learn[ends] for ends, _ in runs]), [len(runs[0][0])])
        return [(keys, np.bincount(place, weights=some)) for (keys, place), some in zip(numbered(runs), learned)]

    def use(table: pa.Table, totals: np.ndarray) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: [] for c in ("doc_id", "in_training", "n_tokens", "n_known", "word_score", "score")})
        tokens = tokens_of(unpack_texts(table["text"]))
        runs = runs_of(tokens)
        sets = numbered(runs)
        found = [some[place] for (_, place), some in zip(sets, np.split(totals, [len(sets[0][0])]))]
        counts = np.split(np.concatenate(found), np.cumsum([len(ends) for ends, _ in runs[:-1]]))
        read = np.ones(len(tokens.symbols), dtype=bool)
        read[tokens.starts] = False
        place = np.flatnonzero(read)
        seen = counts[0]
        known = seen[place]
        alone = (known + 1) / (n_train + n_words + 1)
        chance = alone
        for (ends, _), count in zip(runs[1:], counts[1:]):
            # ``seen`` still counts the runs that are one word shorter: the contexts.
            context = seen[place - 1] + strength
            seen = np.zeros(len(read), dtype=np.int64)
            seen[ends] = count
            # The failure arc's share of the shorter context, and the arc of the word where there is one.
            chance = chance * (strength / context) + seen[place] / context
        text = np.repeat(np.arange(table.num_rows), tokens.sizes - 1)
        total = lambda x: np.bincount(text, weights=x, minlength=table.num_rows)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "in_training": table["learn"],
                "n_tokens": pa.array(tokens.sizes - 1, pa.int64()),
                "n_known": pa.array(total(known > 0).astype(np.int64), pa.int64()),
                "word_score": total(np.log10(alone)),
                "score": total(np.log10(chance)),
            }
        )

    schema = "doc_id long, in_training boolean, n_tokens long, n_known long, word_score double, score double"
    packed = with_packed_texts(docs.select(in_training.alias("learn"), "doc_id", "text"))
    scored = with_totals(in_blocks(packed, F.col("learn")), key_counts, use, schema)
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))
