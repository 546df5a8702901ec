"""Language identification with a linear-chain conditional random field over words.

Each word is labelled with a language, so that text which switches languages is
read as what it is. A word's features are the word itself, its first and last bytes
and its byte trigrams; a matrix of learned transitions says how readily one language
follows another. Forward-backward gives every word's probabilities, and a document
gets the language with the largest share of its words.

The field is trained on a bounded number of labelled documents of each language: stretches of texts
in different languages are strung together, so that switches are learned too. Words
are runs of letters, with A-Z lower-cased. A text that is null or has no letter is
``und`` with a score of 0, as is every text if no labelled document was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.sequences import Runs, byte_codes, portions, ranges, text_buffers, words_of

#: Rows of the weight table, lengths of affixes, and words in a stretch and in a training sequence.
WEIGHTS, AFFIXES, STRETCH, SEQUENCE = 1 << 17, (1, 2, 3, 4), 25, 400

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Field(NamedTuple):
    """Languages, feature weights for each, and transition scores from row to column."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


class Vocabulary(NamedTuple):
    """Different words: fixed features of each, and trigrams with the word each belongs to."""

    fixed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray


def read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Vocabulary]:
    """The number of each word, the first word of each text, and the features of the different words."""
    data, offsets = text_buffers(column)
    words = words_of(data, offsets, lower=True, apart=_BETWEEN)
    code, different = pd.factorize(words.hashes)
    first = np.empty(len(different), dtype=np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    sizes = (words.ends - words.starts)[first]
    text = data[ranges(words.starts[first], sizes)]
    text = np.where((text >= 65) & (text <= 90), text + 32, text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    runs = Runs(byte_codes(text))
    slot = lambda hashes, kind: ((hashes + np.uint64(kind * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(20)) % np.uint64(WEIGHTS)
    fixed = [slot(different, 0)]
    for k in AFFIXES:
        fixed.append(slot(runs.between(starts, np.minimum(starts + k, ends)), 1))
        fixed.append(slot(runs.between(np.maximum(ends - k, starts), ends), 2))
    n_grams = np.maximum(sizes - 2, 0)
    grams = slot(runs.windows(3), 3)[ranges(starts, n_grams)]
    features = Vocabulary(np.stack(fixed).astype(np.int64), grams.astype(np.int64), np.repeat(np.arange(len(different)), n_grams))
    return code, words.first, features


def scores(features: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language."""
    total = weights[features.fixed].sum(axis=0)
    for k in range(weights.shape[1]):
        total[:, k] += np.bincount(features.owner, weights=weights[features.grams, k], minlength=len(total))
    return total


def marginals(emission: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts side by side: each word's probabilities, and expected transitions."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    likely = np.exp(emission - emission.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    ahead, scale = np.empty_like(likely), np.empty(len(likely))
    for t in range(steps):
        at = start[: active[t]] + t
        now = likely[at] if t == 0 else (now[: active[t]] @ move) * likely[at]
        total = now.sum(axis=1)
        now /= total[:, None]
        ahead[at], scale[at] = now, total
    pairs = np.zeros_like(move)
    back = np.ones((len(sizes), likely.shape[1]))
    chance = ahead.copy()
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        here, after = start[:n] + t, start[:n] + t + 1
        seen = likely[after] * back[:n] / scale[after][:, None]
        pairs += ahead[here].T @ seen
        back[:n] = seen @ move.T
        chance[here] = ahead[here] * back[:n]
    return chance, pairs * move


def train(texts: list[str], languages: list[str], rounds: int = 40, seed: int = 5) -> Field:
    """Fit weights and transitions to texts of known languages by adaptive gradient ascent."""
    names = sorted(set(languages))
    code, first, features = read(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], np.diff(first)).astype(np.int64)
    # Stretches of words are strung together in random order, so that languages switch.
    cuts = np.unique(np.concatenate([first, np.arange(0, len(code), STRETCH)]))
    cuts = cuts[cuts <= len(code)]
    dealt = np.random.default_rng(seed).permutation(len(cuts) - 1)
    place = ranges(cuts[:-1][dealt], np.diff(cuts)[dealt])
    code, label = code[place], label[place]
    first = np.unique(np.append(np.arange(0, len(code), SEQUENCE), len(code)))
    weights, moves = np.zeros((WEIGHTS, len(names))), np.zeros((len(names), len(names)))
    if not len(code):
        return Field(names, weights, moves)
    truth = np.eye(len(names))[label]
    inner = np.ones(len(code), dtype=bool)
    inner[first[:-1]] = False
    follow = np.flatnonzero(inner)
    true_pairs = np.zeros_like(moves)
    np.add.at(true_pairs, (label[follow - 1], label[follow]), 1)
    slopes, move_slopes = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    n_words = features.fixed.shape[1]
    for _ in range(rounds):
        chance, pairs = marginals(scores(features, weights)[code], first, moves)
        slope = np.zeros_like(weights)
        for k in range(len(names)):
            missing = np.bincount(code, weights=truth[:, k] - chance[:, k], minlength=n_words)
            slope[:, k] = np.bincount(features.grams, weights=missing[features.owner], minlength=WEIGHTS)
            for row in features.fixed:
                slope[:, k] += np.bincount(row, weights=missing, minlength=WEIGHTS)
        slope -= 0.1 * weights
        slopes += slope**2
        weights += 0.2 * slope / np.sqrt(slopes)
        move_slope = true_pairs - pairs - 0.1 * moves
        move_slopes += move_slope**2
        moves += 0.2 * move_slope / np.sqrt(move_slopes)
    return Field(names, weights, moves)


def fit(labelled: DataFrame, per_language: int = 150) -> Field:
    """Train on at most ``per_language`` different documents of each lang, of those with a text, taken by the hash of their id."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    known = known.select("text", "lang", F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("draw"))
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = known.select("lang", "draw").withColumn("place", place).where(F.col("place") <= per_language)
    # Only hashes are ranked; the texts are read once the last draw of each language is known.
    last = drawn.groupBy("lang").agg(F.max("draw").alias("last"))
    rows = known.join(F.broadcast(last), "lang").where("draw <= last").select("text", "lang", "draw").dropDuplicates(["lang", "draw"]).collect()
    rows.sort(key=lambda r: (r["draw"], r["lang"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, lang_pred, score (the share of words in that language) and ``shares`` of all languages: one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, moves = shared.value
        for batch in batches:
            for part in portions(batch):
                code, first, features = read(part.column("text"))
                sizes = np.diff(first)
                known = part.column("letters").to_numpy(zero_copy_only=False) & (sizes > 0) & bool(names)
                share = np.zeros((len(sizes), max(1, len(names))))
                if known.any():
                    chance, _ = marginals(scores(features, weights)[code], first, moves)
                    total = np.concatenate([np.zeros((1, len(names))), np.cumsum(chance, axis=0)])
                    share = np.diff(total[first], axis=0)
                    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
                best = share.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                        pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)),
                        pa.array([list(zip(names, s)) if k else [] for s, k in zip(share.tolist(), known)], pa.map_(pa.string(), pa.float64())),
                    ],
                    ["doc_id", "lang_pred", "score", "shares"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(label, "doc_id long, lang_pred string, score double, shares map<string, double>")
