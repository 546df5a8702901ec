"""Quality rules: a threshold table compiled into one projection of Spark functions.

``measures`` turns a text column into a struct of counts and ratios, and
``passes`` turns a table of ``Rule`` rows into one boolean expression over that
struct. Nothing leaves the JVM and nothing is shuffled: each document is judged
from its own row.

The stop-word rule needs a list of the text's language. Where the table has a ``lang``
column that names a language without one, the share of stop words is NULL and the rule
passes; the others decide. A text without a stated language is judged by all lists.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. A null or empty text has no words, all its counts are
0 and it is not kept. Repeated rows are judged alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "this", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "dans", "pour", "par", "sur", "au",
    "der", "die", "das", "und", "ein", "eine", "den", "von", "zu", "mit", "ist", "im", "dem", "nicht", "auf", "sich",
    "el", "los", "las", "y", "del", "se", "con", "una", "por", "es", "para", "lo", "al", "no", "su",
)
#: The languages whose function words are listed.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


class Rule(NamedTuple):
    """A measure must lie between ``least`` and ``most``, both included; None is unbounded and an unknown measure passes."""

    measure: str
    least: float | None
    most: float | None


#: The length, repetition, symbol, stop-word and line limits of a document worth keeping.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_share", None, 0.5),
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.4),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered_by_repeats(words: Column, width: int) -> Column:
    """Words inside a window of ``width`` words that occurs at least twice in the array.

    Windows are sorted by their 64-bit hash, so repeats are neighbours; the
    union of the repeated windows is then summed in order of position.
    """

    def window(word: Column, i: Column) -> Column:
        rest = [F.get(words, i + k) for k in range(1, width)]
        return F.struct(F.xxhash64(word, *rest).alias("h"), i.alias("i"))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))), window)
    repeated = let(
        F.sort_array(windows),
        lambda s: F.filter(
            s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + width - F.greatest(a["end"] - p, F.lit(0))).alias("n"), (p + width).alias("end")),
        lambda a: a["n"],
    )


def measures(text: Column, listed: Column | None = None) -> Column:
    """Counts and ratios of a text, as one struct that the rules refer to by field name.

    Where ``listed`` is false, the text's language has no stop-word list.
    """
    listed = F.lit(True) if listed is None else listed
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)

    def of(words: Column) -> Column:
        counts = F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
            _covered_by_repeats(words, 3).alias("n_repeat_words"),
        )
        return let(counts, ratios)

    def ratios(c: Column) -> Column:
        share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["dup"].alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_length"),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            F.when(listed, share(c["n_stop_words"], c["n_words"])).alias("stop_word_share"),
            share(c["lines"]["dup"], c["lines"]["n"]).alias("repeated_line_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
        )

    return let(F.array_remove(F.split(text, WHITE_SPACE), ""), of)


def passes(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule of the table holds for the struct ``measured``."""
    verdict = F.lit(True)
    for rule in rules:
        value = measured[rule.measure]
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def has_stop_words(docs: DataFrame) -> Column | None:
    """Whether the language that a row states has a stop-word list; also true if it states none."""
    if "lang" not in docs.columns:
        return None
    language = F.lower(F.substring_index(docs["lang"].cast("string"), "-", 1))
    return F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(True))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id, every measure, and ``kept``: one row per document."""
    measured = docs.select("doc_id", measures(docs["text"], has_stop_words(docs)).alias("m"))
    return measured.select("doc_id", "m.*", passes(F.col("m"), rules).alias("kept"))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(let(measures(docs["text"], has_stop_words(docs)), lambda m: passes(m, rules)))
