"""One job per question about a training corpus: ``job(spark, source_dir)`` reads a folder's tables.

Each job applies an operator of this package with production settings to a whole
table and returns one row per document, page or piece. Digests stand for long
results (removed text, token ids), so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    decontamination,
    fingerprint_groups,
    language_id,
    language_model,
    manifest,
    near_duplicates,
    packing,
    quality_rules,
    repeated_bytes,
    repeated_words,
    secret_scan,
    token_alignment,
    url_filter,
)
from usagelens.sources.tables import read_table

#: Sites whose pages are taken or left whatever their address says.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: one part of ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))


def repeated_bytes_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps when strings of 50 bytes that an earlier document holds are removed."""
    found = repeated_bytes.remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to take, by site rules and by the words of their address."""
    judged = url_filter.judge(read_table(spark, source_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measures of each document and whether it is worth keeping."""
    judged = quality_rules.judge(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each text is to a model trained on six sevenths of the documents."""
    scored = language_model.score(read_table(spark, source_dir, "documents"), ~held_out(F.col("doc_id"), 7))
    return scored.select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def repeated_words_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps when windows of 35 words that stand elsewhere are removed."""
    found = repeated_words.remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials, keys or tokens."""
    found = secret_scan.scan(read_table(spark, source_dir, "documents"))
    of_kind = lambda *kinds: F.filter("findings", lambda x: x["kind"].isin(*kinds))
    plain = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(secret_scan.spans_text(of_kind(*plain)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which benchmark items each document holds, and whether it must be left out of training."""
    found = decontamination.leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.transform("items", lambda x: x["item_id"]).alias("item_ids"),
        F.array_max(F.transform("items", lambda x: x["similarity"])).alias("similarity"),
        (F.size("items") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each text, learned from three quarters of the labelled documents."""
    docs = read_table(spark, source_dir, "documents")
    apart = held_out(F.col("doc_id"), 4)
    found = language_id.identify(docs, language_id.fit(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by pairs of neighbouring words."""
    return near_duplicates.link_groups(read_table(spark, source_dir, "documents"), width=2)


def token_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers cut each text, and how usual the links between their ids are in the corpus."""
    found = token_alignment.align(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_proven(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proofs that the documents belong to one root digest, tried on texts of which half lost their line breaks."""
    docs = read_table(spark, source_dir, "documents")
    leaf = lambda text: manifest.leaf([*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text])
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    now = F.when(altered, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(F.col("leaf"))
    found = manifest.prove(docs.withColumn("leaf", leaf(F.col("text"))).withColumn("leaf_now", now), "leaf", keep=["leaf_now"])
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    folded = found.withColumn("folded_root", manifest.fold(F.col("leaf_now"), F.col("proof")))
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", verified)


def fingerprint_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of each document whose SimHash fingerprints differ in at most three bits."""
    return fingerprint_groups.link_groups(read_table(spark, source_dir, "documents"))
