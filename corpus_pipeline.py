"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and returns the documents it
keeps; the last one returns their packed pieces. ``run`` writes every stage's result
to the session's shared folder and reads it back, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from usagelens.llm.storage import stored
from usagelens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.keep_clean(docs, read_table(spark, source_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    masked = docs.withColumn("text", secret_scan.mask_secrets("text"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their place in the training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", leave_out_benchmarks),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed pieces of what all stages keep of the folder's ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
