"""The pipeline's stages take effect and keep the table's columns; every job returns a row for each input row."""

from __future__ import annotations

import corpus_pipeline
from usagelens.llm import jobs


def test_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] // 3
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_jobs_return_every_document(spark, data_dir):
    folder = f"{data_dir}/odd"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.benchmark_leaks, jobs.predicted_languages, jobs.near_duplicate_groups, jobs.language_model_scores, jobs.repeated_bytes_removed):
        assert job(spark, folder).count() == n
