"""The whole corpus pipeline on generated documents."""

from __future__ import annotations

import corpus_pipeline
from tripcarbon.llm.text import store


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, odd_dir), "stage")
        sizes.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0


def test_run_on_given_and_empty_tables(spark, odd_dir, scratch_dir):
    """Documents may have further columns, named like those that stages use."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for n, rows in enumerate((docs, docs.limit(0))):
        folder = f"{scratch_dir}/{n}"
        rows.selectExpr("*", "1 AS key", "2 AS doc", "3 AS row", "4 AS known").write.parquet(f"{folder}/documents.parquet")
        spark.read.parquet(f"{odd_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
        encoded = corpus_pipeline.run(spark, folder)
        assert (encoded.count() > 0) == (n == 0)
