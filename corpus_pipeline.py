"""A training corpus from raw documents: filtered, deduplicated, decontaminated, masked and encoded.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on; the last returns their piece ids. Every stage's result is
written before the next one starts, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.llm import decontamination, pieces, quality, similarity, surrogates
from tripcarbon.llm.text import store

STAGES = [
    ("quality rules", quality.keep_good),
    ("near duplicates", similarity.keep_one_per_class),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("personal data", surrogates.mask_documents),
    ("piece encoding", pieces.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
