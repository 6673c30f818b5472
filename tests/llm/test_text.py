"""Rows left out of a table by their ids or keys."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.text import leave_out, without


def shuffled_bytes(spark: SparkSession) -> int:
    """Size of the shuffle files that are there now."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(f.length() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle_"))


def test_large_rows_are_not_shuffled_to_be_dropped(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, rng.randbytes(10_000).hex()) for i in range(200)], "doc_id long, text string")
    before = shuffled_bytes(spark)
    kept = without(docs, F.col("doc_id"), spark.range(0, 200, 2))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 200, 2))
    assert shuffled_bytes(spark) - before < 200_000


def test_ids_that_share_a_bit_are_told_apart(spark):
    """Of 40,000 ids, some share a place in the bit table; ids may be NULL or repeated."""
    df = spark.range(40_000).union(spark.range(10)).union(spark.sql("SELECT CAST(NULL AS BIGINT)")).withColumn("n", F.lit(1))
    left = leave_out(df, "id", spark.range(0, 40_000, 2))
    assert left.columns == ["id", "n"]
    assert sorted(r.id or -1 for r in left.collect()) == sorted([-1, *range(1, 40_000, 2), *range(1, 10, 2)])
