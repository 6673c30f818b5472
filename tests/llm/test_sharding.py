"""Hilbert-curve sharding: the curve's own properties, equal shards, odd rows, file ranges."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripcarbon.llm import sharding

SCHEMA = "doc_id long, lang string, size long, curve string, shard int"


@pytest.mark.parametrize("axes", [2, 3])
def test_curve_visits_every_cell_in_single_steps(spark, axes):
    side = 2**sharding.BITS
    cells = [(F.floor(F.col("id") / side**a) % side).cast("int") for a in range(axes)]
    grid = spark.range(side**axes).select(F.array(*cells).alias("cell"))
    placed = grid.select("cell", sharding.hilbert_index([F.col("cell")[a] for a in range(axes)]).alias("at"))
    rows = sorted(placed.collect(), key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(side**axes))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in zip(rows, rows[1:]))


def _docs(spark, n: int):
    """Two thirds of the rows share one language and size; some are NULL, and some rows repeat."""
    rows = [(i, ["en", "en", "de"][i % 3], 5 if i % 3 else i, "clash", i) for i in range(n)]
    rows += [(None, None, None, None, None)] * min(n, 3) + rows[:5]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("n", [0, 3, 500])
def test_shards_hold_all_rows_in_equal_numbers(spark, n):
    docs = _docs(spark, n)
    got = sharding.shard_by_curve(docs, ["lang", "size"], 8, ["doc_id", "size"]).collect()
    assert Counter(tuple(r.doc) for r in got) == Counter(tuple(r) for r in docs.collect())
    sizes = Counter(r["shard"] for r in got)
    counts = [sizes[s] for s in range(8)]
    assert sum(counts) == len(got) and max(counts) - min(counts) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(counts[s])) for s in range(8))


def test_shards_span_small_ranges_of_every_column(spark):
    grid = spark.range(4096).select((F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    got = sharding.shard_by_curve(grid, ["x", "y"], 16, ["x", "y"]).groupBy("shard")
    span = lambda c: (F.max(f"doc.{c}") - F.min(f"doc.{c}") + 1).alias(c)
    assert all(r.x <= 16 and r.y <= 16 for r in got.agg(span("x"), span("y")).collect())
