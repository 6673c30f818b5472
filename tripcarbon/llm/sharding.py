"""Shards cut from a Hilbert curve through several metadata columns.

Each column is quantised into equal shares of the rows, in its own order. The
cell numbers are coordinates of a point whose place on the Hilbert curve sorts
the rows: neighbours on the curve are close in every column, so each file and
each shard spans a small range of all of them and readers can skip files by
their Parquet minimum and maximum, whichever column they filter on. Shards are
runs of equally many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcarbon.llm.text import store

#: Bits per column: 2**BITS cells.
BITS = 5
#: Bits of monotonically_increasing_id that count rows inside a partition.
ROW_BITS = 33


def sorted_with_ranks(df: DataFrame, *order: Column | str, weight: str | None = None) -> DataFrame:
    """``df`` stored in the given order, plus ``before``: rows (or ``weight``) that come before each row.

    Sorts by range partitioning and adds each partition's offset afterwards,
    so no task ever holds more than its own partition.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    stored = store(placed, "sorted").withColumn("part", F.shiftright("place", ROW_BITS))
    inside = F.col("place").bitwiseAND((1 << ROW_BITS) - 1)
    amount = F.count("*")
    if weight:
        inside = F.sum(weight).over(Window.partitionBy("part").orderBy("place")) - F.col(weight)
        amount = F.sum(weight)
    # one row per partition of the sort
    totals = stored.groupBy("part").agg(amount.alias("amount"))
    offsets = totals.select("part", (F.sum("amount").over(Window.orderBy("part")) - F.col("amount")).alias("offset"))
    ranked = stored.withColumn("inside", inside).join(F.broadcast(offsets), "part")
    return ranked.withColumn("before", F.col("offset") + F.col("inside")).drop("part", "place", "inside", "offset")


def cut_points(docs: DataFrame, column: str) -> list:
    """At most ``2**BITS`` values that split the rows into equal shares in the order of ``column``."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranked = store(sorted_with_ranks(counts, "value", weight="n"), "ranks")
    total = ranked.agg(F.sum("n")).first()[0] or 1
    cell = F.floor((F.col("before") + F.col("n") / 2) * 2**BITS / total)
    return sorted(r.value for r in ranked.groupBy(cell).agg(F.min("value").alias("value")).collect())


def hilbert_index(cells: list[Column]) -> Column:
    """Place on the Hilbert curve of a point with ``BITS``-bit coordinates.

    Works from the highest bit down: each level mirrors or swaps the
    coordinates so that the next level's quadrants are entered in curve order.
    """
    axes = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(a).alias("axis")) for b in range(BITS - 1, 0, -1) for a in range(axes)])

    def turn(point: Column, step: Column) -> Column:
        low, axis = step["bit"] - 1, step["axis"]
        first, own = point[0], F.get(point, axis)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        change = F.when(own.bitwiseAND(step["bit"]) != 0, low).otherwise(swapped)
        mirrored = own.bitwiseAND(step["bit"]) != 0
        moved = lambda x, k: F.when((k == 0) | (~mirrored & (k == axis) & (axis > 0)), x.bitwiseXOR(change)).otherwise(x)
        return F.transform(point, moved)

    def gray(point: Column) -> Column:
        before = lambda k: reduce(lambda a, b: a.bitwiseXOR(b), [point[i] for i in range(k + 1)])
        last = before(axes - 1)
        flips = [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0) for b in range(BITS - 1, 0, -1)]
        flip = reduce(lambda a, b: a.bitwiseXOR(b), flips)
        return F.array(*[before(k).bitwiseXOR(flip) for k in range(axes)])

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn)
    bits = lambda p: [F.shiftleft(F.shiftright(p[a], b).bitwiseAND(1).cast("long"), b * axes + axes - 1 - a) for b in range(BITS) for a in range(axes)]
    spread = lambda p: reduce(lambda a, b: a.bitwiseOR(b), bits(p))
    return F.transform(F.transform(F.array(turned), gray), spread)[0]


def shard_by_curve(docs: DataFrame, columns: list[str], n_shards: int, ties: list[str]) -> DataFrame:
    """The rows of ``docs`` in ``doc``, plus ``curve``, ``shard`` and ``slot``.

    Row counts of shards differ by one at most; ``slot`` numbers a shard's rows
    from 0 in curve order. ``columns`` span the curve; NULL comes before every
    value. ``ties`` order rows that share a place on the curve and let a large
    group of alike rows spread over tasks. Repeated rows get slots of their own.
    """
    cells = []
    for c in columns:
        cuts = cut_points(docs, c)
        reached = [F.when(F.col(c) >= F.lit(v), 1).otherwise(0) for v in cuts[1:]]
        cells.append(reduce(lambda a, b: a + b, reached, F.lit(0)))
    placed = docs.select(F.struct("*").alias("doc"), hilbert_index(cells).alias("curve"))
    ranked = sorted_with_ranks(placed, "curve", *[F.col(f"doc.{t}") for t in ties])
    total = ranked.count()
    small, extra = divmod(total, n_shards)
    at, large = F.col("before"), small + 1
    in_large = at < extra * large
    rest = at - extra * large
    shard = F.when(in_large, F.floor(at / large)).otherwise(extra + F.floor(rest / max(small, 1)))
    slot = F.when(in_large, at % large).otherwise(rest % max(small, 1))
    return ranked.select("doc", "curve", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows as one folder per shard, in curve order inside each file."""
    rows = sharded.select("doc.*", F.col("shard").alias("shard_id"), F.struct("shard", "slot").alias("curve_order"))
    ordered = rows.repartitionByRange("curve_order").sortWithinPartitions("curve_order")
    ordered.drop("curve_order").write.partitionBy("shard_id").parquet(path)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents along language, source and size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    sharded = shard_by_curve(docs.withColumn("size", size), ["lang", "source", "size"], 8, ["doc_id", "size"])
    return sharded.select(
        "doc.doc_id",
        "doc.size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
