"""Benchmark passages in documents, found by a prefix-filtered set join.

An item's windows of ten words are compared with documents as sets of
three-word shingles. A window can only occur where all its shingles do, so one
shingle is a sufficient prefix: the rarest, by its count over all documents.
Documents are joined with the windows on that shingle alone; the shingle's
place in the window and in the document bounds where the window can lie, and
the words there are compared exactly.

Tasks look up shingles in a bit table of fixed size before anything is
shuffled. A false hit in it costs one row in the join and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripcarbon.llm.hashing import pieces
from tripcarbon.llm.text import mark_known, schema_of, store, without

WINDOW = 10
SHINGLE = 3
#: The bit table has 2**TABLE_BITS bits: two megabytes, whatever the number of items.
TABLE_BITS = 24


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for first, _, words in pieces(batch.column("text")):
            runs = {k: words.runs(k) for k in range(1, SHINGLE + 1)}
            for i in range(len(words.first) - 1):
                begin, end = int(words.first[i]), int(words.first[i + 1])
                size = min(WINDOW, end - begin)
                run = min(SHINGLE, size)
                for at in range(begin, end - size + 1) if size else ():
                    shingles = runs[run][at : at + size - run + 1].view(np.int64).tolist()
                    rows.append((batch.column("item_id")[first + i].as_py(), words.text(at, at + size), size, run, shingles))
        names = ["item_id", "window", "size", "run", "shingles"]
        types = [batch.schema.field("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)


def item_windows(items: DataFrame) -> DataFrame:
    """The windows of every item, with their shingles; items without words have none."""
    schema = schema_of(items, "item_id", "window string, size int, run int, shingles array<bigint>")
    return items.select("item_id", "text").mapInArrow(_item_windows, schema)


def bit_table(shingles: DataFrame) -> np.ndarray:
    """A bit per hash value of ``shingle``, packed into words of 64 bits; its size doesn't depend on the input."""
    slot = F.col("shingle").bitwiseAND((1 << TABLE_BITS) - 1)
    packed = shingles.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((shingle & {(1 << TABLE_BITS) - 1}) & 63 as int))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for row in packed.toLocalIterator():
        table[row.word] = row.bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _hits(words, table: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of shingles that the bit table knows, for each shingle size."""
    for size in sizes:
        runs = words.runs(size)
        at = np.flatnonzero(table[runs & np.uint64((1 << TABLE_BITS) - 1)] & words.whole(size))
        yield at, runs[at].view(np.int64)


def shingle_counts(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle of the bit table occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in pieces(batch.column("text")):
                found = np.concatenate([h for _, h in _hits(words, shared.value, sizes)])
                shingle, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(n.astype(np.int64))], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """Per row of ``docs``: ``doc``, ``n_words`` and the places of known shingles with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    near = WINDOW - 1
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("from", pa.int32()), ("words", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            places: list[list] = [[] for _ in range(batch.num_rows)]
            for first, _, words in pieces(batch.column("text")):
                counts += np.diff(words.first).tolist()
                for at, shingles in _hits(words, shared.value, sizes):
                    owner = np.searchsorted(words.first, at, "right") - 1
                    for i, row, shingle in zip(at.tolist(), owner.tolist(), shingles.tolist()):
                        begin, end = int(words.first[row]), int(words.first[row + 1])
                        low = max(begin, i - near)
                        near_words = words.text(low, min(end, i + WINDOW))
                        places[first + row].append({"shingle": shingle, "at": i - begin, "from": low - begin, "words": near_words})
            columns = [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "places"])

    places = "places array<struct<shingle:bigint,at:int,`from`:int,words:string>>"
    return docs.mapInArrow(find, schema_of(docs, "doc", f"n_words bigint, {places}"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc``, ``n_words``, ``n_hit`` and ``items``, the sorted ids of items with occurring windows.

    ``docs`` needs ``text`` and ``doc``, a struct of whatever is to be carried
    along; ``items`` needs ``item_id`` and ``text``. A window is ten
    consecutive words of an item, or all words of a shorter one; ``n_hit``
    counts document words inside any occurrence. NULL texts have no words.
    Items that repeat, under one id or several, count once per id.
    """
    windows = store(item_windows(items), "item-windows")
    distinct = windows.dropDuplicates(["window"])
    shingles = distinct.select("window", "size", "run", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted(r.run for r in windows.select("run").distinct().collect()) or [SHINGLE]
    counts = shingle_counts(docs, bit_table(shingles), sizes)
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")
    prefix = store(
        shingles.join(counts, "shingle", "left").groupBy("window", "size").agg(F.min(rarity).alias("rarest"))
        .select("window", "size", "rarest.offset", "rarest.shingle"), "item-prefixes",
    )
    found = store(candidates(docs, bit_table(prefix), sizes).withColumn("row", F.monotonically_increasing_id()), "passages")

    start = F.col("at") - F.col("offset")
    there = F.array_join(F.slice(F.split("words", " "), start - F.col("from") + 1, F.col("size")), " ")
    hits = (
        found.select("row", "n_words", F.inline("places"))
        .join(prefix, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .where(there == F.col("window"))
        .select("row", "window", start.alias("start"), (start + F.col("size")).alias("end"))
    )
    hits = store(hits.distinct(), "passage-hits")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = hits.select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    ids = hits.select("row", "window").distinct().join(windows.select("window", "item_id"), "window")
    named = ids.select("row", F.col("item_id").cast("string").alias("id")).groupBy("row").agg(F.sort_array(F.collect_set("id")).alias("items"))
    marked = mark_known(found.drop("places"), "row", hits.select("row"))
    none = F.array().cast("array<string>")
    clean = marked.where("not known").select("doc", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    rest = marked.where("known").join(covered, "row", "left").join(named, "row", "left")
    return clean.union(rest.select("doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", none)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with their columns unchanged.

    Only keys and places are stored on the way, no text. An empty table gives an empty result.
    """
    items, key = spark.read.parquet(f"{data_dir}/benchmark.parquet"), F.md5(F.coalesce("text", F.lit("")))
    found = find_passages(docs.select("text", F.struct(key.alias("key")).alias("doc")), items)
    return without(docs, key, store(found.where("n_hit > 0").select("doc.key").distinct(), "contaminated"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", F.struct("doc_id").alias("doc"))
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
