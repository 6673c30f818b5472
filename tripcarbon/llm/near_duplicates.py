"""Near-duplicate documents by tensored MinHash banding.

Ordinary banding computes fresh MinHash values for every table. Here two
collections of ``SIDE`` short keys, ``HALF`` values each, are computed once, and
table keys are pairs of one key from each. ``SIDE`` squared tables could be
formed that way; pairing every key with ``PARTNERS`` keys of the other collection
is enough, because two similar texts agree on many keys of both. At a similarity
of 0.8 they miss every table with a probability of 3e-5, with a third of the
values that separate tables would take.

Texts with equal shingle sets become one node, so copies cost nothing more. In
each bucket all nodes are checked against its first node, which settles most
families of copies. In a bucket that still has several components, the nodes
outside the largest are compared with all of that component and with each other,
in blocks of bounded size; the component's own nodes are not compared again. Pairs that agree on too
few MinHash values are dropped early, and every link is confirmed on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import SPACED, mix, pieces
from tripcarbon.llm.similarity import components
from tripcarbon.llm.text import mark_known, store

SHINGLE = 2
#: Least common share of two shingle sets, in percent of their union.
PERCENT = 80
#: Keys in each of the two collections, MinHash values in a key, and tables that a key is in.
SIDE, HALF, PARTNERS = 20, 3, 3
VALUES = 2 * SIDE * HALF
#: Texts that agree on fewer of the ``VALUES`` are taken as different; at the threshold the chance of that is below 1e-7.
LEAST_EQUAL = 70
#: Nodes that are compared in one task with as many others.
BLOCK = 512

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _SEEDS[:VALUES], _SEEDS[VALUES:] | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct two-word shingles; a single word is a shingle, no word gives none."""
    for _, _, words in pieces(texts, SPACED):
        pairs = words.runs(SHINGLE)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            yield np.unique(pairs[begin : end - 1]) if end - begin >= SHINGLE else words.hashes[begin:end]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 4096):
        least = np.minimum(least, ((high[i : i + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return least


def table_keys(values: np.ndarray) -> np.ndarray:
    """Keys of ``SIDE * PARTNERS`` tables for each row of MinHash values."""
    halves = values.reshape(len(values), 2, SIDE, HALF).astype(np.uint64)
    keys = np.broadcast_to(np.arange(2 * SIDE, dtype=np.uint64).reshape(2, SIDE), halves.shape[:3])
    for k in range(HALF):
        keys = mix(keys * np.uint64(3) + halves[..., k])
    turns = [np.roll(keys[:, 1], shift * SIDE // PARTNERS, axis=1) for shift in range(PARTNERS)]
    return np.concatenate([mix(keys[:, 0] * np.uint64(5) + other) for other in turns], axis=1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, values = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            values.append(min_hashes(shingles))
        table = np.array(values, np.uint32).reshape(-1, VALUES)
        offsets = np.concatenate([[0], np.cumsum(np.array(sizes, bool) * SIDE * PARTNERS)]).astype(np.int32)
        keys = table_keys(table[np.array(sizes, bool)]).view(np.int64).ravel()
        signatures = pa.array([row.tobytes() for row in table.astype(np.uint8)], pa.binary())
        columns = [*batch.columns, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), signatures]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.ListArray.from_arrays(offsets, keys)], [*batch.schema.names, "n_shingles", "same", "signature", "tables"]
        )


def similar(left: np.ndarray, right: np.ndarray) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= PERCENT * (len(left) + len(right) - common)


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, VALUES) for c in ("left", "right"))
        yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= LEAST_EQUAL))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A picked text stands in many rows; it is hashed once.
        texts = pa.chunked_array([batch.column("left"), batch.column("right")]).combine_chunks().dictionary_encode()
        sets, at = list(shingle_sets(texts.dictionary)), texts.indices.to_numpy()
        linked = [similar(sets[a], sets[b]) for a, b in zip(at[: len(batch)], at[len(batch) :])]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose texts are similar."""
    for column, keep in (("signature", _agree), ("text", _confirm)):
        pairs = store(pairs, "duplicate-pairs")
        needed = mark_known(sketches.select("row", column), "row", pairs.select(F.explode(F.array("a", "b")))).where("known").drop("known")
        both = pairs.join(needed.toDF("a", "left"), "a").join(needed.toDF("b", "right"), "b")
        pairs = both.select("a", "b", "left", "right").mapInArrow(keep, "a bigint, b bigint")
    return store(pairs, "duplicate-links")


def _compare(pair: pa.Table) -> pa.Table:
    """Links between different components among the nodes of one or two blocks; one per merger."""
    low, high = pair.column("low")[0].as_py(), pair.column("high")[0].as_py()
    nodes, labels, block = (pair.column(c).to_numpy() for c in ("node", "label", "block"))
    labels, sets = labels.copy(), list(shingle_sets(pair.column("text").combine_chunks()))
    values = np.frombuffer(b"".join(pair.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
    links = []
    for i in np.flatnonzero(block == low):
        others = np.arange(i + 1, len(nodes)) if low == high else np.flatnonzero(block == high)
        others = others[labels[others] != labels[i]]
        for j in others[(values[others] == values[i]).sum(axis=1) >= LEAST_EQUAL]:
            if labels[i] != labels[j] and similar(sets[i], sets[j]):
                links.append((nodes[i], nodes[j]))
                labels[labels == labels[j]] = labels[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between(buckets: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that join components whose nodes share a bucket.

    ``strays`` are outside the component that most nodes of their bucket are in. They make
    the first blocks of that component's group and its own nodes the rest; pairs
    of blocks with a stray in them are one task's work each.
    """
    labelled = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    counts = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"), F.sum("n").alias("n"))
    mixed = mixed.where("labels > 1 and n > 2").select("key", "main")
    strays = labelled.join(mixed, "key").where("label != main").select("main", "node", "label").distinct()
    strays = store(strays, "strays")
    blocks = lambda name: F.ceil(F.count("*") / BLOCK).cast("int").alias(name)
    sizes = strays.groupBy("main").agg(blocks("strays"))
    own = labels.select(F.col("label").alias("main"), "node", "label")
    sizes = store(sizes.join(own.groupBy("main").agg(blocks("own")), "main", "left").na.fill(0), "stray-groups")

    place = lambda n: F.pmod(F.xxhash64("node"), n)
    meets = lambda n: F.explode(F.sequence(F.lit(0), n - 1)).alias("other")
    rows = strays.join(sizes, "main").select("main", "node", "label", place(F.col("strays")).alias("block"), meets(F.col("strays") + F.col("own")))
    rest = own.join(sizes, "main").select("main", "node", "label", (F.col("strays") + place(F.col("own"))).alias("block"), meets(F.col("strays")))
    members = store(rows.union(rest).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), "stray-blocks")
    texts = mark_known(sketches.select(F.col("row").alias("node"), "text", "signature"), "node", members.select("node"))
    compared = members.join(texts.where("known").drop("known"), "node")
    return compared.groupBy("main", "low", "high").applyInArrow(_compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are separated by white space, and A to Z count as lower case.
    ``component_id`` is the smallest id among the documents that are connected
    by similar pairs; only the document of that id is kept. NULL texts and
    texts without words are similar to nothing; a single word is a set of its
    own. Rows with equal texts are in one component, so a row that is repeated
    with its id is kept as often. A component without any id has a NULL
    ``component_id`` and none of its documents is kept. An empty table gives
    an empty result.
    """
    added = "n_shingles bigint, same binary, signature binary, tables array<bigint>"
    ids = docs.select("doc_id", "text")
    sketched = ids.mapInArrow(_sketch, f"{ids.schema.toDDL()}, {added}").withColumn("row", F.monotonically_increasing_id())
    # A text without words is a node of its own.
    sketches = store(sketched.withColumn("same", F.coalesce("same", F.encode(F.col("row").cast("string"), "utf-8"))), "duplicate-sketches")

    nodes = store(sketches.groupBy("same").agg(F.min("row").alias("node")), "duplicate-nodes")
    keys = sketches.select(F.col("row").alias("node"), "tables").join(nodes.select("node"), "node").select("node", F.explode("tables").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = store(keys.join(firsts, "key"), "duplicate-buckets")
    pairs = buckets.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = _confirmed(pairs.distinct(), sketches)
    links = store(links.union(_links_between(buckets, components(links), sketches)), "all-links")

    classes = nodes.join(components(links), "node", "left").select("same", F.coalesce("label", "node").alias("class"))
    members = store(sketches.select("doc_id", "n_shingles", "same").join(classes, "same").drop("same"), "duplicate-members")
    named = members.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    return members.join(named, "class").select("doc_id", "n_shingles", "component_id", kept)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
