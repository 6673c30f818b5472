"""Similarity join of texts: Jaccard similarity of five-word shingles, with Bayesian candidate pruning.

Texts with the same shingles collapse into one node first, so a text copied a
million times costs one node. Nodes get MinHash values, and nodes that agree on
all values of a band meet in a bucket; at similarity 0.8 two texts miss every
bucket with probability 3e-6. Candidates are then compared value by value: after
each step, a pair is dropped when the posterior probability that it reaches the
threshold is below a tolerance. Pairs that stay are verified on their words.

Buckets never emit all their pairs. Every member is compared with the bucket's
first node, which settles most groups. What is left are buckets whose
members fell into several classes; they are compared in blocks of bounded size
until no similar pair is left in two classes. Links are then counted inside each
class, where all similar pairs lie: blocks of nodes are compared with each other,
and only the counts come out, not the pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.hashing import Words, mix, pieces
from tripcarbon.llm.text import free_shuffles, leave_out, mark_known, schema_of, store

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND = 32, 5
#: A pair is dropped once its chance to reach the threshold is below this.
TOLERANCE = 1e-6
#: MinHash values compared between two looks at the posterior.
STEP = 16
#: Nodes of a bucket or class that are compared in one task with as many others.
BLOCK = 512
#: Shingles counted at a time when two blocks are compared.
WIDTH = 4096

_VALUES = BANDS * BAND
_SEEDS = mix(np.arange(1, 2 * _VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _SEEDS[:_VALUES], _SEEDS[_VALUES:] | np.uint32(1)


def _shingles(words: Words, runs: np.ndarray, row: int) -> np.ndarray:
    """The distinct shingle hashes of a text; one of all its words if they are fewer than five."""
    begin, end = words.first[row], words.first[row + 1]
    if end - begin >= SHINGLE:
        return np.unique(runs[begin : end - SHINGLE + 1])
    short = np.uint64(end - begin)
    for h in words.hashes[begin:end]:
        short = mix(np.array([short], np.uint64) * np.uint64(31) + h)[0]
    return np.array([short] if end > begin else [], np.uint64)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(_VALUES, 0xFFFFFFFF, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 4096):
        least = np.minimum(least, ((low[i : i + 4096, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, values = [], []
        for _, _, words in pieces(pc.struct_field(batch.column("doc"), "text")):
            runs = words.runs(SHINGLE)
            for row in range(len(words.first) - 1):
                shingles = _shingles(words, runs, row)
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                values.append(_min_hashes(shingles))
        table = np.array(values, np.uint32).reshape(-1, BANDS, BAND)
        keys = mix(np.broadcast_to(np.arange(BANDS, dtype=np.uint64), table.shape[:2]) + np.uint64(1))
        for k in range(BAND):
            keys = mix(keys + table[:, :, k])
        bands = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())
        signatures = [v.tobytes() for v in table.reshape(-1, _VALUES).astype(np.uint8)]
        columns = [batch.column("doc"), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary()), bands]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "shingles_id", "signature", "bands"])


def fewest_matches(compared: int) -> int:
    """Fewest equal MinHash values among ``compared`` at which a pair stays.

    With a uniform prior, the posterior chance of a similarity above t after m
    matches in n is that of at most m successes in n + 1 trials of chance t.
    """
    chance, matches = 0.0, -1
    while chance < TOLERANCE:
        matches += 1
        chance += comb(compared + 1, matches) * THRESHOLD**matches * (1 - THRESHOLD) ** (compared + 1 - matches)
    return matches


@lru_cache(maxsize=1)
def _needed() -> dict[int, int]:
    return {n: fewest_matches(n) for n in range(STEP, _VALUES + 1, STEP)}


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.array(batch.column(c).to_pylist(), f"S{_VALUES + 1}") for c in ("left", "right"))
        left, right = (x.view(np.uint8).reshape(len(x), -1) for x in (left, right))
        alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
        for n, least in _needed().items():
            matches[alive] += (left[alive, n - STEP : n] == right[alive, n - STEP : n]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


@lru_cache(maxsize=8)
def _word_runs(text: str) -> frozenset:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    return frozenset(zip(*[words[k:] for k in range(SHINGLE)])) if len(words) >= SHINGLE else frozenset([tuple(words)])


def jaccard(left: str, right: str) -> float:
    a, b = _word_runs(left), _word_runs(right)
    common = len(a & b)
    return common / (len(a) + len(b) - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("left"), batch.column("right"))
        similar = [jaccard(a.as_py(), b.as_py()) >= THRESHOLD for a, b in texts]
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _links(pairs: DataFrame, sketches: DataFrame, name: str) -> DataFrame:
    """The candidate pairs that are similar."""

    def both(p: DataFrame, column: str) -> DataFrame:
        needed = mark_known(sketches.select("row", F.col(column).alias("value")), "row", p.select(F.explode(F.array("a", "b")))).where("known")
        side = lambda end, to: needed.select(F.col("row").alias(end), F.col("value").alias(to))
        return p.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right")

    pairs = store(pairs, f"{name}-pairs")
    close = store(both(pairs, "signature").mapInArrow(_prune, "a bigint, b bigint"), f"{name}-candidates")
    return store(both(close, "doc.text").mapInArrow(_verify, "a bigint, b bigint"), f"{name}-links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for all nodes that have links.

    Labels spread over links and then jump to their own label's label, so long
    chains take few rounds. Each round is stored.
    """
    ways = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    ways = store(ways.union(ways.select("other", "node")), "ways")
    labels = store(ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")), "labels")
    while True:
        spread = ways.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        best = labels.join(spread, "node").select("node", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("label").alias("next"))
        moved = best.join(jump, "best").select("node", F.least("best", "next").alias("label"), (F.col("next") < F.col("label")).alias("moved"))
        moved = store(moved, "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def _compare_blocks(block_pair: pa.Table) -> pa.Table:
    """Links between different classes among the nodes of one or two blocks of a bucket.

    Linked classes merge on the way, so at most one link per merger comes out.
    """
    low, high, bucket = (block_pair.column(c)[0].as_py() for c in ("low", "high", "bucket"))
    nodes, labels, block = (block_pair.column(c).to_numpy() for c in ("node", "label", "block"))
    labels = labels.copy()
    texts = block_pair.column("text").combine_chunks()
    values = np.frombuffer(b"".join(block_pair.column("signature").to_pylist()), np.uint8).reshape(-1, _VALUES)
    keys = pc.list_flatten(block_pair.column("bands")).to_numpy().reshape(-1, BANDS)
    shingles = [_shingles(w, r, i) for _, _, w in pieces(texts) for r in [w.runs(SHINGLE)] for i in range(len(w.first) - 1)]
    band = int(np.flatnonzero(keys[0] == bucket)[0])
    links = []
    for i in np.flatnonzero(block == low):
        others = np.arange(i + 1, len(nodes)) if low == high else np.flatnonzero(block == high)
        others = others[labels[others] != labels[i]]
        matches = np.zeros(len(others), int)
        for n, least in _needed().items():
            matches += (values[others, n - STEP : n] == values[i, n - STEP : n]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        met_before = (keys[others, :band] == keys[i, :band]).any(axis=1)
        for j in others[~met_before]:
            if labels[i] == labels[j]:
                continue
            common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
            if common < THRESHOLD * (len(shingles[i]) + len(shingles[j]) - common):
                continue
            if jaccard(texts[int(i)].as_py(), texts[int(j)].as_py()) >= THRESHOLD:
                links.append((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])))
                labels[labels == labels[j]] = labels[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _block_pairs(members: DataFrame) -> DataFrame:
    """``members`` once per pair of blocks that they are in, ``low`` and ``high``; their group has ``blocks`` blocks."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    paired = members.withColumn("block", block).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")


def _links_between_classes(buckets: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that join classes whose nodes share a bucket.

    ``buckets`` has each member's ``bucket`` with its ``first`` node, which all
    members have been compared with. A bucket is cut into blocks of about
    ``BLOCK`` nodes and each pair of blocks is one task's work.
    """
    classed = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = classed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    members = classed.join(mixed.where("low < high and n > 2").select("bucket", blocks), "bucket")
    members = store(members.where("node != first").select("bucket", "node", "label", "blocks"), "mixed-buckets")
    texts = sketches.select(F.col("row").alias("node"), F.col("doc.text").alias("text"), "signature", "bands")
    texts = mark_known(texts, "node", members.select("node")).where("known").drop("known")
    return _block_pairs(members).join(texts, "node").groupBy("bucket", "low", "high").applyInArrow(_compare_blocks, "a bigint, b bigint")


def _count_in_blocks(block_pair: pa.Table) -> pa.Table:
    """For the nodes of one or two blocks of a class, how many nodes of the other block are similar to each.

    The shingles that two nodes have in common are counted for all pairs at
    once, as a product of the tables that tell which node has which shingle.
    """
    low, high = (block_pair.column(c)[0].as_py() for c in ("low", "high"))
    nodes, block = (block_pair.column(c).to_numpy() for c in ("node", "block"))
    texts = block_pair.column("text").combine_chunks()
    shingles = [_shingles(w, r, i) for _, _, w in pieces(texts) for r in [w.runs(SHINGLE)] for i in range(len(w.first) - 1)]
    sizes = np.array([len(s) for s in shingles])
    _, place, often = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    shared = often[place] > 1
    place, owner = (np.cumsum(often > 1) - 1)[place[shared]], np.repeat(np.arange(len(nodes)), sizes)[shared]
    order = np.argsort(place)
    place, owner = place[order], owner[order]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    common = np.zeros((len(left), len(right)))
    for start in range(0, int((often > 1).sum()), WIDTH):
        here = slice(*np.searchsorted(place, [start, start + WIDTH]))
        has = np.zeros((len(nodes), WIDTH), np.float32)
        has[owner[here], place[here] - start] = 1
        common += has[left] @ has[right].T
    similar = common / (sizes[left, None] + sizes[right] - common) >= THRESHOLD
    links = np.zeros(len(nodes), np.int64)
    if low == high:
        np.fill_diagonal(similar, False)
    else:
        links[right] = similar.sum(axis=0)
    links[left] = similar.sum(axis=1)
    return pa.table({"node": nodes, "n": links})


def _link_counts(labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """``n_links`` of every node in ``labels``: the nodes of its class that are similar to it.

    Two nodes that are a class by themselves are similar. Larger classes are
    cut into blocks of about ``BLOCK`` nodes and each pair of blocks is one
    task's work.
    """
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    sized = store(labels.join(sizes, "label"), "class-sizes")
    members = sized.where("size > 2").select("label", "node", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    texts = mark_known(sketches.select(F.col("row").alias("node"), F.col("doc.text").alias("text")), "node", members.select("node"))
    compared = _block_pairs(members).join(texts.where("known").drop("known"), "node")
    counted = compared.groupBy("label", "low", "high").applyInArrow(_count_in_blocks, "node bigint, n bigint")
    pairs = sized.where("size = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    return pairs.union(counted.groupBy("node").agg(F.sum("n").alias("n_links")))


def _classes(docs: DataFrame, count_links: bool) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their sketches, and the class and, if wanted, the number of links of each ``row``."""
    sketched = docs.select(F.struct("*").alias("doc"))
    schema = schema_of(sketched, "doc", "shingles_id binary, signature binary, bands array<bigint>")
    sketched = sketched.mapInArrow(_sketch, schema)
    sketches = store(sketched.withColumn("row", F.monotonically_increasing_id()), "sketches")

    worded = sketches.where("shingles_id is not null")
    nodes = store(worded.groupBy("shingles_id").agg(F.min("row").alias("node")), "nodes")
    copies = store(worded.select("row", "shingles_id").join(nodes, "shingles_id").where("row != node").select("row"), "copies")
    buckets = leave_out(worded.select("row", "bands"), "row", copies).select(F.col("row").alias("node"), F.explode("bands").alias("bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = store(buckets.join(firsts, "bucket"), "buckets")
    free_shuffles(docs.sparkSession)
    pairs = buckets.where("first != node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = _links(pairs, sketches, "first")
    between = _links_between_classes(buckets, components(links), sketches)
    links = store(links.union(between).distinct(), "links")
    labels = components(links)

    of_nodes, found = nodes.join(labels, "node", "left"), [F.coalesce("label", "node", "row").alias("class")]
    if count_links:
        of_nodes = of_nodes.join(_link_counts(labels, sketches), "node", "left")
        found.append(F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    members = sketches.select("row", "shingles_id").join(of_nodes, "shingles_id", "left")
    return sketches, store(members.select("row", *found), "classes")


def similar_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row in ``doc``, ``row``, ``class`` and ``n_links``.

    ``docs`` needs ``text``. Rows in one class are copies or connected by
    texts of similarity 0.8 or more; ``class`` is the smallest ``row`` in it.
    ``n_links`` counts the different texts that are similar to a row's text;
    texts with the same shingles count as one. Texts of fewer than five words are
    similar only if all their words agree. NULL texts and texts without words
    are similar to nothing. Repeated rows share a class.
    """
    sketches, members = _classes(docs, count_links=True)
    return sketches.select("doc", "row").join(members, "row")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar texts, with its columns unchanged."""
    sketches, members = _classes(docs, count_links=False)
    free_shuffles(spark)
    return leave_out(sketches.select("doc", "row"), "row", members.where("row != class").select("row")).select("doc.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document, named after one of its documents, and its number of links."""
    sketches, members = _classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), count_links=True)
    ids = sketches.select("row", "doc.doc_id")
    named = ids.select(F.col("row").alias("class"), F.col("doc_id").alias("class_id"))
    return members.join(ids, "row").join(named, "class").select("doc_id", "class_id", "n_links")
