"""The trie of common beginnings of conversations, from a sorted order and range-minimum queries.

Every turn is reduced to a digest, and conversations are sorted by their digests,
so those that begin alike stand together. Ranges of the sorted order are spread
over tasks, also within one very common conversation. A task takes its range in
blocks. The number of turns that neighbours have in common goes into a sparse
table, which tells the minimum of any stretch at once. Each beginning of each
conversation then finds the first and the last conversation of its block that
shares it by two binary searches of its own, without a stack or any order among
the searches. Sums over members and subtrees are differences of running sums.

A beginning that goes on in the next block is found in each of them; the parts add
up. Tasks don't see their neighbours' conversations, so what their first and last ones
have in common is subtracted afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from tripcarbon.llm.text import store

#: Hexadecimal digits of a turn's digest.
DIGEST = 32
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_PATH = pa.list_(pa.binary())
_PARTS = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *COUNTS)]
    + [("ends", pa.string())]
    + [("edge", pa.struct([("task", pa.int32()), ("first", _PATH), ("upto", pa.list_(pa.int64())), ("last", _PATH)]))]
)


class RangeMinimum:
    """A sparse table: the minimum of every stretch whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out


def extents(common: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that share the first ``depth`` turns of ``row``.

    ``common[i]`` is the number of turns that rows ``i - 1`` and ``i`` share.
    Each search halves its step and moves on while the minimum on the way
    doesn't fall below its depth.
    """
    least = RangeMinimum(common)
    first, last = row.copy(), row.copy()
    for step in (1 << k for k in reversed(range(len(least.levels)))):
        at = np.flatnonzero(first - step >= 0)
        at = at[least(first[at] - step + 1, first[at]) >= depth[at]]
        first[at] -= step
        at = np.flatnonzero(last + step < len(common))
        at = at[least(last[at] + 1, last[at] + step) >= depth[at]]
        last[at] += step
    return first, last


def _paths(key: str) -> list[bytes]:
    """A digest for each beginning of a conversation, from the one without turns on."""
    digest = hashlib.sha256()
    out = [digest.digest()[:16]]
    for at in range(0, len(key), DIGEST):
        digest.update(key[at : at + DIGEST].encode())
        out.append(digest.digest()[:16])
    return out


def _shared(left: str, right: str) -> int:
    """Turns that two conversations have in common from the start."""
    low, high = 0, min(len(left), len(right)) // DIGEST
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if left[: mid * DIGEST] == right[: mid * DIGEST] else (low, mid - 1)
    return low


def block_nodes(keys: list[str], ids: np.ndarray, sizes: list[list[int]], before: str | None, after: str | None) -> list:
    """The parts of trie nodes that lie in one block of the sorted order: the columns of ``_PARTS`` but ``edge``.

    ``before`` and ``after`` are the neighbours of the block, if known. A node's
    text counts where it first occurs, a leaf at the last conversation in it.
    """
    neighbours = [before, *keys, after]
    common = np.array([-1 if a is None or b is None else _shared(a, b) for a, b in zip(neighbours, neighbours[1:])])
    # All beginnings of all conversations in one row after the other; those of row i start at offset[i].
    length = np.array([len(k) // DIGEST for k in keys])
    offset = np.concatenate([[0], np.cumsum(length + 1)])
    row = np.repeat(np.arange(len(keys)), length + 1)
    depth = np.arange(offset[-1]) - offset[row]
    upto = np.cumsum([b for s in sizes for b in (0, *s)])
    upto -= upto[offset[row]]

    first, last = extents(common[:-1], row, depth)
    nodes = np.flatnonzero(first == row)
    number = (np.cumsum(first == row) - 1)[offset[first] + depth]
    first, last, level = row[nodes], last[nodes], depth[nodes]
    parent = np.where(level > 0, number[nodes - 1], -1)

    over = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[[first, last + 1]], axis=0)[0]
    total, known = upto[offset[1:] - 1], upto[offset[:-1] + np.maximum(common[:-1], 0)]
    above, new = np.where(level > 0, upto[nodes - 1], 0), common[first] < level
    members = last - first + 1
    texts = over(total - known) - np.where(new, above - known[first], 0)
    smallest = RangeMinimum(ids)(first, last)

    paths = [path for key in keys for path in _paths(key)]
    names = [paths[i] for i in nodes]
    ends: list[list[str]] = [[] for _ in names]
    for conv_id, node in zip(ids.tolist(), number[offset[1:] - 1]):
        ends[node].append(str(conv_id))
    return [
        pa.array(names, pa.binary()),
        pa.array([names[p] if p >= 0 else None for p in parent], pa.binary()),
        pa.array(level),
        pa.array(smallest),
        pa.array(smallest[parent], mask=parent < 0),
        pa.array(members),
        pa.array(np.bincount(parent[new & (parent >= 0)], minlength=len(names))),
        pa.array(over(common[1:] < length)),
        pa.array(over(total) - members * above - texts),
        pa.array([",".join(e) or None for e in ends], pa.string()),
    ]


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node parts of a task's range, then one row with the range's first and last conversation."""
    opening, before = None, None
    for batch, following in pairwise(chain((b for b in batches if len(b)), [None])):
        keys, sizes = batch.column("key").to_pylist(), batch.column("sizes").to_pylist()
        after = following.column("key")[0].as_py() if following else None
        parts = block_nodes(keys, batch.column("conv_id").to_numpy(), sizes, before, after)
        yield pa.RecordBatch.from_arrays([*parts, pa.nulls(len(parts[0]), _PARTS.types[-1])], schema=_PARTS)
        opening = opening or {"task": batch.column("task")[0].as_py(), "first": _paths(keys[0]), "upto": [0, *accumulate(sizes[0])]}
        before = keys[-1]
    if opening:
        yield pa.RecordBatch.from_pylist([{"edge": opening | {"last": _paths(before)}}], schema=_PARTS)


def _corrections(parts: DataFrame) -> DataFrame:
    """What was counted twice because neighbouring tasks don't see each other: one row per turn that their edges share."""
    edges = parts.where("edge is not null").select("edge.*")
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("task")))
    shared = edges.withColumn("n", F.size(F.array_intersect("first", "before")) - 1).where("n >= 0")
    path = shared.select("n", "upto", "before", F.posexplode(F.slice("first", F.lit(1), F.col("n") + 1)).alias("d", "node"))
    counted = {
        "n_convs": F.lit(0),
        "n_children": F.when(F.col("d") < F.col("n"), -1).otherwise(0),
        "n_leaves": F.when(F.size("before") == F.col("n") + 1, -1).otherwise(0),
        "saved_tokens": F.get("upto", F.col("n")) - F.get("upto", F.greatest(F.col("d") - 1, F.lit(0))),
    }
    return path.select("node", *[counted[c].cast("bigint").alias(c) for c in COUNTS])


def _end_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, comma-joined in ascending order, from its parts one after the other."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()))
        for node, texts in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(texts)[1].encode())
            for _, text in texts:
                digest.update(f",{text}".encode())
            yield node, digest.hexdigest()

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(digests(batches), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "ends_sha256"])

    ends = parts.where("ends is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("bigint").alias("from"))
    return ends.repartition("node").sortWithinPartitions("node", "from").mapInArrow(in_batches, "node binary, ends_sha256 string")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of role and text in the order of ``turn``.

    NULL turns come first, equal ones are ordered by role and text, and
    repeated rows are all kept. A NULL role or text is empty.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations, from the one without turns on.

    ``conversations`` needs ``conv_id`` and ``turns``, an array of ``role`` and
    ``text``; other columns are ignored. Conversations that start with a node's
    turns are its members. Per node: ``conv_id``, the smallest member; ``depth``
    in turns; ``parent_conv_id``; ``n_convs``, the members; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of its subtree, the latter in bytes of
    text that need not be encoded again; ``ends_sha256``, a digest of the
    members that end there.

    A NULL role or text is empty, NULL turns are none, and conversations
    without turns belong to the root only. Repeated rows are members each.
    Conversations without an id can't be named and are left out. An empty table
    has no node.
    """
    part = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.substring(F.sha2(F.concat_ws(":", F.length(part(t, "role")), part(t, "role"), part(t, "text")), 256), 1, DIGEST)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keys = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.array_join(F.transform(turns, digest), "").alias("key"),
        F.transform(turns, lambda t: F.octet_length(part(t, "text")).cast("bigint")).alias("sizes"),
    )
    ordered = store(keys, "turn-digests").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = store(ordered.withColumn("task", F.spark_partition_id()).mapInArrow(_find_nodes, from_arrow_schema(_PARTS)), "trie-parts")

    found = parts.where("node is not null")
    smallest = [F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "parent_conv_id")]
    corrected = found.unionByName(_corrections(parts), allowMissingColumns=True)
    nodes = corrected.groupBy("node").agg(*smallest, *[F.sum(c).alias(c) for c in COUNTS], F.count("conv_id").alias("parts"))
    nodes = store(nodes, "trie-nodes")
    # A part of a node sees its parent only in its own block; parents in several blocks are looked up.
    wide = nodes.where("parts > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("wide_conv_id"))
    named = nodes.join(wide, "parent", "left").join(_end_digests(found), "node", "left")
    return named.select(
        "conv_id",
        "depth",
        F.coalesce("wide_conv_id", "parent_conv_id").alias("parent_conv_id"),
        *COUNTS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
