"""The trie of conversations against one built from all beginnings in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tripcarbon.llm import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>"


def plain_trie(conversations: list[tuple[int, list[tuple]]]) -> list[tuple]:
    members, texts = defaultdict(list), {}
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns)))
            texts[turns[:d]] = len(turns[d - 1][1].encode()) if d else 0
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * texts[node]
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, n in found if n == len(node)))
        above = min(members[node[:-1]])[0] if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(found)[0], len(node), above, len(found), len(children[node]), leaves[node], saved[node], sha))
    return sorted(rows, key=str)


def conversations(seed: int, n: int) -> list[tuple[int, list[tuple]]]:
    """Made up for the test: short chats with few different turns, so that many begin alike."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "hi", "héllo", "ok", None]))
    chats = [[turn() for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for _ in range(n)]
    chats += [[("user", "the same question")] * 3] * (n // 3) + [[("user", f"{i}") for i in range(40)]] * 3
    ids = rng.sample(range(10 * n), len(chats))
    return list(zip(ids, chats))


@pytest.mark.parametrize("rows", ["10000", "7"])
def test_trie_matches_plain_version(spark, rows):
    """Also with blocks of seven conversations, so that most nodes lie in several blocks and tasks."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for chats in (conversations(1, 200), [(4, None)], [(4, []), (2, []), (9, [("a", "b")])]):
            got = prefix_trie.prefix_trie(spark.createDataFrame(chats, SCHEMA)).collect()
            assert sorted(map(tuple, got), key=str) == plain_trie(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [("user", "x")]), (1, [("user", "x")])], SCHEMA)
    assert [r.n_convs for r in prefix_trie.prefix_trie(df).collect()] == [1, 1]
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "b", "x", "c"), (1, None, None, None, "c"), (1, 2, "a", "y", "c"), (1, 2, "a", "y", "c")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, turns string")
    ((_, turns),) = prefix_trie.ordered_turns(df).collect()
    assert [tuple(t) for t in turns] == [("", ""), ("a", "y"), ("a", "y"), ("b", "x")]


def test_extents_match_a_scan():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 4, 90)
    row, depth = np.repeat(np.arange(90), 5), np.tile(np.arange(5), 90)
    first, last = prefix_trie.extents(common, row, depth)
    for r, d, a, b in zip(row, depth, first, last):
        assert all(common[a + 1 : r + 1] >= d) and (a == 0 or common[a] < d)
        assert all(common[r + 1 : b + 1] >= d) and (b == 89 or common[b + 1] < d)
