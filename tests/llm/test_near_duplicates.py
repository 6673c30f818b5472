"""Components of near-duplicate texts against a comparison of all pairs of their shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tripcarbon.llm import near_duplicates


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset((w,) for w in words)


def components_of_all_pairs(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and label[i] != label[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def family(seed: int, n: int, changes: int, size: int = 150) -> list[str]:
    """Texts made up for the test: variants of one text in which some words differ."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(2000)}" for _ in range(size)]
    return [" ".join(f"x{rng.random()}" if k in rng.sample(range(size), rng.randrange(changes + 1)) else w for k, w in enumerate(base)) for _ in range(n)]


ODD = [None, None, "", " \n\t", "one", "ONE", "one one", "one one one", "a b", "B a", "a b", "Ä b c", "ä b c", "...", "a b c d e f", "a b c d e f g"]


@pytest.mark.parametrize("block", [512, 8])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = ODD + family(1, 50, 1) + family(2, 40, 3, 60) + family(3, 3, 2, 9000) + [t + " common ending" for t in family(4, 30, 2, 40)]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(df).collect()}
    assert {i: r.component_id for i, r in got.items()} == components_of_all_pairs(docs)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in docs}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_buckets_with_several_families_are_compared_in_full(spark):
    """Two families in one bucket are joined by a pair in which neither text is the bucket's first."""
    words = [f"w{i}" for i in range(100)]
    texts = [words[:k] + [f"y{i}" for i in range(k, 100)] for k in (100, 91, 83, 75, 68, 62)]
    docs = list(enumerate(" ".join(t) for t in texts))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components_of_all_pairs(docs)


def test_repeated_rows_null_ids_and_other_columns(spark):
    schema = "same string, doc_id bigint, text string, row string, node string"
    rows = [("s", 7, "the very same words", "r", "n")] * 2 + [("s", 3, "the very same words", "r", "n"), (None, None, "on its own", None, None)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, 3, 3, False), (7, 3, 3, False), (3, 3, 3, True), (None, 2, None, False)], key=str)
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0


def test_tables_find_pairs_at_the_threshold():
    """Of pairs whose MinHash values agree with a chance of 0.8, hardly any miss all tables or look different."""
    rng = np.random.default_rng(0)
    left = rng.integers(0, 2**32, (20000, near_duplicates.VALUES), np.uint32)
    right = np.where(rng.random(left.shape) < 0.8, left, rng.integers(0, 2**32, left.shape, np.uint32))
    met = (near_duplicates.table_keys(left) == near_duplicates.table_keys(right)).any(axis=1)
    assert (~met).sum() <= 5
    assert ((left == right).sum(axis=1) >= near_duplicates.LEAST_EQUAL).all()
