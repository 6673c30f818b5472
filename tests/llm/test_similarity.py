"""Classes of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripcarbon.llm import similarity


def classes_of_all_pairs(texts: list[str | None]) -> set[frozenset[int]]:
    group = {i: {i} for i in range(len(texts))}
    worded = [i for i, t in enumerate(texts) if t and any(c.isalnum() for c in t)]
    for i in worded:
        for j in worded:
            if i < j and group[i] is not group[j] and similarity.jaccard(texts[i], texts[j]) >= similarity.THRESHOLD:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {frozenset(g) for g in group.values()}


def variants(seed: int, n: int, changes: int, size: int = 120) -> list[str]:
    """Texts made up for the test: one text, with a few words replaced in each variant."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(3000)}" for _ in range(size)]
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(changes + 1)):
            words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


def test_classes_match_all_pairs(spark):
    texts = [None, None, "", "", "...", "one two", "One, two!", "two one", "a b c d e", "a b c d e f", "a b c d e"]
    texts += variants(1, 60, 4) + variants(2, 25, 9) + variants(3, 40, 0, 30) + ["common line here now ok " * 9 + t for t in variants(4, 5, 2)]
    texts += ["long " + " ".join(f"v{i}" for i in range(20000)), "other " + " ".join(f"v{i}" for i in range(20000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = similarity.similar_classes(df).collect()
    got: dict[int, set[int]] = {}
    for r in rows:
        got.setdefault(r["class"], set()).add(r.doc.doc_id)
    assert {frozenset(g) for g in got.values()} == classes_of_all_pairs(texts)
    links = {r.doc.doc_id: r.n_links for r in rows}
    assert links[5] == 0 and links[len(texts) - 1] == 1


def links_of_all_pairs(texts: list[str]) -> dict[str, int]:
    return {a: sum(a != b and similarity.jaccard(a, b) >= similarity.THRESHOLD for b in texts) for a in texts}


def test_every_link_of_a_family_counts(spark, monkeypatch):
    texts = sorted({*variants(6, 40, 3), *variants(7, 3, 9, 6000), *variants(8, 2, 1), "a text on its own, in seven words"})
    df = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(3)
    expected = links_of_all_pairs(texts)
    assert max(expected.values()) > 10
    for block in 512, 8:
        monkeypatch.setattr(similarity, "BLOCK", block)
        got = [(r.doc.text, r.n_links) for r in similarity.similar_classes(df).collect()]
        assert sorted(got) == sorted([*expected.items()] * 2)


def test_short_texts_alone_in_their_partition(spark):
    df = spark.createDataFrame([("two words",), ("just three words",)], "text string").repartitionByRange(2, "text")
    assert df.rdd.glom().map(len).collect() == [1, 1]
    assert sorted(r.n_links for r in similarity.similar_classes(df).collect()) == [0, 0]


def test_one_document_per_class_stays(spark):
    schema = "doc_id int, text string, row string, class string"
    texts = variants(5, 8, 1) + ["something else entirely, in more than five words"]
    df = spark.createDataFrame([(i, t, "r", "c") for i, t in enumerate(texts)] + [(3, texts[3], "r", "c")] * 2, schema)
    kept = similarity.keep_one_per_class(spark, df, "")
    assert kept.columns == df.columns and kept.count() == 2
    assert similarity.keep_one_per_class(spark, spark.createDataFrame([], schema), "").count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert similarity.components(links).select("label").distinct().collect() == [(0,)]


def test_pruning_keeps_likely_pairs():
    assert similarity.fewest_matches(160) < 0.8 * 160 - 15
    assert similarity.fewest_matches(16) >= 1
