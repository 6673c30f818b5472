"""Benchmark passages against a plain search of every window in every text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tripcarbon.llm import decontamination

ITEM = "the quick brown fox jumps over the lazy dog while nine small birds sing"


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def passages(text: str | None, items: list[tuple]) -> tuple:
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        ws = words(item)
        size = min(10, len(ws))
        for window in {tuple(ws[i : i + size]) for i in range(len(ws) - size + 1)} if size else ():
            for at in range(len(doc) - size + 1):
                if tuple(doc[at : at + size]) == window:
                    hit |= set(range(at, at + size))
                    ids.add(str(item_id))
    return len(doc), len(hit), sorted(ids)


def test_passages_match_plain_search(spark):
    # Items and texts made up for the test: short, repeated, empty and overlapping ones.
    items = [(1, ITEM), (2, ITEM), (10, "Étude, 42!"), (11, "solo"), (12, None), (13, "..."), (14, "a a a a a a a a a a a a"), (14, ITEM)]
    texts = [
        None, "", "!!", "solo", "Solo-solo étude 42", ITEM, "x " + ITEM.upper() + " y " + ITEM, ITEM[:40], "a " * 30,
        "quick brown fox jumps over the lazy dog while nine", "brown fox jumps over the lazy dog while nine",
        "w " * 20000 + ITEM, "the lazy dog " * 50,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_passages(
        docs.select("text", F.struct("*").alias("doc")), spark.createDataFrame(items, "item_id int, text string")
    )
    for r in found.collect():
        assert (r.n_words, r.n_hit, r["items"]) == passages(texts[r.doc.doc_id], items), r.doc.doc_id


def test_given_tables_match_plain_search(spark, odd_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in decontamination.benchmark_passages(spark, odd_dir).collect()}
    assert got.keys() == texts.keys()
    for i in sorted(texts)[:150] + [k for k in got if got[k].contaminated]:
        n_words, n_hit, ids = passages(texts[i], items)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (n_words, n_hit, len(ids), digest)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, doc struct<a:int>")
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_passages(docs, items).count() == 0
    one = spark.createDataFrame([("some text", (1,))] * 2, docs.schema)
    assert [r.n_hit for r in decontamination.find_passages(one, items).collect()] == [0, 0]
