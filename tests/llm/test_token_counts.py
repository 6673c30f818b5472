"""Incremental counts against encoding the edited text from scratch."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tripcarbon.llm import token_counts


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as f:
        return token_counts.TokenCounter(f.read())


#: Pieces of text made up for the test, chosen to join and split pre-tokens at their borders.
BITS = ["a", " ", "  ", "\n", "word", " words", "'", "'s", "'ll", "12", "3", "é", "😀", "!?", " !", "\t", "don't", "x" * 40, "\n\n \n"]


@pytest.mark.parametrize("leaf", [1, 2, 32])
def test_random_edits_match_full_count(counter, monkeypatch, leaf):
    monkeypatch.setattr(token_counts, "LEAF", leaf)
    rng = random.Random(leaf)
    for _ in range(500):
        text = "".join(rng.choice(BITS) for _ in range(rng.choice([0, 1, 5, 80, 600])))
        chars, sums = counter.build(text)
        for _ in range(6):
            start, length = rng.randrange(len(text) + 3), rng.choice([0, 1, 3, 50])
            new = "".join(rng.choice(BITS) for _ in range(rng.randrange(4)))
            want = text[:start] + new + text[start + length :] if start <= len(text) else text + new
            text, chars, sums, _ = counter.edit(text, chars, sums, start, length, new)
            assert text == want and chars.sum() == len(text)
            assert sums[1] == len(counter.encoding.encode_ordinary(text))


def test_small_edit_encodes_little(counter):
    text = " ".join(f"word{i}" for i in range(20_000))
    chars, sums = counter.build(text)
    *_, encoded = counter.edit(text, chars, sums, len(text) // 2, 3, "new")
    assert encoded < 1000


def test_small_edits_stay_cheap_as_texts_grow_and_shrink(counter):
    text, (chars, sums) = "", counter.build("")
    for i in range(200):
        text, chars, sums, encoded = counter.edit(text, chars, sums, len(text), 0, f" some more words {i}")
        assert encoded < 1000
    assert len(chars) > 5
    text, chars, sums, _ = counter.edit(text, chars, sums, 700, 0, " inserted text" * 40_000)
    text, chars, sums, encoded = counter.edit(text, chars, sums, 300_000, 3, "new")
    assert encoded < 1000 and sums[1] == len(counter.encoding.encode_ordinary(text))
    text, chars, sums, _ = counter.edit(text, chars, sums, 500, len(text) - 1000, "")
    assert len(chars) < 100 and sums[1] == len(counter.encoding.encode_ordinary(text))


def test_next_run_starts_from_stored_trees(spark, counter, tmp_path):
    text = " ".join(f"word{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    edits = F.array(F.struct(F.lit(9000).alias("start"), F.lit(4).alias("length"), F.lit("new").alias("new")))
    token_counts.count_tokens(docs.select(F.struct("doc_id").alias("doc"), "text")).write.parquet(f"{tmp_path}/first")
    for before, after in [("first", "second"), ("second", "third")]:
        stored = spark.read.parquet(f"{tmp_path}/{before}")
        token_counts.apply_edits(stored.withColumn("edits", edits)).write.parquet(f"{tmp_path}/{after}")
    for row in spark.read.parquet(f"{tmp_path}/third").collect():
        assert row.sums[1] == len(counter.encoding.encode_ordinary(row.text)) and row.encoded_chars < 1000


def test_rows_with_missing_texts_and_edits(spark, counter):
    edits = "edits array<struct<start:int,length:int,new:string>>"
    rows = [(1, None, None), (2, None, [(0, 0, "two words")]), (3, "some text", [(4, 5, ""), None]), (3, "some text", []), (4, "", [(9, 9, None)])]
    got = token_counts.recounted(spark.createDataFrame(rows, f"doc_id int, text string, {edits}")).collect()
    assert sorted((r.doc_id, r.n_tokens_before, r.n_tokens_after) for r in got) == [(1, 0, 0), (2, 0, 2), (3, 2, 1), (3, 2, 2), (4, 0, 0)]


def test_given_documents(spark, odd_dir, counter):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    edit = F.array(F.struct(F.lit(100).alias("start"), F.lit(9).alias("length"), F.lit("new").alias("new")))
    got = {r.doc_id: r for r in token_counts.recounted(docs.withColumn("edits", edit)).collect()}
    for doc_id, text in docs.collect():
        text = text or ""
        assert got[doc_id].n_tokens_before == len(counter.encoding.encode_ordinary(text))
        assert got[doc_id].n_tokens_after == len(counter.encoding.encode_ordinary(text[:100] + "new" + text[109:]))
