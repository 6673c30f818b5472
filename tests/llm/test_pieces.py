"""Piece ids against the sentencepiece library, for the BPE model and a unigram model with the same pieces."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tripcarbon.llm import pieces

TEXTS = ["", " ", "a", "Hello world", "  two  blanks ", "naïve café 😀 𝒳", "\n\n\ttabs\nlines", "x" * 300, " " * 77, "ab" * 5000,
         "0123456789 3.14159", "the the the", "Ω漢字かな", "end "]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def sample(spark, folder) -> list[str]:
    return [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").limit(150).collect() if r.text]


def test_bpe_ids_equal_the_library(spark, small_dir, model_file):
    coder = pieces.PieceCoder(open(model_file, "rb").read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in TEXTS + sample(spark, small_dir):
        ids = coder.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert coder.decode(ids) == text


def test_unigram_scores_equal_the_library(spark, small_dir, model_file):
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(model_file, "rb").read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for i, p in enumerate(proto.pieces):
        if p.type == p.NORMAL:
            p.score = -5.0 - (i * 7919 % 32000) / 3200  # scores made up for the test
    model = proto.SerializeToString()
    coder, library = pieces.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    score = lambda ids: sum(library.get_score(i) for i in ids)
    for text in TEXTS[:7] + sample(spark, small_dir)[:40]:
        assert score(coder.encode(text).tolist()) == pytest.approx(score(library.encode(text)), rel=1e-5), text[:80]


def test_every_document_comes_back(spark, odd_dir, model_file):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = pieces.encode_documents(spark, docs, odd_dir, model_file)
    assert got.count() == docs.count() and got.where(~F.col("intact")).count() == 0
    assert pieces.encode_documents(spark, docs.limit(0), odd_dir, model_file).count() == 0
