"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

One pass over a text: at each position the automaton's output links give every
piece that ends there, and each piece tries to extend the best segmentation
that ends where it starts. For unigram models the highest sum of scores wins.
For BPE models a piece may follow only a piece that merging would leave apart
from it; exactly one does, so the result equals merging pair by pair.

Characters without a piece become their UTF-8 bytes. Pieces hold the blank
only at their start, so texts are cut before blanks and equal cuts are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tripcarbon.llm.text import schema_of

BLANK = "▁"
MODEL = "piece_bpe_32k.model"
#: Distinct cuts whose ids a task remembers at a time.
REMEMBERED = 600_000
#: What a character without a piece costs a unigram segmentation.
UNKNOWN_COST = 1e6


class PieceCoder:
    """Encodes and decodes texts with the pieces of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        proto, kinds = sentencepiece_model_pb2.ModelProto.FromString(model), sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite the text are not supported")
        self.by_merging = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = [p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        inside = any(BLANK in p.lstrip(BLANK) for p in self.ids)
        self.cut = re.compile(".+" if inside else f"{BLANK}*[^{BLANK}]+|{BLANK}+", re.DOTALL)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none makes a piece."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the pair's text ends in just these two pieces."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        self.apart[pair] = self._merged("".join(pair)) == [p for p in pair if p]
        return self.apart[pair]

    def segment(self, text: str) -> list[str]:
        """The pieces of a text, with single characters where no piece fits."""
        last = self._last_by_merging(text) if self.by_merging else self._last_by_score(text)
        out, at = [], len(text)
        while at:
            out.append(last[at] or text[at - 1])
            at -= len(out[-1])
        return out[::-1]

    def _last_by_merging(self, text: str) -> list[str]:
        """The last piece of every beginning of the text; empty after a character without a piece."""
        last, apart = [""] * (len(text) + 1), self.apart
        for end, piece in self.automaton.iter(text):
            if last[end + 1]:
                continue
            start = end + 1 - len(piece)
            pair = (last[start] or text[start - 1 : start], piece)
            known = apart.get(pair)
            if known or known is None and self._stay_apart(pair):
                last[end + 1] = piece
        return last

    def _last_by_score(self, text: str) -> list[str]:
        """As ``_last_by_merging``, by the highest sum of scores."""
        best, last, done = [0.0] * (len(text) + 1), [""] * (len(text) + 1), 0
        for end, piece in self.automaton.iter(text):
            for gap in range(done + 1, end + 1):  # no piece ended here
                if not last[gap]:
                    best[gap] = best[gap - 1] - UNKNOWN_COST
            done, start = end, end + 1 - len(piece)
            score = best[start] + self.scores[piece]
            if not last[end + 1] or score > best[end + 1]:
                best[end + 1], last[end + 1] = score, piece
        return last

    def _encode_cut(self, cut: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(cut):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.byte_ids.get(b, self.unknown) for b in piece.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        known, out = self.known, []
        for cut in self.cut.findall((self.prefix + text).replace(" ", BLANK) if text else ""):
            ids = known.get(cut)
            if ids is None:
                ids = self._encode_cut(cut)
                if len(cut) < 100:
                    known[cut] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(self.prefix)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc``, ``piece_ids`` and ``intact``, whether decoding gave back the text.

    ``docs`` needs ``text`` and ``doc``, a struct to carry along. NULL and
    empty texts have no pieces. A text that holds the model's own blank sign
    decodes to blanks there, so it isn't intact.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary's size, not the data's

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [coder.encode(t) for t in texts]
                intact = [coder.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc"), lists, pa.array(intact)], ["doc", "piece_ids", "intact"])

    schema = schema_of(docs, "doc", "piece_ids array<int>, intact boolean")
    return docs.select("text", "doc").mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's id and piece ids, ready for training."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_texts(docs.select("text", F.struct("doc_id").alias("doc")), model_file)
    return encoded.select("doc.doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "intact")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
