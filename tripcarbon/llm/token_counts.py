"""Token counts that follow edits without encoding the whole text again.

Byte-pair encoding never crosses pre-tokens, so a text's count is the sum over
them. Each document keeps a segment tree: leaves are runs of pre-tokens with
their length in characters and in tokens, inner nodes hold the sums of their
two halves. An edit re-encodes the leaves that it touches, from a boundary that
the edit can't have moved to the first old boundary that the new split meets
again, and updates the sums above them. Where an edit leaves far more or far
fewer pre-tokens than its leaves should hold, they are divided anew, so a later edit
encodes little again, however a text has grown. Trees are plain columns: stored with
their texts, they serve the next run.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.llm.text import schema_of

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf of a new tree.
LEAF = 32
#: Distinct pre-tokens whose counts a task remembers at a time.
REMEMBERED = 500_000

#: ``chars``: characters of each leaf. ``sums``: the tree of token counts, root at 1, children of i at 2i and 2i + 1.
TREE = "chars array<int>, sums array<int>"


class TokenCounter:
    """Counts tokens of pre-tokens and keeps segment trees of them."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def counts(self, pre_tokens: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for new in set(pre_tokens).difference(known):
            known[new] = len(self.encoding.encode_ordinary(new))
        return [known[p] for p in pre_tokens]

    def leaves(self, pre_tokens: list[str], n: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of ``n`` leaves of nearly equally many pre-tokens."""
        n = n or -(-len(pre_tokens) // LEAF) or 1
        cuts = np.arange(n + 1) * len(pre_tokens) // n
        total = lambda values: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[cuts]
        return np.diff(total([len(p) for p in pre_tokens])), np.diff(total(self.counts(pre_tokens)))

    def build(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``chars`` and ``sums`` of a text."""
        chars, tokens = self.leaves(self.split.findall(text))
        return chars, self.tree(tokens)

    @staticmethod
    def tree(tokens: np.ndarray) -> np.ndarray:
        """The sums above the token counts of all leaves."""
        width = 1 << (len(tokens) - 1).bit_length()
        sums = np.zeros(2 * width, np.int64)
        sums[width : width + len(tokens)] = tokens
        while width > 1:
            width //= 2
            sums[width : 2 * width] = sums[2 * width : 4 * width : 2] + sums[2 * width + 1 : 4 * width : 2]
        return sums

    def edit(
        self, text: str, chars: np.ndarray, sums: np.ndarray, start: int, length: int, new: str
    ) -> tuple[str, np.ndarray, np.ndarray, int]:
        """Replace ``length`` characters from ``start`` by ``new``.

        Returns the edited text, its ``chars`` and ``sums``, and how many characters
        were encoded. The given tree is changed in place where its leaves stay as many.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        edited, shift = text[:start] + new + text[end:], len(new) - (end - start)
        ends = np.cumsum(chars)
        # The split looks at most two characters past a pre-token, so leaves that end earlier than that are safe.
        first = int(np.searchsorted(ends, start - 1, "left"))
        begin = int(ends[first - 1]) if first else 0
        after = max(first, int(np.searchsorted(ends, end, "left")))
        pre_tokens, at, last = [], begin, len(chars) - 1
        for match in self.split.finditer(edited, begin):
            pre_tokens.append(match.group())
            at = match.end()
            while after < last and ends[after] + shift < at:
                after += 1
            if ends[after] + shift == at >= start + len(new):
                last = after
                break
        touched, width = slice(first, last + 1), len(sums) // 2
        fewer, more = sorted([last + 1 - first, -(-len(pre_tokens) // LEAF) or 1])
        if more > 2 * fewer:
            new_chars, tokens = self.leaves(pre_tokens)
            splice = lambda old, part: np.concatenate([old[:first], part, old[last + 1 :]])
            return edited, splice(chars, new_chars), self.tree(splice(sums[width : width + len(chars)], tokens)), at - begin
        chars[touched], tokens = self.leaves(pre_tokens, last + 1 - first)
        sums[width + first : width + last + 1] = tokens
        low, high = (width + first) // 2, (width + last) // 2
        while low:
            parents = np.arange(low, high + 1)
            sums[parents] = sums[2 * parents] + sums[2 * parents + 1]
            low, high = low // 2, high // 2
        return edited, chars, sums, at - begin


def _ranks(df: DataFrame, file: str | None):
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary's size, not the data's


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, []]).astype(np.int32))


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc``, ``text``, and the tree of its token counts in ``chars`` and ``sums``.

    ``docs`` needs ``text`` and ``doc``, a struct to carry along. The whole
    text's count is ``sums[1]``; NULL and empty texts count 0.
    """
    ranks = _ranks(docs, ranks_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value)
        for batch in batches:
            trees = [counter.build(t or "") for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc"), batch.column("text"), *(_lists([t[i] for t in trees]) for i in range(2))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "chars", "sums"])

    return docs.select("doc", "text").mapInArrow(count, schema_of(docs, "doc", f"text string, {TREE}"))


def apply_edits(counted: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Apply ``edits`` to counted texts: the edited text, its updated tree, and ``encoded_chars``.

    ``counted`` has the columns of ``count_tokens``, computed now or stored by an earlier
    run of either function, and ``edits``, an array of start, length and new text. Edits apply one after the other, each to the
    text that the one before left; places beyond the text's end mean its end,
    NULL edits change nothing.
    """
    ranks = _ranks(counted, ranks_file)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value)
        for batch in batches:
            texts, trees, encoded = [], [], []
            for text, chars, sums, edits in zip(*(batch.column(c) for c in ("text", "chars", "sums", "edits"))):
                text, tree, done = text.as_py(), (np.array(chars.values, np.int64), np.array(sums.values, np.int64)), 0
                for edit in edits.as_py() or ():
                    if edit and None not in edit.values():
                        text, *tree, n = counter.edit(text or "", *tree, **edit)
                        done += n
                texts.append(text)
                trees.append(tree)
                encoded.append(done)
            columns = [batch.column("doc"), pa.array(texts, pa.string()), *(_lists([t[i] for t in trees]) for i in range(2)), pa.array(encoded, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "chars", "sums", "encoded_chars"])

    edits = F.col("edits").cast("array<struct<start:int,length:int,new:string>>").alias("edits")
    schema = schema_of(counted, "doc", f"text string, {TREE}, encoded_chars bigint")
    return counted.select("doc", "text", "chars", "sums", edits).mapInArrow(update, schema)


def recounted(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Token counts of every document before and after its ``edits``."""
    carried = F.struct("doc_id", "edits").alias("doc")
    counted = count_tokens(docs.select(carried, "text"), ranks_file).withColumn("edits", F.col("doc.edits"))
    before = F.struct("doc.doc_id", F.col("sums")[1].alias("n_tokens"), F.length("text").alias("n_chars")).alias("doc")
    edited = apply_edits(counted.withColumn("doc", before), ranks_file)
    return edited.select(
        "doc.doc_id",
        F.col("doc.n_tokens").cast("long").alias("n_tokens_before"),
        F.col("sums")[1].cast("long").alias("n_tokens_after"),
        "encoded_chars",
        F.length("text").cast("long").alias("n_chars_after"),
    )
