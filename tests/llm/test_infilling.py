"""Infilling texts against a plain version that holds each text as a whole."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tripcarbon.llm import infilling


def plain_version(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def texts() -> list[str | None]:
    """Made up for the test: odd characters, markers cut short, and texts of many pieces."""
    rng = random.Random(1)
    odd = [None, "", " ", "<", "<P", "P>", "<<P>>", "a<S>b", "<M", "\n\r ", "éé\U0001f600x", "abc" * 500, "<P<S<M" * 9]
    return odd + ["".join(rng.choices("ab<>PSM \né", k=rng.randrange(60))) for _ in range(150)] + ["Wörter, und\nso weiter. " * 3000, "x" * 50000 + "."]


@pytest.mark.parametrize("chunk", [4096, 2])
def test_digests_match_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(infilling, "CHUNK", chunk)
    docs = list(enumerate(texts() if chunk > 2 else texts()[:-2]))
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    got = sorted(map(tuple, infilling.restored_digests(df).collect()))
    assert got == [plain_version(*d) for d in docs]
    assert {"psm", "spm", "plain"} == {row[2] for row in got}


def test_pieces_join_to_the_output(spark):
    df = spark.createDataFrame([(5, "one two three four " * 2000)], "doc_id int, text string")
    pieces = sorted(infilling.output_pieces(df).collect(), key=lambda r: r.place)
    assert len(pieces) > 3
    assert hashlib.sha256(b"".join(bytes(r.piece) for r in pieces)).hexdigest() == plain_version(5, "one two three four " * 2000)[5]


def test_repeated_rows_and_clashing_columns(spark):
    schema = "row string, doc_id bigint, place string, text string, document string"
    df = spark.createDataFrame([("r", 1, "p", "some text", "d")] * 3 + [(None, None, None, None, None)], schema)
    got = list(map(tuple, infilling.restored_digests(df).collect()))
    assert got.count(plain_version(1, "some text")) == 3 and len(got) == 4
    assert infilling.restored_digests(df.limit(0)).count() == 0


def test_markers_split_between_pieces_are_found():
    output = b"<P>ab<<S><M<M>c<"
    for size in range(1, len(output) + 1):
        found = {}
        for segment, piece in infilling.read_segments("psm", [output[i : i + size] for i in range(0, len(output), size)]):
            found[segment] = found.get(segment, b"") + piece
        assert found[b"<P>"] == b"ab<" and found[b"<S>"] == b"<M" and found[b"<M>"] == b"c<"
