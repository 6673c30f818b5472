"""Archives: pages come back whole, copies refer to one response, damage is noticed."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import io
import json

import pytest

from tripcarbon.llm import warc


def expected(pages: list[tuple]) -> list[tuple]:
    largest: dict[str, int] = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    rows = []
    for page_id, _, html in pages:
        data, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        own = page_id == first
        rows.append((page_id, len(data), digest, "response" if own else "revisit", None if own else first))
    return rows


def key(row: tuple) -> str:
    return str(row)


def test_pages_come_back(spark, scratch_dir):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "b c\r\nx", "<p>é</p>"), (None, "n", "<p>é</p>"), (5, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "long " * 300_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.normalise(warc.write_archives(df, f"{scratch_dir}/a"), f"{scratch_dir}/b")
    records = warc.read_records(index, f"{scratch_dir}/b").collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records]
    assert sorted(got, key=key) == sorted(expected(pages), key=key)
    assert {r.page_id: r.payload for r in records}[6] == b"long " * 300_000
    for path in glob.glob(f"{scratch_dir}/b/*.idx"):
        archive = open(path.removesuffix(".idx"), "rb").read()
        for line in map(json.loads, open(path)):
            record = gzip.decompress(archive[line["offset"] : line["offset"] + line["length"]])
            assert line["record"].encode() in record.partition(b"\r\n\r\n")[0]


def test_cut_off_archive_is_an_error():
    whole = warc._record(1, "u", b"text" * 1000, None) * 3
    squeezed = gzip.compress(whole)
    assert len(list(warc.split_records(io.BytesIO(squeezed + squeezed)))) == 6
    with pytest.raises(EOFError):
        list(warc.split_records(io.BytesIO(squeezed[:-20])))
    with pytest.raises(EOFError):
        list(warc.split_records(io.BytesIO(gzip.compress(whole[:-500]))))


def test_given_tables_and_empty_table(spark, odd_dir, scratch_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html")
    got = [tuple(r) for r in warc.archived_pages(spark, odd_dir).collect()]
    assert sorted(got, key=key) == sorted(expected([tuple(r) for r in pages.collect()]), key=key)
    index = warc.normalise(warc.write_archives(pages.limit(0), f"{scratch_dir}/a"), f"{scratch_dir}/b")
    assert warc.read_records(index, f"{scratch_dir}/b").count() == 0
