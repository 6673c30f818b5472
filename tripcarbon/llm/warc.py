"""WARC archives of web pages: written as one gzip stream, normalised to one gzip member per record, read by offset.

Crawlers often compress a whole archive as a single gzip stream, which can only
be read from the start. The normaliser inflates such a stream once, in pieces,
and writes every record as a member of its own, next to an index of offsets
and lengths. Single records can then be read without touching the rest.

Files are opened with pyarrow's file systems, so folders may lie on any storage
that those know. Each task writes files of its own name; the returned tables
name only those of tasks that succeeded, so a lost executor leaves no half
archive in any result.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.llm.text import store
from tripcarbon.sources.tables import new_run_folder

#: Uncompressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 32 << 20
CHUNK = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as archives in ``folder`` and return their paths in ``archive``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; NULL html is an empty
    payload. Of pages with equal payloads, the one with the largest id is
    written in full and the others refer to it; rows that repeat that id are
    written in full as well.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    groups = pages.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    groups = store(groups.select(F.col("digest").alias("of"), "first_id"), "equal-payloads")
    joined = pages.join(groups, F.col("digest") == F.col("of"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        out, size, path = None, 0, ""
        for batch in batches:
            for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out, squeeze, size = storage.open_output_stream(path, compression=None), zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
                record = _record(page_id, url, html.encode(), first)
                out.write(squeeze.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(squeeze.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return store(joined.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(write, "archive string"), "archives")


def _inflated(stream: io.IOBase) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of bounded size."""
    inflate, waiting = None, b""
    while waiting or (waiting := stream.read(CHUNK)):
        inflate = inflate or zlib.decompressobj(_GZIP)
        yield inflate.decompress(waiting, CHUNK)
        waiting = inflate.unconsumed_tail
        if inflate.eof:
            waiting, inflate = inflate.unused_data, None
    if inflate:
        yield inflate.flush()
        if not inflate.eof:
            raise EOFError("the archive ends inside a gzip member")


def split_records(stream: io.IOBase) -> Iterator[bytes]:
    """Each record of a compressed archive, with its headers and closing line ends."""
    buffer, pieces = bytearray(), _inflated(stream)

    def fill(size: int) -> bool:
        while len(buffer) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while fill(1):
        while (head := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(len(buffer) + 1):
                raise EOFError("the archive ends inside a record's headers")
        size = head + 4 + int(_headers(bytes(buffer[:head]))["content-length"]) + 4
        if not fill(size):
            raise EOFError("the archive ends inside a record")
        yield bytes(buffer[:size])
        del buffer[:size]


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and return the index.

    ``archives`` has their paths in ``archive``. For each, ``folder`` gets a new
    archive and beside it ``.idx``, with a JSON line per record. The index has
    ``archive``, ``offset``, ``length`` and ``record``, the record's id.
    """
    names = ["archive", "offset", "length", "record"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        for source in (path for batch in batches for path in batch.column("archive").to_pylist()):
            target, offset, rows = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, []
            with storage.open_input_stream(source, compression=None) as old, storage.open_output_stream(target, compression=None) as new:
                for record in split_records(old):
                    squeeze = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                    member = squeeze.compress(record) + squeeze.flush()
                    new.write(member)
                    rows.append((target, offset, len(member), _headers(record[: record.index(b"\r\n\r\n")])["warc-record-id"]))
                    offset += len(member)
            with storage.open_output_stream(f"{target}.idx", compression=None) as index:
                index.write("".join(json.dumps(dict(zip(names[1:], r[1:]))) + "\n" for r in rows).encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    one_each = archives.repartition(max(archives.count(), 1))  # each stream is a task's work
    return store(one_each.mapInArrow(rewrite, "archive string, offset bigint, length bigint, record string"), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each read by its offset: ids, type and payload.

    ``payload`` is NULL for revisits; ``payload_bytes`` and ``payload_digest``
    are those of the full payload.
    """
    page = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for archive, offset, length in zip(*(batch.slice(start, 500).column(i).to_pylist() for i in range(3))):
                    if archive != opened:
                        opened, file = archive, storage.open_input_file(archive)
                    file.seek(offset)
                    head, _, block = zlib.decompress(file.read(length), _GZIP).partition(b"\r\n\r\n")
                    http, _, payload = block[:-4].partition(b"\r\n\r\n") if head else (b"", b"", b"")
                    warc, kind = _headers(head), _headers(head)["warc-type"]
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    whole = payload if kind == "response" else None
                    if whole is not None and base64.b32encode(hashlib.sha1(whole).digest()).decode() != digest:
                        raise ValueError(f"payload of {warc['warc-record-id']} is damaged")
                    size = int(_headers(http)["content-length"])
                    rows.append((page(warc["warc-record-id"]), warc["warc-target-uri"], kind, size, digest, page(warc.get("warc-refers-to")), whole))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    arrow = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
                       "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})
    schema = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
    return index.select("archive", "offset", "length").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, digest and record type of every page, read back from normalised archives."""
    folder = new_run_folder(spark, "pages-warc")
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/streams")
    records = read_records(normalise(archives, f"{folder}/records"), f"{folder}/records")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
