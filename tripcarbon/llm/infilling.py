"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into units (runs of letters, or single other characters) and at two
places that follow from its id. Its prefix, middle and suffix leave the cut as
pieces of at most ``CHUNK`` units, each keyed by its document and its place in
the output. Repartitioning by document and sorting by place within partitions
streams the output of one document after the other, so digests are updated piece
by piece and no output is ever held as a whole. To restore the source, a reader
finds the markers in that stream, and the pieces between them are sorted once more,
by source order, without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of a form's segments in the output, each opened by its marker.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE), "plain": ()}
#: Order of the segments in the source.
SOURCE = {b"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Of 100 documents, those that are cut at all, and of 100 of these, those whose suffix comes first.
CUT_PERCENT, SPM_PERCENT = 90, 20
#: Units in a piece.
CHUNK = 4096
#: Rows in a batch that leaves a task.
ROWS = 1024

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_CONTINUED = (_BYTES & 0xC0) == 0x80


def units(text: np.ndarray) -> np.ndarray:
    """The byte at which each unit of a UTF-8 text starts, and the text's end."""
    letter = _LETTER[text]
    follows = np.concatenate([[False], letter[:-1]]) & letter
    return np.append(np.flatnonzero(~follows & ~_CONTINUED[text]), len(text))


def plan(doc_id: object, text: bytes, n_units: int) -> tuple[str, int, int]:
    """The form of a document's output, and the units before its middle and before its suffix."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= CUT_PERCENT or any(marker in text for marker in SOURCE if marker):
        return "plain", n_units, n_units
    ends = sorted((first % (n_units + 1), second % (n_units + 1)))
    return "spm" if order % 100 < SPM_PERCENT else "psm", *ends


def _cut(doc_id: object, text: bytes) -> Iterator[tuple[dict | None, int, bytes]]:
    """A document's output in pieces: place, bytes, and with the first one what is known about the document."""
    data = np.frombuffer(text, np.uint8)
    starts = units(data)
    form, middle, suffix = plan(doc_id, text, len(starts) - 1)
    at = {b"": (0, len(starts) - 1), PREFIX: (0, middle), MIDDLE: (middle, suffix), SUFFIX: (suffix, len(starts) - 1)}
    chars = lambda segment: int((~_CONTINUED[data[starts[at[segment][0]] : starts[at[segment][1]]]]).sum()) if form != "plain" else None
    about = dict(doc_id=doc_id, n_units=len(starts) - 1, form=form, prefix_chars=chars(PREFIX), middle_chars=chars(MIDDLE))
    place = 0
    for segment in FORMS[form] or (b"",):
        begin, end = at[segment]
        for unit in range(begin, max(end, begin + 1), CHUNK):
            piece = text[starts[unit] : starts[min(unit + CHUNK, end)]]
            yield about if place == 0 else None, place, segment + piece if unit == begin else piece
            place += 1


def read_segments(form: str, output: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Pieces of a streamed output with the marker of their segment; markers may be split between pieces."""
    coming, segment, held = list(FORMS[form]), b"", b""
    for piece in output:
        held += piece
        while coming and (at := held.find(coming[0])) >= 0:
            if segment:
                yield segment, held[:at]
            segment = coming.pop(0)
            held = held[at + len(segment) :]
        # The end of what is held may be the beginning of the next marker.
        keep = max(0, len(held) - len(PREFIX) + 1) if coming else len(held)
        yield segment, held[:keep]
        held = held[keep:]
    if held:
        yield segment, held


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length."""
    for held in batched(rows, ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _schema(columns: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(columns))


def _document(docs: DataFrame) -> str:
    """The column that tells how a document was cut."""
    about = "n_units:bigint,form:string,prefix_chars:bigint,middle_chars:bigint"
    return f"document struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},{about}>"


def output_pieces(docs: DataFrame) -> DataFrame:
    """The outputs of ``docs`` in pieces: ``row``, ``place``, ``piece`` and, with each row's first piece, ``document``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A row's
    pieces, joined in the order of ``place``, are its output in UTF-8. A NULL
    text is empty; empty texts and texts that hold a marker stay as they are.
    Repeated rows are cut alike, each on its own, and so are rows without an id. ``document`` has the id, the
    number of units, the form, and the length of prefix and middle in
    characters, NULL for texts that stay.
    """
    columns = f"row bigint, {_document(docs)}, place int, piece binary"
    schema = _schema(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            rows = zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts)
            yield from _batches(((row, *piece) for row, doc_id, text in rows for piece in _cut(doc_id, text.as_py())), schema)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(cut, columns)


def restored_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: what ``output_pieces`` tells about it, and the SHA-256 of its output and of the text read back from it.

    An empty table gives an empty result.
    """
    digests = f"{_document(docs)}, output_sha256 string"
    segments, restored = f"row bigint, segment int, place int, piece binary, {digests}", f"{digests}, restored_sha256 string"
    segment_schema, restored_schema = _schema(segments), _schema(restored)

    def read(row: int, stream: Iterator[tuple]) -> Iterator[tuple]:
        """The pieces of the segments found in an output, and its digest in a last row."""
        digest, first = hashlib.sha256(), next(stream)

        def output() -> Iterator[bytes]:
            for *_, piece in chain([first], stream):
                digest.update(piece)
                yield piece

        for place, (segment, text) in enumerate(read_segments(first[1]["form"], output())):
            yield row, SOURCE[segment], place, text, None, None
        yield row, len(SOURCE), 0, None, first[1], digest.hexdigest()

    def restore(stream: Iterator[tuple]) -> tuple:
        digest = hashlib.sha256()
        for *_, piece, about, output_sha256 in stream:
            digest.update(piece or b"")
        return about, output_sha256, digest.hexdigest()

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((x for row, stream in groupby(_rows(batches), itemgetter(0)) for x in read(row, stream)), segment_schema)

    def restore_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((restore(stream) for _, stream in groupby(_rows(batches), itemgetter(0))), restored_schema)

    written = output_pieces(docs).repartition("row").sortWithinPartitions("row", "place")
    found = written.mapInArrow(read_all, segments).sortWithinPartitions("row", "segment", "place")
    return found.mapInArrow(restore_all, restored).select("document.*", "output_sha256", "restored_sha256")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the output and of the restored text."""
    found = restored_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumnRenamed("n_units", "n")
