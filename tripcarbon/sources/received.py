"""Monthly trip files as received: their bytes in a table, one row per file.

Executors decode the files where they lie. A file counts as damaged unless every value of
every column can be read, so a damaged page in a column that no report uses keeps
the file out as well, and no file is loaded in part. Damaged files never stop a load.
"""

from __future__ import annotations

import io
import logging
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripcarbon.functions.columns import source_month_of, source_year_of
from tripcarbon.schema import COLOURS, RAW_SCHEMA, TIME_COLUMN_PAIRS, ReportWindow
from tripcarbon.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

FILE_NAME = rf"^({'|'.join(COLOURS)})_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet$"
#: The Parquet format's mark at the end of a file, after four bytes with the length of the metadata.
END_MARK = b"PAR1"
#: Text that is a number: sign, digits with at most one point, exponent; blanks around it don't matter.
NUMBER = re.compile(r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *")
#: Rows decoded at a time.
ROWS = 1 << 16

#: What the raw table takes from a file: every column but those that follow from its name.
_TAKEN = [f for f in RAW_SCHEMA.fields if f.name not in ("vehicle_type", "source_year", "source_month", "source_file")]
_WIDE = T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType) for f in _TAKEN])
_TYPES = {f.name: to_arrow_type(f.dataType) for f in _WIDE}


def damage(content: bytes) -> str | None:
    """What is wrong with a Parquet file: 'empty', 'cut_off', 'footer' or 'data'; None if all of it can be read."""
    if not content:
        return "empty"
    if content[-4:] != END_MARK:
        return "cut_off"
    try:
        file = pq.ParquetFile(io.BytesIO(content), page_checksum_verification=True)
    except (pa.ArrowException, OSError):
        return "footer"
    try:
        rows = 0
        for batch in file.iter_batches(ROWS):
            batch.validate(full=True)
            rows += len(batch)
        return None if rows == file.metadata.num_rows else "data"
    except (pa.ArrowException, OSError):
        return "data"


def numbers(column: pa.Array) -> pa.Array:
    """A column of numbers or text as doubles; text that is no number becomes NULL."""
    if not (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        return column.cast(pa.float64(), safe=False)
    coded = column.dictionary_encode()
    values = [float(t) if t is not None and NUMBER.fullmatch(t) else None for t in coded.dictionary.to_pylist()]
    return pa.array(values, pa.float64()).take(coded.indices)


def _typed(column: pa.Array, to: pa.DataType) -> pa.Array:
    text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
    if pa.types.is_timestamp(to) and text:
        return pc.strptime(column, "%Y-%m-%d %H:%M:%S", "us", error_is_null=True)
    if pa.types.is_integer(to) and not pa.types.is_integer(column.type):
        column = numbers(column)
        column = pc.if_else(pc.less(pc.abs(column), 2.0**63), column, None)
    elif pa.types.is_floating(to):
        return numbers(column)
    return column.cast(to, safe=False)


def _columns(file: pq.ParquetFile) -> dict[str, str]:
    """The file's own spelling of each column, by its name in the raw table."""
    spelled = {name.lower(): name for name in reversed(file.schema_arrow.names)}
    pair = next((p for p in TIME_COLUMN_PAIRS if all(c in spelled for c in p)), ())
    return spelled | {name: spelled[c] for name, c in zip(("pickup_ts", "dropoff_ts"), pair)}


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("file_name"), batch.column("content")):
            file = pq.ParquetFile(io.BytesIO(content.as_py()))
            spelled = _columns(file)
            for part in file.iter_batches(ROWS, columns=sorted({spelled[c] for c in _TYPES if c in spelled})):
                columns = [_typed(part.column(spelled[c]), t) if c in spelled else pa.nulls(len(part), t) for c, t in _TYPES.items()]
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(part)), *columns], ["source_file", *_TYPES])


def damaged_files(received: DataFrame) -> DataFrame:
    """The files that can't be read in full, with their size and the first cause that applies.

    ``received`` needs ``receipt_id``, ``file_name`` and ``content``. Files of any name are judged, each on its own.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            causes = pa.array([damage(c.as_py() or b"") for c in batch.column("content")], pa.string())
            yield batch.drop_columns(["content"]).append_column("cause", causes).filter(pc.is_valid(causes))

    kept = received.select("receipt_id", "file_name", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("byte_size"), "content")
    return kept.mapInArrow(judge, "receipt_id bigint, file_name string, byte_size bigint, cause string")


def raw_rows(received: DataFrame) -> DataFrame:
    """The rows of undamaged files in the raw schema.

    Columns match by name; order, type and case don't matter. A value that doesn't fit its column is NULL.
    """
    columns = T.StructType([T.StructField("source_file", T.StringType()), *_WIDE])
    decoded = received.select("file_name", "content").mapInArrow(_decode, columns)
    derived = {
        "vehicle_type": F.concat(F.substring_index("source_file", "_", 1), F.lit("_taxi")),
        "source_year": source_year_of("source_file"),
        "source_month": source_month_of("source_file"),
    }
    return decoded.select(*[derived.get(f.name, F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA.fields])


def load_received(spark: SparkSession, received: DataFrame, table: str, status_table: str, window: ReportWindow) -> tuple[DataFrame, DataFrame]:
    """Replace the raw table by the rows of the window's undamaged files; returns it with the files' status.

    Files of other years are not read, and those that aren't monthly trip
    files are ignored. Each damaged file is left out with a warning; its ``cause`` is not NULL in the status.
    """
    year = source_year_of("file_name")
    wanted = received.where(F.col("file_name").rlike(FILE_NAME) & year.between(window.first, window.last))
    causes = damaged_files(wanted).select("receipt_id", "cause")
    files = wanted.select("receipt_id", "file_name").join(causes, "receipt_id", "left")
    write_table(files.coalesce(1), status_table)
    status = spark.read.schema("receipt_id bigint, file_name string, cause string").parquet(status_table)
    damaged = status.where("cause is not null")
    for file in damaged.toLocalIterator():
        log.warning("leaving out damaged file %s (receipt %s): %s", file.file_name, file.receipt_id, file.cause)
    rows = raw_rows(wanted.join(damaged, "receipt_id", "left_anti"))
    # A task decodes whole files, each of which has a folder of its own.
    write_table(rows, table, ["vehicle_type", "source_year", "source_month"], gather=False)
    return read_table(spark, table, RAW_SCHEMA), status


def unfit_values(received: DataFrame) -> DataFrame:
    """Passenger counts that fit no 32-bit integer and distances that are no number, per readable file and column.

    Passengers are first rounded to whole numbers. NULL always fits; columns without unfit values give no row.
    """

    def fits(name: str, column: pa.Array) -> pa.Array:
        value = numbers(column)
        if name == "trip_distance":
            return pc.is_valid(value)
        whole = pc.round(value, round_mode="half_to_even")
        return pc.fill_null(pc.and_(pc.greater_equal(whole, -(2.0**31)), pc.less(whole, 2.0**31)), False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for file in batch.to_pylist():
                if damage(file["content"] or b""):
                    continue
                source = pq.ParquetFile(io.BytesIO(file["content"]))
                spelled = _columns(source)
                for name in ("passenger_count", "trip_distance"):
                    parts = [p.column(0).drop_null() for p in source.iter_batches(ROWS, columns=[spelled[name]])] if name in spelled else []
                    known, fit = sum(map(len, parts)), sum(pc.sum(fits(name, p)).as_py() or 0 for p in parts)
                    if fit < known:
                        rows.append((file["receipt_id"], file["file_name"], name, known - fit, known))
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = ["receipt_id", "file_name", "column_name", "unfit_values", "known_values"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

    schema = "receipt_id bigint, file_name string, column_name string, unfit_values bigint, known_values bigint"
    return received.select(F.col("receipt_id").cast("bigint").alias("receipt_id"), "file_name", "content").mapInArrow(count, schema)
