"""Loading a folder of monthly trip files whose schemas drift from month to month.

Spark reads a folder with one schema, taken from one file. When months
disagree on a column's type (``passenger_count`` stored as bigint in one
month and double in the next), a merged read fails, and with
``ignoreCorruptFiles`` the mismatching files are silently skipped. So the
loader:

1. lists the files with Spark's ``binaryFile`` source (contents not read);
2. reads each file's footer schema (metadata only, several files at a time);
3. groups files by fleet and schema and scans each group once, aligning
   columns by name to the raw schema (``to_raw`` casts every column);
4. leaves out damaged files with a warning and reports a status per month.

Only a file that is not Parquet counts as damaged: any other error, such as
storage that doesn't answer, stops the load. A footer tells nothing about damaged
data pages. If the load fails, executors decode the files one by one, and the
load starts again without those that can't be read; undamaged folders pay nothing.

``load_new_files`` keeps a catalogue of the files that it took in, a small table of
path, size, time and schema. Later loads open only files that are new or changed.
"""

from __future__ import annotations

import logging
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.schema import COLOURS, RAW_SCHEMA, ReportWindow
from tripcarbon.sources.files import expected_files, rows_per_file
from tripcarbon.sources.received import damaged_files
from tripcarbon.sources.tables import read_table, replace_partitions, write_table
from tripcarbon.sources.trips import named_alike, to_raw, union_all

log = logging.getLogger(__name__)

#: Footers read at the same time.
READERS = 16
#: What the Parquet reader says about a file whose beginning, end or footer is damaged, or that is empty.
DAMAGED = ("is not a Parquet file", "can not read class org.apache.parquet.format.FileMetaData", "UNABLE_TO_INFER_SCHEMA")
#: One row per file taken in; ``schema`` is NULL if the file was damaged.
CATALOGUE_SCHEMA = "path string, size bigint, modified_us bigint, schema string"
RAW_PARTITIONS = ("vehicle_type", "source_year", "source_month")


def list_files(spark: SparkSession, folder: str, pattern: str = "*_tripdata_*.parquet") -> list[str]:
    """The files under ``folder`` matching ``pattern``, empty ones too; no file contents are read."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return sorted(listing.load(folder).inputFiles())


def footer_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The Parquet schema of one file, or None when the file is damaged."""
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:
        if not any(sign in str(exc) for sign in DAMAGED):
            raise
        return None


def readable_files(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """The schema of every undamaged file; the others are left out with a warning."""
    with ThreadPoolExecutor(READERS) as pool:
        schemas = dict(zip(files, pool.map(lambda path: footer_schema(spark, path), files)))
    readable = {path: schema for path, schema in schemas.items() if schema is not None}
    for path in schemas.keys() - readable.keys():
        log.warning("leaving out damaged file %s", path)
    return readable


def without_damaged_pages(spark: SparkSession, readable: dict[str, T.StructType]) -> dict[str, T.StructType]:
    """The files whose data can be decoded in full; the others are left out with a warning."""
    if not readable:
        return readable
    contents = spark.read.format("binaryFile").load(list(readable))
    named = contents.select(F.lit(0).cast("bigint").alias("receipt_id"), F.col("path").alias("file_name"), "content")
    damaged = {os.path.basename(r.file_name) for r in damaged_files(named).select("file_name").collect()}
    for path in (left := [path for path in readable if os.path.basename(path) in damaged]):
        log.warning("leaving out file %s: its data is damaged", path)
    return {path: schema for path, schema in readable.items() if path not in left}


def _colour(path: str) -> str:
    return os.path.basename(path).split("_tripdata_")[0]


def _scan(spark: SparkSession, readable: dict[str, T.StructType]) -> DataFrame:
    groups: dict[tuple[str, str], list[str]] = defaultdict(list)
    for path, schema in sorted(readable.items()):
        if _colour(path) in COLOURS:
            groups[_colour(path), schema.json()].append(path)
        else:
            log.warning("leaving out %s: no fleet has this name", path)
    if not groups:
        return spark.createDataFrame([], RAW_SCHEMA)
    return union_all(
        to_raw(named_alike(spark.read.schema(readable[paths[0]]).parquet(*paths)), f"{colour}_taxi")
        for (colour, _), paths in groups.items()
    )


def _status(spark: SparkSession, files: Iterable[str], readable: Iterable[str], raw: DataFrame, window: ReportWindow) -> DataFrame:
    readable = set(readable)
    found = [(os.path.basename(path), "loaded" if path in readable else "unreadable") for path in files]
    states = spark.createDataFrame(found, "file_name string, status string")
    joined = expected_files(spark, window).join(states, "file_name", "left").join(rows_per_file(raw), "file_name", "left")
    return joined.select(
        "taxi_color",
        F.col("file_year").cast("int").alias("file_year"),
        F.col("file_month").cast("int").alias("file_month"),
        F.coalesce("status", F.lit("missing")).alias("status"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def read_monthly_folder(spark: SparkSession, folder: str, window: ReportWindow = ReportWindow()) -> tuple[DataFrame, DataFrame]:
    """Raw rows of every undamaged monthly file in ``folder``, and the status of each expected file.

    Files are named ``<colour>_tripdata_<year>-<month>.parquet``. A month is
    'loaded' (even without rows), 'unreadable' or 'missing'.
    """
    files = list_files(spark, folder)
    readable = without_damaged_pages(spark, readable_files(spark, files))
    raw = _scan(spark, readable)
    return raw, _status(spark, files, readable, raw, window)


def _load_undamaged(
    spark: SparkSession, readable: dict[str, T.StructType], load: Callable[[DataFrame, Iterable[str]], None]
) -> dict[str, T.StructType]:
    """Call ``load`` with the files' rows and paths, again without damaged files if it fails; returns the files loaded."""
    try:
        load(_scan(spark, readable), readable)
    except (PySparkException, Py4JJavaError):
        undamaged = without_damaged_pages(spark, readable)
        if len(undamaged) == len(readable):
            raise
        load(_scan(spark, undamaged), undamaged)
        return undamaged
    return readable


def load_monthly_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace the raw table by the rows of every undamaged monthly file in ``folder``."""
    # A task reads few monthly files, each of which has a folder of its own.
    write = lambda raw, files: write_table(raw, table, RAW_PARTITIONS, gather=False)
    _load_undamaged(spark, readable_files(spark, list_files(spark, folder)), write)
    return read_table(spark, table, RAW_SCHEMA)


def new_files(spark: SparkSession, folder: str, catalogue: str, years: Iterable[int] | None = None) -> DataFrame:
    """Path, size and time of monthly files in ``folder`` that the catalogue doesn't hold as they are now.

    Only the listing is read. ``years`` picks file years; all by default.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*_tripdata_*.parquet").option("recursiveFileLookup", "true")
    files = listing.load(folder).select("path", F.col("length").alias("size"), F.unix_micros("modificationTime").alias("modified_us"))
    if years is not None:
        files = files.where(F.regexp_extract("path", r"_(\d{4})-\d{2}\.parquet$", 1).isin([str(y) for y in years]))
    try:
        known = spark.read.schema(CATALOGUE_SCHEMA).parquet(catalogue)
    except AnalysisException:  # nothing taken in yet
        return files
    return files.join(known, ["path", "size", "modified_us"], "left_anti")


def load_new_files(spark: SparkSession, folder: str, table: str, catalogue: str, years: Iterable[int] | None = None) -> list[str]:
    """Take the new and changed monthly files of ``folder`` into the raw table; returns the paths loaded.

    Each replaces its own month's partition; no other file is opened and no other
    partition touched. A damaged file leaves its month's earlier rows in place, with
    a warning, and is tried again once it changes. So do files deleted from the
    folder. Files are catalogued after their rows are written, so a stopped load is
    simply started again. File names must be unique within the folder.
    """
    found = {r.path: r for r in new_files(spark, folder, catalogue, years).collect()}  # one row per file
    named = {path: re.search(r"([^/]+)_tripdata_(\d{4})-(\d{2})\.parquet$", path) for path in found}
    found = {path: row for path, row in found.items() if named[path] and named[path][1] in COLOURS}
    if not found:
        return []

    def load(raw: DataFrame, files: Iterable[str]) -> None:
        months = sorted({(f"{m[1]}_taxi", int(m[2]), int(m[3])) for m in map(named.get, files)})
        if months:
            replace_partitions(raw, table, RAW_PARTITIONS, months)

    loaded = _load_undamaged(spark, readable_files(spark, list(found)), load)
    rows = [(*row, loaded[path].json() if path in loaded else None) for path, row in found.items()]
    spark.createDataFrame(rows, CATALOGUE_SCHEMA).coalesce(1).write.mode("append").parquet(catalogue)
    return sorted(loaded)
