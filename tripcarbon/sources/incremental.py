"""Incremental loading after a stop, and the refresh of one fact partition.

The raw table is partitioned by fleet, file year and file month, so each
monthly file owns one partition. Reloading a file is then a dynamic
partition overwrite with the file's current rows: its earlier rows are
replaced, never duplicated, and other files are untouched. A file
republished without rows gets its partition rewritten empty.

The load checkpoint is a small Parquet table of loaded publication times.
It is appended only after the data is written, so a run cut off mid-way
reloads the same files next time and ends with the same rows.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.functions.columns import ntz_literal, year_start
from tripcarbon.schema import FACT_SCHEMA, RAW_SCHEMA, TripSources
from tripcarbon.sources.files import files_to_reload
from tripcarbon.sources.tables import overwrite_partitions, read_table, replace_partitions, write_table
from tripcarbon.sources.trips import raw_trips

log = logging.getLogger(__name__)

RAW_PARTITIONS = ("vehicle_type", "source_year", "source_month")
CHECKPOINT_SCHEMA = T.StructType([T.StructField("loaded_through", T.TimestampNTZType())])


def last_checkpoint(spark: SparkSession, checkpoint_table: str) -> datetime | None:
    """Latest recorded load checkpoint, or None before the first load."""
    try:
        row = spark.read.schema(CHECKPOINT_SCHEMA).parquet(checkpoint_table).agg(F.max("loaded_through")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def save_checkpoint(spark: SparkSession, checkpoint_table: str, loaded_through: Column) -> None:
    spark.range(1).select(loaded_through.cast("timestamp_ntz").alias("loaded_through")).coalesce(1).write.mode(
        "append"
    ).parquet(checkpoint_table)


def _partition_path(table: str, fleet: str, year: int, month: int) -> str:
    return f"{table}/vehicle_type={fleet}/source_year={year}/source_month={month}"


def incremental_load(
    spark: SparkSession,
    sources: TripSources,
    raw_table: str,
    checkpoint_table: str,
) -> DataFrame:
    """Load every file published after the last checkpoint into the raw table and return the table.

    Without a checkpoint every published file is loaded.
    """
    reloaded = reload_files(spark, sources, raw_table, last_checkpoint(spark, checkpoint_table))
    if reloaded:
        save_checkpoint(spark, checkpoint_table, ntz_literal(max(r.published_at for r in reloaded)))
    return read_table(spark, raw_table, RAW_SCHEMA)


def reload_files(spark: SparkSession, sources: TripSources, raw_table: str, since: datetime | None) -> list[Row]:
    """Bring the raw table's rows of every file published after ``since`` up to date.

    Returns ``file_name`` and ``published_at`` of those files; doing it again changes nothing.
    """
    trip_files = spark.read.parquet(sources.files)
    start = F.make_timestamp_ntz(F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) if since is None else ntz_literal(since)
    # One row per monthly file to reload: file metadata, bounded by the number of files.
    reload = files_to_reload(trip_files, start).select("file_name", "published_at").collect()
    names = [r.file_name for r in reload]
    filled: set[str] = set()
    if names:
        # The name list becomes a pushed-down IN filter, so only those files' rows are read.
        fresh = raw_trips(spark, sources).filter(F.col("source_file").isin(names))
        filled = {r.source_file for r in fresh.select("source_file").distinct().collect()}
        overwrite_partitions(fresh.select(*RAW_SCHEMA.fieldNames()), raw_table, RAW_PARTITIONS)

    # A reloaded file without any row left keeps no rows from earlier publications.
    data_cols = [f for f in RAW_SCHEMA.fields if f.name not in RAW_PARTITIONS]
    for row in reload:
        if row.file_name in filled:
            continue
        colour = row.file_name.split("_tripdata_")[0]
        try:
            y, m = (int(x) for x in row.file_name.rsplit("_", 1)[1].removesuffix(".parquet").split("-"))
        except ValueError:
            continue
        path = _partition_path(raw_table, f"{colour}_taxi", y, m)
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            continue
        log.info("file %s has no rows now; clearing its rows", row.file_name)
        spark.createDataFrame([], T.StructType(data_cols)).write.mode("overwrite").parquet(path)

    return reload


def refresh_fact_partition(
    spark: SparkSession, fact_table: str, fact_rows: DataFrame, fleet: str, year: int
) -> DataFrame:
    """Replace the (fleet, trip year) partition of the stored fact table and return the table.

    Only that partition is overwritten, from ``fact_rows`` filtered to it; a
    rerun writes the same rows again.
    """
    in_year = (F.col("pickup_ts") >= year_start(year)) & (F.col("pickup_ts") < year_start(year + 1))  # reaches the trip scan
    part = fact_rows.filter((F.col("vehicle_type") == fleet) & (F.col("trip_year") == year) & in_year)
    replace_partitions(part, fact_table, ["vehicle_type", "trip_year"], [(fleet, year)])
    return read_table(spark, fact_table, FACT_SCHEMA)


def write_raw_snapshot(raw: DataFrame, raw_table: str) -> None:
    """Full write of a raw table in the per-file partition layout."""
    write_table(raw.select(*RAW_SCHEMA.fieldNames()), raw_table, RAW_PARTITIONS)
