"""Structured Streaming versions of the load, clean, enrich and monthly-total jobs.

Trip files are read as file streams, so a new monthly file is picked up by
the next micro-batch. Every query is checkpointed, and its sink is one that a
repeated batch doesn't change: the Parquet file sink with its own log, a small
aggregate rewritten whole, or a table that takes only rows it doesn't hold yet.

Clean and fact rows go the last way. No watermark is set, as a trip is never dropped for
arriving late, so deduplication would have to keep every trip key in state for
ever. Instead the stored table says which trips are known: each batch is
compared with the partitions of its own fleets and file years, and no state is kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.operators.cleaning import apply_rules, rules_for
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans.scope import in_scope
from tripcarbon.schema import (
    FACT_SCHEMA,
    PARTITION_KEY,
    RAW_SCHEMA,
    STANDARD_SCHEMA,
    TRIP_FILES_SCHEMA,
    ReportWindow,
    TripSources,
)
from tripcarbon.sources.files import expected_files, file_status
from tripcarbon.sources.lookup import load_emission_lookup
from tripcarbon.sources.tables import overwrite_partitions, read_table, write_table
from tripcarbon.sources.trips import absent_columns, conform, named_alike, standardize, to_raw, union_all


#: Bytes of a fleet's files that the raw table takes in per micro-batch. Its tasks sort their rows by
#: partition before writing, so this bounds their memory, and what a restart repeats, however large the backlog.
RAW_BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, path: str, batch_bytes: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file in a folder.

    The schema is taken from the files present when the stream is defined.
    With ``batch_bytes``, a micro-batch takes files up to that size, at least one; otherwise all there are.
    """
    table = spark.read.parquet(path)
    return named_alike(_stream_files(spark, path, table.inputFiles(), table.schema, batch_bytes))


def _stream_files(spark: SparkSession, path: str, files: list[str], schema: T.StructType, batch_bytes: int | None = None) -> DataFrame:
    """Stream a table's folder, or its parent folder if the table is a single file, as Spark requires."""
    folder, name = os.path.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if len(files) == 1 and os.path.basename(os.path.dirname(files[0])) != name and os.path.basename(files[0]) == name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _fleet_streams(spark: SparkSession, sources: TripSources, batch_bytes: int | None = None) -> dict[str, DataFrame]:
    return {fleet: read_stream(spark, path, batch_bytes) for fleet, path in sources.trips().items()}


def raw_trip_stream(spark: SparkSession, sources: TripSources, batch_bytes: int | None = None) -> DataFrame:
    """Both fleets' streamed rows in the raw schema."""
    return union_all(to_raw(df, fleet) for fleet, df in _fleet_streams(spark, sources, batch_bytes).items())


def valid_trip_stream(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Streamed trips standardized and kept by the rules, repeats included.

    The rules read only deduplication-key columns, so filtering first gives
    the same rows as a batch clean.
    """
    fleets = _fleet_streams(spark, sources)
    std = union_all(conform(standardize(df, fleet)) for fleet, df in fleets.items())
    return apply_rules(std, rules_for(absent_columns(fleets)))


def new_trips(trips: DataFrame, table: str) -> DataFrame:
    """The distinct trips that ``table`` doesn't hold; NULLs compare equal.

    Only the partitions of the trips' fleets and file years are read; those are few, whatever the volume.
    """
    spark = trips.sparkSession
    try:
        stored = read_table(spark, table, STANDARD_SCHEMA)
    except AnalysisException:
        return trips.distinct()
    touched = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(PARTITION_KEY, key)]) for key in trips.select(*PARTITION_KEY).distinct().collect()]
    return trips.subtract(stored.where(reduce(or_, touched, F.lit(False))))


def _each_batch(df: DataFrame, checkpoint: str, work: Callable[[DataFrame], None]) -> None:
    """Run ``work`` on each micro-batch, which is read from its files once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            work(kept)
        finally:
            kept.unpersist()

    df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _append_to_table(df: DataFrame, table: str, checkpoint: str, partition_by: list[str]) -> None:
    q = (
        df.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _rewrite_each_batch(df: DataFrame, table: str, checkpoint: str) -> None:
    """Complete-mode aggregate rewritten whole per batch: an idempotent sink for small results."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    q = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_raw_trips(
    spark: SparkSession, sources: TripSources, table: str, checkpoint: str, batch_bytes: int = RAW_BATCH_BYTES
) -> DataFrame:
    """Append streamed raw rows to the raw table, partitioned by fleet and file year.

    A backlog is taken in by several micro-batches of at most ``batch_bytes`` of each fleet's files.
    """
    _append_to_table(raw_trip_stream(spark, sources, batch_bytes), table, checkpoint, ["vehicle_type", "source_year"])
    return read_table(spark, table, RAW_SCHEMA)


def stream_clean_trips(spark: SparkSession, sources: TripSources, table: str, checkpoint: str) -> DataFrame:
    """Add streamed clean trips to the clean table; equals a batch clean once all rows arrived."""
    _each_batch(valid_trip_stream(spark, sources), checkpoint, lambda trips: write_table(new_trips(trips, table), table, PARTITION_KEY, "append"))
    return _read_back(spark, table, STANDARD_SCHEMA)


def _read_back(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table, or no rows while it has not been written."""
    try:
        return read_table(spark, table, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _add_facts(spark: SparkSession, sources: TripSources, trips: DataFrame, table: str) -> None:
    """Add the fact rows of trips that the fact table doesn't hold, by fleet, file year and trip year."""
    facts = enrich(new_trips(trips, table), load_emission_lookup(spark, sources.lookup), "source_year")
    write_table(facts, table, [*PARTITION_KEY, "trip_year"], "append")


def stream_enrich_trips(spark: SparkSession, sources: TripSources, table: str, checkpoint: str) -> DataFrame:
    """Add streamed fact rows to the fact table."""
    _each_batch(valid_trip_stream(spark, sources), checkpoint, lambda trips: _add_facts(spark, sources, trips, table))
    return _read_back(spark, table, FACT_SCHEMA)


def stream_monthly_co2(
    spark: SparkSession, sources: TripSources, table: str, checkpoint: str, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Keep monthly CO2 per fleet current as trips stream in; late trips update their month.

    Facts are kept in a table beside ``table``. Each batch adds up the trip
    years it touches anew, so a batch that was cut off and is repeated still ends in the right totals.
    """
    facts, totals = f"{table}-facts", "vehicle_type string, month_of_year bigint, trips bigint, total_co2_kgs double, trip_year bigint"

    def update(trips: DataFrame) -> None:
        _add_facts(spark, sources, trips, facts)
        years = [r.year for r in trips.select(F.year("pickup_ts").alias("year")).distinct().collect() if r.year in window.years]
        scoped = in_scope(_read_back(spark, facts, FACT_SCHEMA), window).where(F.col("trip_year").isin(years))
        sums = F.count(F.lit(1)).alias("trips"), F.sum("trip_co2_kgs").alias("total_co2_kgs")
        overwrite_partitions(scoped.groupBy("vehicle_type", "trip_year", "month_of_year").agg(*sums), table, ["trip_year"])

    _each_batch(valid_trip_stream(spark, sources), checkpoint, update)
    stored = _read_back(spark, table, T.StructType.fromDDL(totals))
    return stored.select("vehicle_type", "trip_year", "month_of_year", "trips", "total_co2_kgs")


def file_counter_stream(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Running raw rows, publications and last publication time per file name."""
    trips = union_all(
        df.select(
            F.col("source_file").alias("file_name"),
            F.lit(1).cast("bigint").alias("rows"),
            F.lit(0).cast("bigint").alias("publications"),
            F.lit(None).cast("timestamp_ntz").alias("published_at"),
        )
        for df in _fleet_streams(spark, sources).values()
    )
    pubs = (
        _stream_files(spark, sources.files, spark.read.parquet(sources.files).inputFiles(), TRIP_FILES_SCHEMA)
        .select(
            "file_name",
            F.lit(0).cast("bigint").alias("rows"),
            F.lit(1).cast("bigint").alias("publications"),
            "published_at",
        )
    )
    return (
        trips.unionByName(pubs)
        .groupBy("file_name")
        .agg(F.sum("rows").alias("rows"), F.sum("publications").alias("publications"), F.max("published_at").alias("last_published_at"))
    )


def stream_file_status(
    spark: SparkSession, sources: TripSources, table: str, checkpoint: str, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Load status of every expected monthly file, kept current as publications and rows stream in."""
    _rewrite_each_batch(file_counter_stream(spark, sources), table, checkpoint)
    counters = spark.read.parquet(table)
    return file_status(
        expected_files(spark, window),
        counters.select("file_name", "rows"),
        counters.select("file_name", "publications", "last_published_at"),
    )

