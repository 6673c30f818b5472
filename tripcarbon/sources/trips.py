"""Trip readers: source dialects aligned by name into the raw and standard schemas.

Yellow files name their times ``tpep_*``, green files ``lpep_*``; the green
files also order columns differently and store ``passenger_count`` as bigint.
Both dialects are aligned by column name, never by position. The fleet comes
from which source a row was read from; the file year and month come from the
``source_file`` column, or from the scanned file's own name when that column
is absent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.functions.columns import (
    round_half_even_int,
    source_month_of,
    source_year_of,
)
from tripcarbon.schema import (
    RAW_SCHEMA,
    STANDARD_SCHEMA,
    TIME_COLUMN_PAIRS,
    TripSources,
)

log = logging.getLogger(__name__)


def read_trip_source(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan one fleet's trip files and make sure a ``source_file`` column exists.

    When the files carry no ``source_file`` column, the name of the file each
    row was read from (Spark's ``_metadata.file_name``) is used instead.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return named_alike(spark.read.parquet(*paths))


def named_alike(df: DataFrame) -> DataFrame:
    """Scanned trip rows with lower-case column names and a ``source_file``; months spell names differently."""
    names = [c.lower() for c in df.columns]
    if "source_file" not in names:
        df, names = df.withColumn("source_file", F.col("_metadata.file_name")), [*names, "source_file"]
    return df.toDF(*names)


def time_columns(columns: Iterable[str]) -> tuple[str, str] | None:
    """The (pickup, dropoff) column pair of a dialect; both columns must exist."""
    present = set(columns)
    for pickup, dropoff in TIME_COLUMN_PAIRS:
        if pickup in present and dropoff in present:
            return pickup, dropoff
    return None


def _typed(df: DataFrame, name: str, dtype) -> Column:
    if name in df.columns:
        return F.col(name).try_cast(dtype)
    return F.lit(None).cast(dtype)


def _times(df: DataFrame) -> tuple[Column, Column]:
    pair = time_columns(df.columns)
    if pair is None:
        log.warning("no pickup/dropoff column pair found; times are NULL")
        none = F.lit(None).cast("timestamp_ntz")
        return none, none
    return F.col(pair[0]).try_cast("timestamp_ntz"), F.col(pair[1]).try_cast("timestamp_ntz")


def to_raw(df: DataFrame, fleet: str) -> DataFrame:
    """All source columns aligned by name into the raw schema, tagged with fleet, year and month.

    Nothing is filtered or changed: times are renamed, ``passenger_count``
    becomes double, and a column the dialect lacks is NULL.
    """
    pickup, dropoff = _times(df)
    derived = {
        "vehicle_type": F.lit(fleet),
        "source_year": source_year_of("source_file"),
        "source_month": source_month_of("source_file"),
        "pickup_ts": pickup,
        "dropoff_ts": dropoff,
    }
    cols = [
        derived[f.name].alias(f.name) if f.name in derived else _typed(df, f.name, f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ]
    return df.select(*cols)


def standardize(df: DataFrame, fleet: str, extra: Iterable[str] = (), keep_missing: bool = True) -> DataFrame:
    """Project one fleet's source rows to the standard trip schema.

    passenger_count is rounded half to even and cast to int; trip_distance
    becomes ``trip_distance_mi``. Only the columns needed are read, so the
    Parquet scan is pruned to them. With ``keep_missing=False`` a standard
    column whose source column is absent is left out, so that a cleaning rule
    on it can be skipped.
    """
    pickup, dropoff = _times(df)
    cols: list[Column] = [
        F.lit(fleet).alias("vehicle_type"),
        source_year_of("source_file").alias("source_year"),
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
    ]
    if "passenger_count" in df.columns:
        cols.append(round_half_even_int(F.col("passenger_count").try_cast("double")).alias("passenger_count"))
    elif keep_missing:
        cols.append(F.lit(None).cast("int").alias("passenger_count"))
    if "trip_distance" in df.columns:
        cols.append(F.col("trip_distance").try_cast("double").alias("trip_distance_mi"))
    elif keep_missing:
        cols.append(F.lit(None).cast("double").alias("trip_distance_mi"))
    for name in extra:
        cols.append(F.col(name) if name in df.columns else F.lit(None).alias(name))
    return df.select(*cols)


def standard_from_raw(raw: DataFrame, *extra: str) -> DataFrame:
    """Rows of the raw schema in the standard schema, followed by ``extra`` columns."""
    return raw.select(
        "vehicle_type",
        "source_year",
        "pickup_ts",
        "dropoff_ts",
        round_half_even_int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").alias("trip_distance_mi"),
        *extra,
    )


def conform(df: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Standard columns in standard order and types; absent ones become NULL."""
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in STANDARD_SCHEMA.fields
    ]
    for name, dtype in (extra or {}).items():
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def fleet_sources(spark: SparkSession, sources: TripSources) -> dict[str, DataFrame]:
    """Fleet tag to that fleet's scanned source rows."""
    return {fleet: read_trip_source(spark, path) for fleet, path in sources.trips().items()}


def absent_columns(fleets: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The standard columns that each fleet's files lack altogether."""
    found = {fleet: standardize(df, fleet, keep_missing=False).columns for fleet, df in fleets.items()}
    return {fleet: [c for c in STANDARD_SCHEMA.fieldNames() if c not in columns] for fleet, columns in found.items()}


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_trips(spark: SparkSession, sources: TripSources) -> DataFrame:
    """Both fleets in the raw schema: one row per source row, nothing changed."""
    return union_all(to_raw(df, fleet) for fleet, df in fleet_sources(spark, sources).items())


def standardized_trips(spark: SparkSession, sources: TripSources, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Both fleets in the standard schema, one row per source row, repeats kept."""
    extra = dict(extra or {})
    return union_all(
        conform(standardize(df, fleet, extra=extra.keys()), extra)
        for fleet, df in fleet_sources(spark, sources).items()
    )
