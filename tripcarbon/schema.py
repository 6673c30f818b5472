"""Schemas, source dialects and default thresholds shared by every stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Fleet tags, in report order: the tag is "<colour>_taxi".
FLEETS: tuple[str, ...] = ("yellow_taxi", "green_taxi")
COLOURS: tuple[str, ...] = ("yellow", "green")

# Pickup/dropoff column pairs of the two source dialects, tried in this order.
TIME_COLUMN_PAIRS: tuple[tuple[str, str], ...] = (
    ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
)

# Validity thresholds of the cleaning rules.
MAX_TRIP_MILES = 100.0
MIN_TRIP_SECONDS = 1
MAX_TRIP_SECONDS = 86_400

# Plausible range of a lookup row's average model year, inclusive.
MIN_VEHICLE_YEAR = 1980
MAX_VEHICLE_YEAR = 2035

# Study span used by the loaders, profiles and reports unless told otherwise.
DEFAULT_FIRST_YEAR = 2015
DEFAULT_LAST_YEAR = 2024

TRIP_KEY: tuple[str, ...] = ("pickup_ts", "dropoff_ts", "passenger_count", "trip_distance_mi")
PARTITION_KEY: tuple[str, ...] = ("vehicle_type", "source_year")
DEDUP_KEY: tuple[str, ...] = PARTITION_KEY + TRIP_KEY

STANDARD_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("source_year", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance_mi", T.DoubleType()),
    ]
)
STANDARD_COLUMNS = tuple(f.name for f in STANDARD_SCHEMA.fields)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("source_year", T.IntegerType()),
        T.StructField("source_month", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("trip_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("mpg_city", T.LongType()),
        T.StructField("mpg_highway", T.LongType()),
        T.StructField("co2_grams_per_mile", T.LongType()),
        T.StructField("vehicle_year_avg", T.LongType()),
    ]
)
LOOKUP_COLUMNS = tuple(f.name for f in LOOKUP_SCHEMA.fields)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("trip_distance_mi", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_year", T.LongType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month_of_year", T.LongType()),
        T.StructField("avg_mph", T.DoubleType()),
        T.StructField("trip_co2_kgs", T.DoubleType()),
        T.StructField("vehicle_type", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
CHECK_COLUMNS = tuple(f.name for f in CHECK_SCHEMA.fields)

TRIP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("taxi_color", T.StringType()),
        T.StructField("file_year", T.IntegerType()),
        T.StructField("file_month", T.IntegerType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
    ]
)


@dataclass(frozen=True)
class TripSources:
    """Where the inputs live: one path (file, folder or glob) per source."""

    yellow: str
    green: str
    lookup: str
    files: str | None = None
    manifests: str | None = None
    #: Monthly files as received: a table with the bytes of one file per row.
    received: str | None = None
    #: A folder of monthly files of both fleets whose schemas drift; the staged run loads it instead of the tables.
    monthly: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "TripSources":
        """Sources stored as ``<name>.parquet`` under one folder."""
        base = folder.rstrip("/")
        return cls(
            yellow=f"{base}/yellow_trips.parquet",
            green=f"{base}/green_trips.parquet",
            lookup=f"{base}/vehicle_emissions.parquet",
            files=f"{base}/trip_files.parquet",
            manifests=f"{base}/file_manifests.parquet",
            received=f"{base}/received_files.parquet",
        )

    def trips(self) -> dict[str, str]:
        """Fleet tag to trip path."""
        return {"yellow_taxi": self.yellow, "green_taxi": self.green}


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive range of pickup years that a report covers."""

    first: int = DEFAULT_FIRST_YEAR
    last: int = DEFAULT_LAST_YEAR

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"first year {self.first} is after last year {self.last}")

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)
