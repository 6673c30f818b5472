"""Small hand-built input tables, written as Parquet in the same layout as real inputs."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

YELLOW_SCHEMA = pa.schema(
    [
        ("vendor_id", pa.int32()),
        ("tpep_pickup_datetime", pa.timestamp("us")),
        ("tpep_dropoff_datetime", pa.timestamp("us")),
        ("passenger_count", pa.float64()),
        ("trip_distance", pa.float64()),
        ("ratecode_id", pa.int64()),
        ("store_and_fwd_flag", pa.string()),
        ("pu_location_id", pa.int32()),
        ("do_location_id", pa.int32()),
        ("payment_type", pa.int64()),
        ("fare_amount", pa.float64()),
        ("extra", pa.float64()),
        ("mta_tax", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("improvement_surcharge", pa.float64()),
        ("total_amount", pa.float64()),
        ("congestion_surcharge", pa.float64()),
        ("airport_fee", pa.float64()),
        ("source_file", pa.string()),
    ]
)

GREEN_SCHEMA = pa.schema(
    [
        ("vendor_id", pa.int32()),
        ("lpep_pickup_datetime", pa.timestamp("us")),
        ("lpep_dropoff_datetime", pa.timestamp("us")),
        ("store_and_fwd_flag", pa.string()),
        ("ratecode_id", pa.int64()),
        ("pu_location_id", pa.int32()),
        ("do_location_id", pa.int32()),
        ("passenger_count", pa.int64()),
        ("trip_distance", pa.float64()),
        ("fare_amount", pa.float64()),
        ("extra", pa.float64()),
        ("mta_tax", pa.float64()),
        ("tip_amount", pa.float64()),
        ("tolls_amount", pa.float64()),
        ("ehail_fee", pa.float64()),
        ("improvement_surcharge", pa.float64()),
        ("total_amount", pa.float64()),
        ("payment_type", pa.int64()),
        ("trip_type", pa.int64()),
        ("congestion_surcharge", pa.float64()),
        ("source_file", pa.string()),
    ]
)

LOOKUP_SCHEMA = pa.schema(
    [
        ("vehicle_type", pa.string()),
        ("fuel_type", pa.string()),
        ("mpg_city", pa.int64()),
        ("mpg_highway", pa.int64()),
        ("co2_grams_per_mile", pa.int64()),
        ("vehicle_year_avg", pa.int64()),
    ]
)

FILES_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("file_name", pa.string()),
        ("taxi_color", pa.string()),
        ("file_year", pa.int32()),
        ("file_month", pa.int32()),
        ("published_at", pa.timestamp("us")),
        ("byte_size", pa.int64()),
    ]
)

# Invented factors: yellow 380 g/mile and green 350 g/mile, plus made-up extra rows.
LOOKUP_ROWS = [
    ("yellow_taxi", "gasoline", 30, 35, 380, 2019),
    ("green_taxi", "gasoline", 32, 38, 350, 2018),
    ("rideshare_ev", "electric", None, None, 0, 2022),
    ("shuttle", "diesel", 15, 20, 500, 2016),
]


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def yellow_row(pickup, dropoff, passengers=1.0, miles=10.0, source="yellow_tripdata_2024-01.parquet", fare=10.0, pu=161, do=236):
    """One yellow record; unnamed columns get plausible made-up values."""
    return {
        "vendor_id": 1,
        "tpep_pickup_datetime": ts(pickup),
        "tpep_dropoff_datetime": ts(dropoff),
        "passenger_count": passengers,
        "trip_distance": miles,
        "ratecode_id": 1,
        "store_and_fwd_flag": "N",
        "pu_location_id": pu,
        "do_location_id": do,
        "payment_type": 1,
        "fare_amount": fare,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": fare + 0.8,
        "congestion_surcharge": None,
        "airport_fee": None,
        "source_file": source,
    }


def green_row(pickup, dropoff, passengers=1, miles=10.0, source="green_tripdata_2024-01.parquet", fare=10.0, pu=74, do=75):
    """One green record; unnamed columns get plausible made-up values."""
    return {
        "vendor_id": 2,
        "lpep_pickup_datetime": ts(pickup),
        "lpep_dropoff_datetime": ts(dropoff),
        "store_and_fwd_flag": "N",
        "ratecode_id": 1,
        "pu_location_id": pu,
        "do_location_id": do,
        "passenger_count": passengers,
        "trip_distance": miles,
        "fare_amount": fare,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 0.3,
        "total_amount": fare + 0.8,
        "payment_type": 2,
        "trip_type": 1,
        "congestion_surcharge": None,
        "source_file": source,
    }


def write(folder: str, name: str, rows: list[dict] | list[tuple], schema: pa.Schema) -> str:
    os.makedirs(folder, exist_ok=True)
    if rows and isinstance(rows[0], tuple):
        rows = [dict(zip(schema.names, r)) for r in rows]
    table = pa.Table.from_pylist(rows, schema=schema)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def write_inputs(folder: str, yellow: list[dict], green: list[dict] | None = None, lookup=None, files=None) -> str:
    """Write the four input tables of one case into ``folder``."""
    write(folder, "yellow_trips", yellow, YELLOW_SCHEMA)
    write(folder, "green_trips", green or [], GREEN_SCHEMA)
    write(folder, "vehicle_emissions", lookup if lookup is not None else LOOKUP_ROWS, LOOKUP_SCHEMA)
    write(folder, "trip_files", files or [], FILES_SCHEMA)
    return folder


TABLES = ("yellow_trips", "green_trips", "vehicle_emissions", "trip_files", "file_manifests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    for t in (t for t in TABLES if os.path.exists(f"{folder}/{t}.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
