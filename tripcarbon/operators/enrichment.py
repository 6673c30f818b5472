"""Factor join and derived columns: the trip fact table.

The trips are joined to the lookup on ``vehicle_type``, a key with only two
values on the trip side. A shuffle join on it would send each fleet to a
single task, so the lookup is narrowed to the fleet keys first: Spark
broadcasts it while it is small, and adaptive execution splits the skewed fleet
partitions of a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.columns import (
    duration_seconds,
    iso_week,
    speed_mph,
    weekday_name,
)
from tripcarbon.schema import FACT_SCHEMA, FLEETS


def co2_factors(lookup: DataFrame, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Lookup rows of the fleets only, as (vehicle_type, co2_kg_per_mile)."""
    return lookup.filter(F.col("vehicle_type").isin(*fleets)).select(
        "vehicle_type",
        (F.col("co2_grams_per_mile") / F.lit(1000.0)).alias("co2_kg_per_mile"),
    )


def join_emission_factors(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of trips to their CO2 factor, adding ``co2_kg_per_mile`` and ``trip_co2_kgs``.

    Keys compare exactly. A key held by two lookup rows doubles the trip; a
    trip without a key keeps one row with both new columns NULL.
    """
    factors = co2_factors(lookup)
    joined = trips.join(factors, on="vehicle_type", how="left")
    cols = [*trips.columns, "co2_kg_per_mile"]
    return joined.select(*cols, (F.col("trip_distance_mi") * F.col("co2_kg_per_mile")).alias("trip_co2_kgs"))


def add_features(df: DataFrame) -> DataFrame:
    """Calendar features of the pickup and average speed, wall-clock and zone-free."""
    secs = duration_seconds()
    p = F.col("pickup_ts")
    return df.withColumns(
        {
            "trip_year": F.year(p).cast("bigint"),
            "hour_of_day": F.hour(p).cast("bigint"),
            "day_of_week": weekday_name(p),
            "week_of_year": iso_week(p).cast("int"),
            "month_of_year": F.month(p).cast("bigint"),
            "avg_mph": speed_mph("trip_distance_mi", secs),
        }
    )


def enrich(clean_trips: DataFrame, lookup: DataFrame, *extra: str) -> DataFrame:
    """The trip fact table: one row per clean trip and matching factor row, followed by ``extra`` columns of the trips.

    Unless it is among them, ``source_year`` is dropped, so a trip kept in two file years gives two equal
    rows. No shuffle: projections and a broadcast hash join.
    """
    joined = join_emission_factors(clean_trips, lookup)
    return add_features(joined).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields], *extra)

