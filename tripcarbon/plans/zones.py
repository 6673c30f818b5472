"""CO2 by pickup zone and by pickup-dropoff zone pair.

Zone trips are deduplicated on the standard columns plus both zones, cleaned
by the same rules, given CO2 from the lookup and kept in the report scope.
Pickup zones are heavily skewed (one zone starts about a tenth of yellow
trips); the zone aggregations combine map-side, so a hot zone sends one
partial sum per task instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcarbon.functions.columns import year_start
from tripcarbon.operators.cleaning import DISTANCE_MAX, DISTANCE_MIN, apply_rules, clean, dedup, source_rules
from tripcarbon.operators.enrichment import join_emission_factors
from tripcarbon.plans.scope import exact_sum
from tripcarbon.schema import FLEETS, MAX_TRIP_MILES, ReportWindow, TripSources
from tripcarbon.sources.tables import materialize
from tripcarbon.sources.trips import standardized_trips

ZONE_COLUMNS = {"pu_location_id": "int", "do_location_id": "int"}


def zone_trips(spark: SparkSession, sources: TripSources, lookup: DataFrame, window: ReportWindow) -> DataFrame:
    """Clean, scoped trips with their zones and CO2."""
    std = standardized_trips(spark, sources, ZONE_COLUMNS)
    with_co2 = join_emission_factors(clean(std, source_rules(spark, sources)), lookup)
    p = F.col("pickup_ts")
    return with_co2.filter(
        F.col("vehicle_type").isin(*FLEETS)
        & (p >= year_start(window.first))
        & (p < year_start(window.last + 1))
        & F.col("trip_co2_kgs").isNotNull()
    )


def zone_totals(zones: DataFrame) -> DataFrame:
    """Trips, total and mean CO2 per fleet and pickup zone."""
    return zones.groupBy("vehicle_type", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("trip_co2_kgs").cast("double").alias("total_co2_kgs"),
        F.avg("trip_co2_kgs").alias("avg_co2_kgs"),
    )


def top_zones(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most CO2 per fleet; ties go to the smaller zone id.

    Ranks the per-zone totals, which hold one row per fleet and zone.
    """
    w = Window.partitionBy("vehicle_type").orderBy(F.col("total_co2_kgs").desc(), F.col("pu_location_id").asc_nulls_last())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("vehicle_type", "rank", "pu_location_id", "trips", "total_co2_kgs")
    )


def zone_pair_co2(zones: DataFrame) -> DataFrame:
    """Trips, total CO2 and mean distance per fleet, pickup zone and dropoff zone."""
    return zones.groupBy("vehicle_type", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_co2_kgs").alias("total_co2_kgs"),
        F.avg("trip_distance_mi").alias("avg_distance_mi"),
    )


def zone_hour_co2(zones: DataFrame) -> DataFrame:
    """Trips and mean CO2 per fleet, pickup zone and hour of day."""
    hour = F.hour("pickup_ts").cast("bigint").alias("hour_of_day")
    return zones.groupBy("vehicle_type", "pu_location_id", hour).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_co2_kgs").alias("avg_co2_kgs")
    )


__all__ = ["top_zones", "zone_hour_co2", "zone_pair_co2", "zone_totals", "zone_trips"]


def unmeasured_trip_co2(spark: SparkSession, sources: TripSources, lookup: DataFrame, window: ReportWindow) -> DataFrame:
    """CO2 of trips that cleaning drops for their distance alone, estimated per fleet and year.

    Such a trip is taken to be as long as the median clean trip of its fleet
    between the same zones or, without any, of its fleet. Both kinds of trips
    are counted by zone pair first, so only counts meet in the join.
    """
    trips = dedup(standardized_trips(spark, sources, ZONE_COLUMNS))
    rules = source_rules(spark, sources)
    pair, miles, p = ["vehicle_type", *ZONE_COLUMNS], F.col("trip_distance_mi"), F.col("pickup_ts")
    measured = apply_rules(trips, rules).groupBy(*pair, "trip_distance_mi").agg(F.count("*").alias("n"))
    measured = materialize(measured)
    median = F.percentile("trip_distance_mi", 0.5, F.col("n"))

    unusable = miles.isNull() | F.isnan(miles) | (miles <= 0) | (miles > MAX_TRIP_MILES)
    others = [r for r in rules if r not in (DISTANCE_MIN, DISTANCE_MAX)]
    dropped = apply_rules(trips.where(unusable), others).where((p >= year_start(window.first)) & (p < year_start(window.last + 1)))
    dropped = dropped.groupBy(*pair, F.year(p).cast("bigint").alias("trip_year")).agg(F.count("*").alias("trips"))
    known = dropped.join(measured.groupBy(*pair).agg(median.alias("pair_miles")), pair, "left")
    known = known.join(measured.groupBy("vehicle_type").agg(median.alias("fleet_miles")), "vehicle_type", "left")
    estimate = F.sum(F.col("trips") * F.coalesce("pair_miles", "fleet_miles")).alias("estimated_miles")
    yearly = known.groupBy("vehicle_type", "trip_year").agg(F.sum("trips").alias("trips"), estimate)
    grams = lookup.groupBy("vehicle_type").agg(F.sum("co2_grams_per_mile").alias("grams"))
    co2 = (F.col("estimated_miles") * F.col("grams") / 1000.0).alias("estimated_co2_kgs")
    return yearly.join(grams, "vehicle_type", "left").select("vehicle_type", "trip_year", "trips", "estimated_miles", co2)
