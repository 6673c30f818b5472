"""Emission reports over the trip fact table.

The calendar reports all roll up one hourly pre-aggregation of the scoped
fact rows. Reports that read it from several branches (the long-form
emissions report, bucket coverage) compute it once and checkpoint it, so the
fact rows are scanned and shuffled once however many metrics follow. The
largest trip is a top-1 per fleet: ``row_number`` filtered to 1 becomes a
per-partition group limit before the shuffle, so each task sends at most
one row per fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcarbon.functions.columns import ntz_text, year_start
from tripcarbon.plans.buckets import (
    all_grain_means,
    bucket_means,
    heavy_light,
    hour_grain,
    month_grain,
    week_grain,
    weekday_grain,
)
from tripcarbon.plans.scope import hourly_rollup
from tripcarbon.plans.series import calendar_spine, co2_monthly_series
from tripcarbon.schema import FACT_COLUMNS, FLEETS, ReportWindow
from tripcarbon.sources.tables import materialize


def largest_trip(scoped: DataFrame, *within: str) -> DataFrame:
    """Each fleet's scoped fact row with the most CO2, one for each value of the columns ``within``.

    Ties: larger distance, then earlier dropoff (NULL last), then earlier
    pickup, then fewer passengers.
    """
    w = Window.partitionBy("vehicle_type", *within).orderBy(
        F.col("trip_co2_kgs").desc(),
        F.col("trip_distance_mi").desc(),
        F.col("dropoff_ts").asc_nulls_last(),
        F.col("pickup_ts").asc_nulls_last(),
        F.col("passenger_count").asc_nulls_last(),
    )
    return scoped.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*dict.fromkeys((*FACT_COLUMNS, *within)))


def rollup_and_largest(scoped: DataFrame, *within: str) -> tuple[DataFrame, DataFrame]:
    """The hourly roll-up and each fleet's largest trip, computed in one job and checkpointed.

    With ``within``, both are kept apart by these columns, and largest trips by
    their year too, so that parts can be stored and merged for any report years.

    Both come from the same scoped rows; putting them in one plan lets Spark
    scan and deduplicate the trips once for both. The result is small: the
    roll-up rows plus one row per fleet.
    """
    roll = hourly_rollup(scoped, *within)
    top = largest_trip(scoped, *within, "trip_year") if within else largest_trip(scoped)
    both = roll.select(F.struct(*roll.columns).alias("r"), F.lit(None).cast(top.schema).alias("t")).unionByName(
        top.select(F.lit(None).cast(roll.schema).alias("r"), F.struct(*top.columns).alias("t"))
    )
    both = materialize(both)
    return both.filter(F.col("r").isNotNull()).select("r.*"), both.filter(F.col("t").isNotNull()).select("t.*")


def avg_co2_by_hour(rollup: DataFrame) -> DataFrame:
    m = bucket_means(rollup, hour_grain())
    return m.select("vehicle_type", F.col("label").alias("hour_of_day"), "trips", "avg_co2_kgs")


def avg_co2_by_weekday(rollup: DataFrame) -> DataFrame:
    m = bucket_means(rollup, weekday_grain())
    return m.select("vehicle_type", F.col("label").alias("day"), F.col("ordinal").alias("day_index"), "trips", "avg_co2_kgs")


def avg_co2_by_week(rollup: DataFrame, max_week: int = 52) -> DataFrame:
    m = bucket_means(rollup, week_grain(max_week))
    return m.select("vehicle_type", F.col("label").alias("week_of_year"), "trips", "avg_co2_kgs")


def avg_co2_by_month(rollup: DataFrame) -> DataFrame:
    m = bucket_means(rollup, month_grain())
    return m.select(
        "vehicle_type", F.col("ordinal").alias("month_of_year"), F.col("label").alias("month"), "trips", "avg_co2_kgs"
    )


def emissions_report(spark: SparkSession, scoped: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """Long-form yearly report: (vehicle_type, metric, bucket, co2_kgs).

    Metrics: largest_trip (bucket is its pickup time), light_/heavy_ hour,
    weekday, week (1-52) and month (bucket is the hour or week number or the
    'Sun'/'Jan' label, co2 the bucket mean) and monthly_total (bucket is the
    'YYYY-Mon' period). A fleet without scoped rows has only monthly totals.
    """
    return report_rows(spark, *rollup_and_largest(scoped), window, fleets)


def report_rows(spark: SparkSession, rollup: DataFrame, largest: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """``emissions_report`` from its hourly roll-up and each fleet's largest trip."""
    parts = [
        largest.select(
            "vehicle_type",
            F.lit("largest_trip").alias("metric"),
            ntz_text("pickup_ts").alias("bucket"),
            F.col("trip_co2_kgs").alias("co2_kgs"),
        )
    ]
    grains = {"hour": hour_grain(), "weekday": weekday_grain(), "week": week_grain(52), "month": month_grain()}
    hl = heavy_light(all_grain_means(rollup, grains), by=("vehicle_type", "grain"))
    for side in ("light", "heavy"):
        parts.append(
            hl.select(
                "vehicle_type",
                F.concat(F.lit(f"{side}_"), F.col("grain")).alias("metric"),
                F.col(side).alias("bucket"),
                F.col(f"{side}_avg_co2_kgs").alias("co2_kgs"),
            )
        )
    parts.append(
        co2_monthly_series(spark, rollup, window, fleets).select(
            "vehicle_type",
            F.lit("monthly_total").alias("metric"),
            F.col("period").alias("bucket"),
            F.col("total_co2_kgs").alias("co2_kgs"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_bucket_coverage(spark: SparkSession, rollup: DataFrame, fleets=FLEETS) -> DataFrame:
    """Per fleet and grain: distinct buckets present against those expected (24, 7, 52, 12)."""
    grains = [
        ("hour", hour_grain(), 24),
        ("weekday", weekday_grain(), 7),
        ("week", week_grain(52), 52),
        ("month", month_grain(), 12),
    ]
    means = all_grain_means(rollup, {name: grain for name, grain, _ in grains})
    present = means.groupBy("vehicle_type", "grain").agg(F.count("ordinal").alias("buckets"))
    expected = calendar_spine(spark, fleets, None, months=False).select(
        "vehicle_type",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("grain"), F.lit(e).cast("bigint").alias("expected")) for n, _, e in grains])
        ).alias("g"),
    ).select("vehicle_type", "g.grain", "g.expected")
    return (
        expected.join(F.broadcast(present), ["vehicle_type", "grain"], "left")
        .select(
            "vehicle_type",
            "grain",
            F.coalesce("buckets", F.lit(0)).cast("bigint").alias("buckets"),
            "expected",
        )
        .withColumn("passed", F.col("buckets") == F.col("expected"))
    )


def speed_histogram(scoped: DataFrame, bin_mph: int = 5) -> DataFrame:
    """Trips and mean CO2 per fleet and speed bin of ``bin_mph``; unknown speeds left out."""
    return (
        scoped.filter(F.col("avg_mph").isNotNull())
        .groupBy("vehicle_type", (F.lit(bin_mph) * F.floor(F.col("avg_mph") / bin_mph)).cast("bigint").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_co2_kgs").alias("avg_co2_kgs"))
    )


def distance_histogram(scoped: DataFrame) -> DataFrame:
    """Trips and total CO2 per fleet and one-mile distance bin."""
    return scoped.groupBy("vehicle_type", F.floor("trip_distance_mi").cast("bigint").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_co2_kgs").alias("total_co2_kgs")
    )


def null_profile(fact: DataFrame) -> DataFrame:
    """Fact rows, and those with unknown speed or unknown CO2."""
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("avg_mph").isNull()).alias("null_avg_mph"),
        F.count_if(F.col("trip_co2_kgs").isNull()).alias("null_trip_co2_kgs"),
    )


def approx_distance_quantiles(scoped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of distance per fleet (rank error 1/accuracy)."""
    q = F.percentile_approx("trip_distance_mi", [0.5, 0.9, 0.99], accuracy)
    return scoped.groupBy("vehicle_type").agg(q.alias("q")).select(
        "vehicle_type", F.col("q")[0].alias("p50_mi"), F.col("q")[1].alias("p90_mi"), F.col("q")[2].alias("p99_mi")
    )


def approx_co2_median_by_hour(scoped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median CO2 per fleet and pickup hour."""
    return scoped.groupBy("vehicle_type", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_co2_kgs", 0.5, accuracy).alias("median_co2_kgs"),
    )


def fleet_swap_co2(clean: DataFrame, lookup: DataFrame, window: ReportWindow) -> DataFrame:
    """What each fleet's trips would have emitted with every vehicle type of the lookup.

    The trips shrink to one row per fleet before they meet the lookup.
    """
    p = F.col("pickup_ts")
    driven = clean.filter((p >= year_start(window.first)) & (p < year_start(window.last + 1)))
    totals = driven.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance_mi").alias("total_miles"))
    swaps = lookup.select(
        F.explode(F.array(*[F.lit(f) for f in FLEETS])).alias("fleet"),
        F.col("vehicle_type").alias("swap_vehicle_type"),
        "fuel_type",
        "co2_grams_per_mile",
    )
    return swaps.join(totals, F.col("fleet") == F.col("vehicle_type")).select(
        "vehicle_type", "swap_vehicle_type", "fuel_type", "co2_grams_per_mile", "trips", "total_miles",
        (F.col("total_miles") * F.col("co2_grams_per_mile") / 1000).alias("total_co2_kgs"),
    )
