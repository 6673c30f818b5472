"""Report scope and the shared hourly pre-aggregation that the reports roll up.

A report covers the fact rows of one fleet whose pickup lies in
[first-01-01, (last+1)-01-01) and whose CO2 is known. The range is written
on ``pickup_ts`` so Parquet row groups are skipped by their statistics, and
repeated on ``trip_year`` so a stored fact table partitioned by it prunes
whole directories.

Every calendar report is a roll-up of one aggregation by (fleet, pickup date,
pickup hour). Its size is bounded by the time span, at most
2 x 366 x 24 rows per fleet-year, whatever the trip volume, so the big input
is aggregated once, map-side first, and the reports work on the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.columns import year_start
from tripcarbon.schema import FLEETS, ReportWindow


#: What an hourly roll-up adds up.
ROLLUP_SUMS = ("trips", "co2_kgs", "co2_exact", "miles", "mph_sum", "mph_n", "passengers_sum", "passengers_n")


def in_scope(fact: DataFrame, window: ReportWindow = ReportWindow(), fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Fact rows of the fleets with pickup in the report years and CO2 known."""
    p = F.col("pickup_ts")
    return fact.filter(
        F.col("vehicle_type").isin(*fleets)
        & F.col("trip_year").between(window.first, window.last)
        & (p >= year_start(window.first))
        & (p < year_start(window.last + 1))
        & F.col("trip_co2_kgs").isNotNull()
    )


def any_year(fact: DataFrame, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Fact rows of the fleets with a pickup time and known CO2, in any year."""
    return fact.filter(
        F.col("vehicle_type").isin(*fleets) & F.col("pickup_ts").isNotNull() & F.col("trip_co2_kgs").isNotNull()
    )


def exact_sum(column: str) -> Column:
    """Sum to ten decimals, the same whatever order the rows come in, so that ties are ties."""
    return F.sum(F.col(column).try_cast("decimal(20,10)"))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of an exact sum; equal for equal ratios."""
    return (total.cast("decimal(28,10)") / count.cast("decimal(12,0)")).cast("double")


def hourly_rollup(scoped: DataFrame, *within: str) -> DataFrame:
    """Sums and counts by (vehicle_type, trip_date, hour_of_day) of scoped fact rows, kept apart by the columns ``within``.

    Carries everything the calendar reports need: trips, CO2, miles, the
    non-NULL speeds and passenger counts. Means are taken later as sum over
    count, so every trip weighs the same across years.
    """
    return scoped.groupBy(
        "vehicle_type",
        *within,
        F.to_date("pickup_ts").alias("trip_date"),
        F.col("hour_of_day").cast("bigint").alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_co2_kgs").alias("co2_kgs"),
        exact_sum("trip_co2_kgs").alias("co2_exact"),
        F.sum("trip_distance_mi").alias("miles"),
        F.sum("avg_mph").alias("mph_sum"),
        F.count("avg_mph").alias("mph_n"),
        F.sum("passenger_count").cast("double").alias("passengers_sum"),
        F.count("passenger_count").alias("passengers_n"),
    )


def merged_rollup(parts: DataFrame) -> DataFrame:
    """One hourly roll-up from those of several parts of the facts: sums and counts add up."""
    keys = ["vehicle_type", "trip_date", "hour_of_day"]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ROLLUP_SUMS])
