"""Monthly and yearly CO2 series, their comparisons, trend and forecast.

Every series is a roll-up of the hourly pre-aggregation, so its size is
bounded by fleets x months of the report years, not by the trip volume.
Gap-free series left-join those totals onto a calendar spine generated from
the parameters with ``explode(sequence(...))``; the totals side is hinted
for broadcast because the report scope bounds it to the same fleets x months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcarbon.functions.columns import month_abbrev, period_label, wall_micros, weekday_abbrev
from tripcarbon.schema import FLEETS, ReportWindow
from tripcarbon.sources.tables import materialize

#: Microseconds in an hour.
HOUR = 3_600_000_000


def calendar_spine(
    spark: SparkSession,
    fleets: tuple[str, ...] | None = FLEETS,
    window: ReportWindow | None = None,
    months: bool = True,
) -> DataFrame:
    """Every combination of fleet, report year and month 1-12 requested, as a small DataFrame."""
    df = spark.range(1)
    if fleets:
        df = df.select("*", F.explode(F.array(*[F.lit(f) for f in fleets])).alias("vehicle_type"))
    if window is not None:
        df = df.select(
            "*",
            F.explode(F.sequence(F.lit(window.first).cast("bigint"), F.lit(window.last).cast("bigint"))).alias(
                "trip_year"
            ),
        )
    if months:
        df = df.select(
            "*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(12).cast("bigint"))).alias("month_of_year")
        )
    return df.drop("id")


def _year(c: str = "trip_date") -> Column:
    return F.year(c).cast("bigint")


def _month(c: str = "trip_date") -> Column:
    return F.month(c).cast("bigint")


def monthly_totals(rollup: DataFrame) -> DataFrame:
    """Per fleet, pickup year and month with trips: every sum and count of the roll-up."""
    return rollup.groupBy("vehicle_type", _year().alias("trip_year"), _month().alias("month_of_year")).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("co2_kgs").alias("total_co2_kgs"),
        F.sum("miles").alias("total_miles"),
        F.sum("mph_sum").alias("mph_sum"),
        F.sum("mph_n").alias("mph_n"),
        F.sum("passengers_sum").alias("passengers_sum"),
        F.sum("passengers_n").alias("passengers_n"),
    )


def co2_by_year_month(rollup: DataFrame) -> DataFrame:
    """Trips and total CO2 per fleet, pickup year and month, for months with trips."""
    return monthly_totals(rollup).select("vehicle_type", "trip_year", "month_of_year", "trips", "total_co2_kgs")


def monthly_trip_stats(rollup: DataFrame) -> DataFrame:
    """Monthly dashboard: trips, miles, CO2, mean speed and mean passengers."""
    m = monthly_totals(rollup)
    return m.select(
        "vehicle_type",
        "trip_year",
        "month_of_year",
        "trips",
        "total_miles",
        "total_co2_kgs",
        F.when(F.col("mph_n") > 0, F.col("mph_sum") / F.col("mph_n")).alias("avg_mph"),
        F.when(F.col("passengers_n") > 0, F.col("passengers_sum") / F.col("passengers_n")).alias("avg_passengers"),
    )


def co2_monthly_series(spark: SparkSession, rollup: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """Gap-free monthly CO2 per fleet over every month of the report years; 0.0 where no trips."""
    totals = F.broadcast(co2_by_year_month(rollup).select("vehicle_type", "trip_year", "month_of_year", "total_co2_kgs"))
    spine = calendar_spine(spark, fleets, window)
    return spine.join(totals, ["vehicle_type", "trip_year", "month_of_year"], "left").select(
        "vehicle_type",
        "trip_year",
        "month_of_year",
        period_label("trip_year", "month_of_year").alias("period"),
        F.coalesce("total_co2_kgs", F.lit(0.0)).alias("total_co2_kgs"),
    )


def co2_by_month_of_year(spark: SparkSession, rollup: DataFrame, fleets=FLEETS) -> DataFrame:
    """Trips and CO2 per fleet and calendar month pooled over the years; 24 rows, zero-filled."""
    totals = F.broadcast(
        rollup.groupBy("vehicle_type", _month().alias("month_of_year")).agg(
            F.sum("trips").alias("trips"), F.sum("co2_kgs").alias("total_co2_kgs")
        )
    )
    spine = calendar_spine(spark, fleets, None)
    return spine.join(totals, ["vehicle_type", "month_of_year"], "left").select(
        "vehicle_type",
        "month_of_year",
        month_abbrev("month_of_year").alias("month"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("total_co2_kgs", F.lit(0.0)).alias("total_co2_kgs"),
    )


def co2_by_year(spark: SparkSession, rollup: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """Trips, miles and CO2 per fleet and report year, zero-filled."""
    totals = F.broadcast(
        rollup.groupBy("vehicle_type", _year().alias("trip_year")).agg(
            F.sum("trips").alias("trips"), F.sum("miles").alias("total_miles"), F.sum("co2_kgs").alias("total_co2_kgs")
        )
    )
    spine = calendar_spine(spark, fleets, window, months=False)
    return spine.join(totals, ["vehicle_type", "trip_year"], "left").select(
        "vehicle_type",
        "trip_year",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("total_miles", F.lit(0.0)).alias("total_miles"),
        F.coalesce("total_co2_kgs", F.lit(0.0)).alias("total_co2_kgs"),
    )


def hour_weekday_co2(rollup: DataFrame) -> DataFrame:
    """Mean CO2 per trip by fleet, weekday and hour together (up to 7 x 24 cells)."""
    return (
        rollup.groupBy(
            "vehicle_type",
            F.dayofweek("trip_date").cast("int").alias("day_index"),
            weekday_abbrev(F.col("trip_date")).alias("day"),
            "hour_of_day",
        )
        .agg(F.sum("trips").alias("trips"), F.sum("co2_kgs").alias("co2"))
        .select(
            "vehicle_type",
            "day_index",
            "day",
            "hour_of_day",
            F.col("trips").cast("bigint").alias("trips"),
            (F.col("co2") / F.col("trips")).alias("avg_co2_kgs"),
        )
    )


def fleet_share_by_month(spark: SparkSession, rollup: DataFrame, window: ReportWindow) -> DataFrame:
    """Yellow and green CO2 per month side by side, with green's share of the total."""
    fleet = F.col("vehicle_type")
    totals = F.broadcast(
        rollup.groupBy(_year().alias("trip_year"), _month().alias("month_of_year")).agg(
            F.sum(F.when(fleet == "yellow_taxi", F.col("co2_kgs"))).alias("y"),
            F.sum(F.when(fleet == "green_taxi", F.col("co2_kgs"))).alias("g"),
        )
    )
    spine = calendar_spine(spark, None, window)
    y = F.coalesce("y", F.lit(0.0))
    g = F.coalesce("g", F.lit(0.0))
    return (
        spine.join(totals, ["trip_year", "month_of_year"], "left")
        .select("trip_year", "month_of_year", y.alias("yellow_co2_kgs"), g.alias("green_co2_kgs"))
        .withColumn(
            "green_share",
            F.when(
                (F.col("yellow_co2_kgs") + F.col("green_co2_kgs")) != 0,
                F.col("green_co2_kgs") / (F.col("yellow_co2_kgs") + F.col("green_co2_kgs")),
            ),
        )
    )


def year_over_year(series: DataFrame, window: ReportWindow) -> DataFrame:
    """Each fleet's monthly CO2 against the same month a year earlier (years first+1 to last)."""
    w = Window.partitionBy("vehicle_type", "month_of_year").orderBy("trip_year")
    prev = F.lag("total_co2_kgs").over(w)
    return (
        series.select("vehicle_type", "trip_year", "month_of_year", "total_co2_kgs", prev.alias("prev_year_co2_kgs"))
        .filter(F.col("trip_year") >= window.first + 1)
        .withColumn("change_kgs", F.col("total_co2_kgs") - F.col("prev_year_co2_kgs"))
        .withColumn(
            "change_ratio",
            F.when(F.col("prev_year_co2_kgs") != 0, F.col("change_kgs") / F.col("prev_year_co2_kgs")),
        )
    )


def rolling_12m(series: DataFrame) -> DataFrame:
    """Trailing twelve-month CO2 per fleet and month, with how many months were summed."""
    w = Window.partitionBy("vehicle_type").orderBy("trip_year", "month_of_year").rowsBetween(-11, 0)
    return series.select(
        "vehicle_type",
        "trip_year",
        "month_of_year",
        F.sum("total_co2_kgs").over(w).alias("trailing_12m_co2_kgs"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("months_in_window"),
    )


def _month_index(window: ReportWindow) -> Column:
    return F.lit(12) * (F.col("trip_year") - F.lit(window.first)) + F.col("month_of_year") - F.lit(1)


def linear_trend(series: DataFrame, window: ReportWindow) -> DataFrame:
    """Ordinary least-squares line of monthly CO2 on the month index, per fleet.

    t = 12 x (trip_year - first) + month_of_year - 1. r2 is the share of
    variance explained, NULL when every total is equal.
    """
    t = _month_index(window).cast("double")
    y = F.col("total_co2_kgs")
    stats = series.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.avg(t).alias("mt"),
        F.avg(y).alias("my"),
        F.var_pop(t).alias("vt"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(t, y).alias("cty"),
    )
    slope = F.when(F.col("vt") > 0, F.col("cty") / F.col("vt"))
    return stats.select(
        "vehicle_type",
        "months",
        slope.alias("slope_kgs_per_month"),
        (F.col("my") - slope * F.col("mt")).alias("intercept_kgs"),
        F.when(
            (F.col("vy") > 0) & (F.col("vt") > 0),
            F.lit(1.0) - F.greatest(F.lit(0.0), F.col("vy") - F.col("cty") * F.col("cty") / F.col("vt")) / F.col("vy"),
        ).alias("r2"),
    )


def forecast(series: DataFrame, window: ReportWindow, horizon_months: int = 12) -> DataFrame:
    """Monthly CO2 forecast per fleet for the ``horizon_months`` after the report years.

    Trend plus season: the least-squares line over the whole series, plus the
    mean residual of the same calendar month. Forecasts below zero are
    clipped to 0.0, as emissions cannot be negative.
    """
    series = materialize(series)
    trend = linear_trend(series, window).select("vehicle_type", "slope_kgs_per_month", "intercept_kgs")
    fitted = series.join(F.broadcast(trend), "vehicle_type").withColumn("t", _month_index(window))
    residual = F.col("total_co2_kgs") - (
        F.col("intercept_kgs") + F.coalesce(F.col("slope_kgs_per_month"), F.lit(0.0)) * F.col("t")
    )
    season = F.broadcast(
        fitted.groupBy("vehicle_type", "month_of_year").agg(F.avg(residual).alias("seasonal_kgs"))
    )
    start = 12 * (window.last - window.first + 1)
    future = (
        trend.select(
            "*", F.explode(F.sequence(F.lit(start), F.lit(start + horizon_months - 1))).alias("t")
        )
        .withColumn("trip_year", (F.lit(window.first) + F.floor(F.col("t") / 12)).cast("bigint"))
        .withColumn("month_of_year", (F.pmod(F.col("t"), F.lit(12)) + 1).cast("bigint"))
    )
    trend_value = F.col("intercept_kgs") + F.coalesce(F.col("slope_kgs_per_month"), F.lit(0.0)) * F.col("t")
    return future.join(season, ["vehicle_type", "month_of_year"], "left").select(
        "vehicle_type",
        "trip_year",
        "month_of_year",
        period_label("trip_year", "month_of_year").alias("period"),
        trend_value.alias("trend_kgs"),
        F.coalesce("seasonal_kgs", F.lit(0.0)).alias("seasonal_kgs"),
        F.greatest(F.lit(0.0), trend_value + F.coalesce("seasonal_kgs", F.lit(0.0))).alias("forecast_co2_kgs"),
    )


def co2_by_driven_hour(scoped: DataFrame) -> DataFrame:
    """CO2 per fleet and clock hour, each trip's spread evenly over the time it was driven.

    A trip without a dropoff belongs to its pickup hour. The hours that a trip
    touches are at most 25, as cleaned trips last a day at most; they are
    summed map-side before the shuffle.
    """
    start = wall_micros("pickup_ts")
    end = F.coalesce(wall_micros("dropoff_ts"), start + 1)
    hours = F.sequence(F.expr(f"start div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))
    spread = scoped.withColumns({"start": start, "end": end}).select("*", F.explode(hours).alias("hour"))
    inside = F.least(F.col("end"), (F.col("hour") + 1) * HOUR) - F.greatest(F.col("start"), F.col("hour") * HOUR)
    epoch = F.make_timestamp_ntz(*[F.lit(x) for x in (1970, 1, 1, 0, 0, 0)])
    totals = spread.groupBy("vehicle_type", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_co2_kgs") * inside / (F.col("end") - F.col("start"))).alias("co2_kgs")
    )
    first_instant = epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return totals.select("vehicle_type", first_instant.alias("hour_start"), "trips", "co2_kgs")
