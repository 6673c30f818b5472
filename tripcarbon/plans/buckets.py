"""Mean CO2 per trip by calendar bucket, and each fleet's lightest and heaviest bucket.

A grain names a bucket of the hourly roll-up (hour, weekday, ISO week or
month), the integer that orders buckets in calendar order, and the label
reported. Lightest and heaviest are picked per fleet by one aggregation:
the minimum of (mean, ordinal) and of (-mean, ordinal), so on equal means the
earliest bucket in calendar order wins for both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcarbon.functions.columns import month_abbrev, weekday_abbrev
from tripcarbon.plans.scope import exact_mean


@dataclass(frozen=True)
class Grain:
    """A calendar bucket of the hourly roll-up."""

    name: str
    ordinal: Callable[[], Column]
    label: Callable[[], Column]
    keep: Callable[[], Column] | None = None


def hour_grain() -> Grain:
    return Grain("hour", lambda: F.col("hour_of_day").cast("bigint"), lambda: F.col("hour_of_day").cast("bigint"))


def weekday_grain() -> Grain:
    return Grain(
        "weekday",
        lambda: F.dayofweek("trip_date").cast("int"),
        lambda: weekday_abbrev(F.col("trip_date")),
    )


def week_grain(max_week: int = 52) -> Grain:
    """ISO weeks 1 to ``max_week``; 52 leaves week 53 out, 53 keeps it."""
    return Grain(
        "week",
        lambda: F.weekofyear("trip_date").cast("int"),
        lambda: F.weekofyear("trip_date").cast("int"),
        lambda: F.weekofyear("trip_date").between(1, max_week),
    )


def month_grain() -> Grain:
    return Grain("month", lambda: F.month("trip_date").cast("bigint"), lambda: month_abbrev(F.month("trip_date")))


def bucket_means(rollup: DataFrame, grain: Grain) -> DataFrame:
    """(vehicle_type, ordinal, label, trips, avg_co2_kgs) per fleet and bucket with trips."""
    df = rollup if grain.keep is None else rollup.filter(grain.keep())
    return (
        df.groupBy("vehicle_type", grain.ordinal().alias("ordinal"), grain.label().alias("label"))
        .agg(F.sum("trips").alias("trips"), F.sum("co2_exact").alias("co2_exact"))
        .select(
            "vehicle_type",
            "ordinal",
            "label",
            F.col("trips").cast("bigint").alias("trips"),
            exact_mean(F.col("co2_exact"), F.col("trips")).alias("avg_co2_kgs"),
        )
    )


def all_grain_means(rollup: DataFrame, grains: dict[str, Grain]) -> DataFrame:
    """Bucket means of several grains in one aggregation.

    Each roll-up row is exploded into one row per grain it counts for (a week
    grain's ``keep`` may leave it out), so every grain shares one shuffle:
    (vehicle_type, grain, ordinal, label, trips, avg_co2_kgs).
    """
    entries = []
    for name, g in grains.items():
        keep = g.keep() if g.keep is not None else F.lit(True)
        entries.append(
            F.when(
                keep,
                F.struct(
                    F.lit(name).alias("grain"),
                    g.ordinal().cast("bigint").alias("ordinal"),
                    g.label().cast("string").alias("label"),
                ),
            )
        )
    exploded = rollup.select("vehicle_type", "trips", "co2_exact", F.explode(F.array(*entries)).alias("g")).filter(
        F.col("g").isNotNull()
    )
    return (
        exploded.groupBy("vehicle_type", "g.grain", "g.ordinal", "g.label")
        .agg(F.sum("trips").alias("trips"), F.sum("co2_exact").alias("co2_exact"))
        .select(
            "vehicle_type",
            "grain",
            "ordinal",
            "label",
            F.col("trips").cast("bigint").alias("trips"),
            exact_mean(F.col("co2_exact"), F.col("trips")).alias("avg_co2_kgs"),
        )
    )


def heavy_light(means: DataFrame, by: tuple[str, ...] = ("vehicle_type",)) -> DataFrame:
    """(vehicle_type, light, light_avg, heavy, heavy_avg) per fleet with at least one bucket."""
    light = F.min(F.struct(F.col("avg_co2_kgs").alias("v"), F.col("ordinal").alias("o"), F.col("label").alias("b")))
    heavy = F.min(
        F.struct(
            (-F.col("avg_co2_kgs")).alias("v"),
            F.col("ordinal").alias("o"),
            F.col("label").alias("b"),
            F.col("avg_co2_kgs").alias("m"),
        )
    )
    return (
        means.groupBy(*by)
        .agg(light.alias("l"), heavy.alias("h"))
        .select(
            *by,
            F.col("l.b").alias("light"),
            F.col("l.v").alias("light_avg_co2_kgs"),
            F.col("h.b").alias("heavy"),
            F.col("h.m").alias("heavy_avg_co2_kgs"),
        )
    )


def heavy_light_named(means: DataFrame, what: str) -> DataFrame:
    """``heavy_light`` with columns named light_<what> and heavy_<what>."""
    hl = heavy_light(means)
    return hl.select(
        "vehicle_type",
        F.col("light").alias(f"light_{what}"),
        "light_avg_co2_kgs",
        F.col("heavy").alias(f"heavy_{what}"),
        "heavy_avg_co2_kgs",
    )
