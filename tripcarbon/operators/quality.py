"""Data-quality checks and profiles.

A check result is a row (scope, check, severity, violations, passed); trip
checks are scoped to one fleet and file year, written '<vehicle_type>/<year>'.

Row checks count rows failing a condition in one aggregation by fleet and
file year. Duplicate checks need the rows grouped by every standard column
first; that aggregation combines map-side, so heavily repeated rows shrink
before the shuffle, and the row checks are then summed from its counts in
the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcarbon.functions.columns import duration_seconds, source_year_of, year_start
from tripcarbon.operators.cleaning import DISTANCE_MAX, DISTANCE_MIN, DURATION, PASSENGERS, Rule, rejection_reason
from tripcarbon.schema import (
    CHECK_COLUMNS,
    FLEETS,
    LOOKUP_COLUMNS,
    MAX_VEHICLE_YEAR,
    MIN_VEHICLE_YEAR,
    STANDARD_COLUMNS,
    ReportWindow,
)
from tripcarbon.sources.tables import materialize
from tripcarbon.sources.trips import standard_from_raw


@dataclass(frozen=True)
class RowCheck:
    """A per-row trip check: name, severity and the condition that makes a row a violation."""

    name: str
    severity: str
    violates: Callable[[], Column]


def _distance_bad() -> Column:
    return DISTANCE_MIN.fails() | DISTANCE_MAX.fails()


def _null_times() -> Column:
    return F.col("pickup_ts").isNull() | F.col("dropoff_ts").isNull()


def _duration_bad() -> Column:
    return duration_seconds().isNotNull() & DURATION.fails()


PASSENGER_CHECK = RowCheck("passengers", "error", PASSENGERS.fails)
DISTANCE_CHECK = RowCheck("distance", "error", _distance_bad)
NULL_TIMESTAMP_CHECK = RowCheck("null_timestamps", "warn", _null_times)
DURATION_CHECK = RowCheck("duration", "error", _duration_bad)
ROW_CHECKS: tuple[RowCheck, ...] = (PASSENGER_CHECK, DISTANCE_CHECK, NULL_TIMESTAMP_CHECK, DURATION_CHECK)

DUPLICATE_ROWS = "duplicate_rows"
DUPLICATE_KEYS = "duplicate_keys"
KEY_CHECKS: tuple[str, ...] = (DUPLICATE_ROWS, DUPLICATE_KEYS)
SEVERITY = {DUPLICATE_ROWS: "error", DUPLICATE_KEYS: "error", **{c.name: c.severity for c in ROW_CHECKS}}


def _scope(fleet: Column, year: Column) -> Column:
    return F.concat(fleet, F.lit("/"), F.coalesce(year.cast("string"), F.lit("unknown")))


def _long(wide: DataFrame, checks: Sequence[str], scope: Column) -> DataFrame:
    """Wide per-scope counts into one check row per scope and check."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("check"),
                    F.lit(SEVERITY.get(name, "error")).alias("severity"),
                    F.col(name).cast("bigint").alias("violations"),
                )
                for name in checks
            ]
        )
    )
    return (
        wide.select(scope.alias("scope"), rows.alias("c"))
        .select("scope", "c.check", "c.severity", "c.violations")
        .withColumn("passed", F.col("violations") == 0)
    )


def trip_check_counts(std: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Violation counts per fleet and file year, one column per check named in ``checks``."""
    row_checks = [c for c in ROW_CHECKS if c.name in checks]
    if not any(n in KEY_CHECKS for n in checks):
        return std.groupBy("vehicle_type", "source_year").agg(
            *[F.count_if(F.coalesce(c.violates(), F.lit(False))).alias(c.name) for c in row_checks]
        )
    groups = std.groupBy(*STANDARD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("vehicle_type", "source_year").agg(
        (F.sum("n") - F.count(F.lit(1))).alias(DUPLICATE_ROWS),
        F.count_if(F.col("n") > 1).alias(DUPLICATE_KEYS),
        *[F.sum(F.when(F.coalesce(c.violates(), F.lit(False)), F.col("n")).otherwise(0)).alias(c.name) for c in row_checks],
    )


ALL_TRIP_CHECKS: tuple[str, ...] = (*KEY_CHECKS, *[c.name for c in ROW_CHECKS])


def trip_checks(std: DataFrame, checks: Sequence[str] | None = None) -> DataFrame:
    """Trip checks per fleet and file year of standardized rows, one row per scope and check.

    ``checks`` picks from duplicate_rows, duplicate_keys, passengers,
    distance, null_timestamps and duration; all by default.
    """
    names = list(checks or ALL_TRIP_CHECKS)
    scope = _scope(F.col("vehicle_type"), F.col("source_year"))
    return _long(trip_check_counts(std, names), names, scope)


def _expected_years(spark: SparkSession, window: ReportWindow, fleets) -> DataFrame:
    return (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(f) for f in fleets])).alias("vehicle_type"))
        .select("*", F.explode(F.sequence(F.lit(window.first), F.lit(window.last))).alias("source_year"))
    )


def present_from(spark: SparkSession, keys: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """The presence check from the distinct (vehicle_type, source_year) pairs that have rows."""
    present = keys.select("vehicle_type", "source_year").distinct().withColumn("_here", F.lit(True))
    # The distinct (fleet, year) pairs are bounded by fleets x years present, a handful of rows.
    joined = _expected_years(spark, window, fleets).join(F.broadcast(present), ["vehicle_type", "source_year"], "left")
    violations = F.when(F.col("_here").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        _scope(F.col("vehicle_type"), F.col("source_year")).alias("scope"),
        F.lit("present").alias("check"),
        F.lit("error").alias("severity"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )


def check_present(spark: SparkSession, trips: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """One row per expected fleet and file year: violation 1 when it has no rows."""
    return present_from(spark, trips.select("vehicle_type", "source_year"), window, fleets)


def _lookup_row(check: str, violations: Column) -> list[Column]:
    v = violations.cast("bigint")
    return [
        F.lit("vehicle_emissions").alias("scope"),
        F.lit(check).alias("check"),
        F.lit("error").alias("severity"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    ]


def lookup_duplicate_rows(lookup: DataFrame) -> DataFrame:
    """Rows of the lookup minus its distinct rows (NULLs equal)."""
    counts = lookup.groupBy(*LOOKUP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(*_lookup_row(DUPLICATE_ROWS, F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0))))


def check_lookup_ranges(lookup: DataFrame) -> DataFrame:
    """Negative factors (NULL passes) and vehicle years NULL or outside 1980-2035."""
    year = F.col("vehicle_year_avg")
    wide = lookup.agg(
        F.count_if(F.col("co2_grams_per_mile") < 0).alias("negative_factor"),
        F.count_if(year.isNull() | (year < MIN_VEHICLE_YEAR) | (year > MAX_VEHICLE_YEAR)).alias("vehicle_year"),
    )
    return wide.select(*_lookup_row("negative_factor", F.col("negative_factor"))).unionByName(
        wide.select(*_lookup_row("vehicle_year", F.col("vehicle_year")))
    )


def check_lookup_keys(lookup: DataFrame) -> DataFrame:
    """Number of vehicle_type values (exact text; NULL is one value) held by more than one row."""
    per_key = lookup.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(*_lookup_row("lookup_keys", F.count_if(F.col("n") > 1)))


def overall(checks: DataFrame) -> DataFrame:
    """One verdict row: failed error-severity checks; warnings never fail it."""
    failed = F.count_if((F.col("severity") == "error") & ~F.col("passed"))
    return checks.agg(
        F.lit("all").alias("scope"),
        F.lit("overall").alias("check"),
        F.lit("error").alias("severity"),
        failed.cast("bigint").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def quality_report(
    spark: SparkSession, clean: DataFrame, lookup: DataFrame, window: ReportWindow, fleets=FLEETS
) -> DataFrame:
    """Every trip and lookup check on cleaned data, plus the overall verdict row.

    One aggregation over the trips yields every trip check and, from its
    keys, the presence check; it is checkpointed, so the trips are read once.
    """
    wide = materialize(trip_check_counts(clean, ALL_TRIP_CHECKS))
    checks = materialize(
        present_from(spark, wide, window, fleets)
        .unionByName(_long(wide, ALL_TRIP_CHECKS, _scope(F.col("vehicle_type"), F.col("source_year"))))
        .unionByName(lookup_duplicate_rows(lookup))
        .unionByName(check_lookup_ranges(lookup))
        .unionByName(check_lookup_keys(lookup))
    )
    return checks.unionByName(overall(checks)).select(*CHECK_COLUMNS)


def profile_raw_trips(spark: SparkSession, raw: DataFrame, window: ReportWindow, fleets=FLEETS) -> DataFrame:
    """Raw trips and pooled mean distance per fleet and file year in range, plus a total per fleet.

    Years without rows give 0 trips and 0.0; the fleet total (source_year
    NULL) pools sums and counts over its years rather than averaging means.
    """
    in_range = raw.filter(F.col("source_year").between(window.first, window.last))
    per_year = in_range.groupBy("vehicle_type", "source_year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("dist_sum"),
        F.count("trip_distance").alias("dist_n"),
    )
    per_year = materialize(per_year)
    grid = _expected_years(spark, window, fleets)
    # per_year holds at most fleets x years rows, bounded by the parameters.
    years = grid.join(F.broadcast(per_year), ["vehicle_type", "source_year"], "left").select(
        "vehicle_type",
        F.col("source_year").cast("int").alias("source_year"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("dist_sum", F.lit(0.0)).alias("dist_sum"),
        F.coalesce("dist_n", F.lit(0)).cast("bigint").alias("dist_n"),
    )
    totals = years.groupBy("vehicle_type").agg(
        F.lit(None).cast("int").alias("source_year"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("dist_sum").alias("dist_sum"),
        F.sum("dist_n").cast("bigint").alias("dist_n"),
    )
    both = years.unionByName(totals)
    return both.select(
        "vehicle_type",
        "source_year",
        "trips",
        F.when(F.col("dist_n") > 0, F.col("dist_sum") / F.col("dist_n")).otherwise(F.lit(0.0)).alias("mean_distance_mi"),
    )


def profile_received(spark: SparkSession, raw: DataFrame, status: DataFrame, window: ReportWindow) -> DataFrame:
    """``profile_raw_trips`` with the files loaded and left out; ``status`` has each file's name and its damage, if any."""
    by = [F.concat(F.substring_index("file_name", "_", 1), F.lit("_taxi")).alias("fleet"), source_year_of("file_name").alias("year")]
    counts = F.count_if(F.col("cause").isNull()).alias("files"), F.count_if(F.col("cause").isNotNull()).alias("damaged_files")
    files = status.select(*by, "cause").rollup("fleet", "year").agg(*counts).where("fleet is not null")
    profile = profile_raw_trips(spark, raw, window)
    joined = profile.join(files, (F.col("vehicle_type") == F.col("fleet")) & F.col("source_year").eqNullSafe(F.col("year")), "left")
    return joined.na.fill(0, ["files", "damaged_files"]).select(
        "vehicle_type", "source_year", "files", "damaged_files", "trips", "mean_distance_mi"
    )


def lookup_stats(lookup: DataFrame) -> DataFrame:
    """Row count; mean, min, max and exact median factor; mean vehicle year."""
    g = F.col("co2_grams_per_mile")
    return lookup.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(g).alias("avg_co2_g_per_mile"),
        F.min(g).alias("min_co2_g_per_mile"),
        F.max(g).alias("max_co2_g_per_mile"),
        F.median(g).cast("double").alias("median_co2_g_per_mile"),
        F.avg("vehicle_year_avg").alias("avg_vehicle_year"),
    )


def trip_row_balance(raw: DataFrame, rules: Sequence[Rule], window: ReportWindow) -> DataFrame:
    """Every raw row per fleet and file year, by what became of it.

    Rows are repeated, merged with a trip that differs only in columns that
    cleaning drops, rejected, outside the report years, or reported. Equal rows
    combine map-side first, then equal trips.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    trips = standard_from_raw(rows, "copies").groupBy(*STANDARD_COLUMNS).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    p, kept = F.col("pickup_ts"), F.col("reason").isNull()
    reported = F.coalesce((p >= year_start(window.first)) & (p < year_start(window.last + 1)), F.lit(False))
    return trips.withColumn("reason", rejection_reason(trips, rules)).groupBy("vehicle_type", "source_year").agg(
        F.sum("copies").alias("raw_rows"),
        (F.sum("copies") - F.sum("rows")).alias("repeated_rows"),
        (F.sum("rows") - F.count(F.lit(1))).alias("merged_rows"),
        F.count_if(~kept).alias("rejected_rows"),
        F.count_if(kept & ~reported).alias("outside_rows"),
        F.count_if(kept & reported).alias("report_rows"),
    )
