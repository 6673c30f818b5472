"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds ``yellow_trips``, ``green_trips``, ``vehicle_emissions`` and
``trip_files`` as Parquet. Each job returns a DataFrame; jobs that persist a
table write it under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``), or under ``out`` where given, and return the rows
read back from it. A rerun with the same ``out`` replaces the tables there.

Report jobs take the report years as ``first`` and ``last`` (2015-2024 by
default).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.operators import cleaning, quality
from tripcarbon.operators.enrichment import enrich, join_emission_factors as join_factors
from tripcarbon.plans import buckets, reports, series
from tripcarbon.plans.scope import any_year, hourly_rollup, in_scope
from tripcarbon.plans.zones import zone_hour_co2 as zone_hours
from tripcarbon.plans.zones import zone_pair_co2 as zone_pairs
from tripcarbon.plans.peaks import peak_trips
from tripcarbon.plans.zones import zone_totals, top_zones, zone_trips
from tripcarbon.plans.zones import unmeasured_trip_co2 as unmeasured_trips
from tripcarbon.schema import (
    CHECK_SCHEMA,
    FACT_SCHEMA,
    LOOKUP_SCHEMA,
    RAW_SCHEMA,
    STANDARD_SCHEMA,
    ReportWindow,
    TripSources,
)
from tripcarbon.sources import files as file_reports
from tripcarbon.sources import lookup as lookups
from tripcarbon.sources import monthly, received
from tripcarbon.sources.export import export_csv
from tripcarbon.sources.tables import new_run_folder, read_table, write_table
from tripcarbon.sources.trips import raw_trips, standardized_trips

log = logging.getLogger(__name__)


def _src(data_dir: str) -> TripSources:
    return TripSources.in_folder(data_dir)


def _window(first: int, last: int) -> ReportWindow:
    return ReportWindow(first, last)


def _lookup(spark: SparkSession, src: TripSources) -> DataFrame:
    return lookups.load_emission_lookup(spark, src.lookup)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact rows computed from the inputs (not persisted)."""
    src = _src(data_dir)
    return enrich(cleaning.clean_trips(spark, src), _lookup(spark, src))


def _scoped(spark: SparkSession, data_dir: str, first: int, last: int) -> DataFrame:
    return in_scope(fact_rows(spark, data_dir), _window(first, last))


def _rollup(spark: SparkSession, data_dir: str, first: int, last: int) -> DataFrame:
    return hourly_rollup(_scoped(spark, data_dir, first, last))


# Standardize, deduplicate and clean


def standardize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets in one schema: fleet tag, file year, times, passengers, distance."""
    return standardized_trips(spark, _src(data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trips without repeats within fleet and file year."""
    return cleaning.deduplicated_trips(spark, _src(data_dir))


def _one_rule(spark: SparkSession, data_dir: str, rule: cleaning.Rule) -> DataFrame:
    return cleaning.apply_rules(standardized_trips(spark, _src(data_dir)), [rule])


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trips with a positive passenger count."""
    return _one_rule(spark, data_dir, cleaning.PASSENGERS)


def filter_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trips with a positive distance."""
    return _one_rule(spark, data_dir, cleaning.DISTANCE_MIN)


def filter_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trips of at most 100 miles; unknown distances stay."""
    return _one_rule(spark, data_dir, cleaning.DISTANCE_MAX)


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trips lasting 1 s to one day; unknown durations stay."""
    return _one_rule(spark, data_dir, cleaning.DURATION)


def run_clean(spark: SparkSession, src: TripSources, out: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Write the clean table partitioned by fleet and file year, audit it, and return it.

    Raw inputs are only read. The audit (quality_report) is written beside the
    clean table; a failed audit is logged and does not stop the job.
    """
    write_table(cleaning.clean_trips(spark, src), f"{out}/clean", ["vehicle_type", "source_year"])
    clean = read_table(spark, f"{out}/clean", STANDARD_SCHEMA)
    run_audit(spark, clean, _lookup(spark, src), f"{out}/audit", _window(first, last))
    return clean


def run_audit(spark: SparkSession, clean: DataFrame, lookup: DataFrame, out: str, window: ReportWindow) -> DataFrame:
    """Write the post-clean audit and return it; the verdict is logged, never raised."""
    write_table(quality.quality_report(spark, clean, lookup, window).coalesce(1), out)
    audit = read_table(spark, out, CHECK_SCHEMA)
    verdict = audit.filter(F.col("check") == "overall").select("passed", "violations").first()
    if verdict is not None and not verdict.passed:
        log.warning("quality audit failed: %d error-level checks did not pass", verdict.violations)
    return audit


def clean_trips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned trips of both fleets, written partitioned and audited."""
    return run_clean(spark, _src(data_dir), out or new_run_folder(spark, "clean"))


def rejected_trips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trips that cleaning removes, each with its first failed rule, written beside the clean table of ``out``."""
    out = out or new_run_folder(spark, "clean")
    write_table(cleaning.rejected_trips(spark, _src(data_dir)), f"{out}/rejected", ["vehicle_type", "source_year"])
    schema = T.StructType([*STANDARD_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return read_table(spark, f"{out}/rejected", schema)


def rejected_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trips counted per fleet, file year and first failed rule."""
    return cleaning.rejected_by_reason(cleaning.rejected_trips(spark, _src(data_dir)))


def cross_year_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips kept once per file year because they arrived in files of several years."""
    return cleaning.cross_year_copies(cleaning.clean_trips(spark, _src(data_dir)))


# Lookup


def dedup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor lookup without exactly repeated rows."""
    return lookups.dedup_lookup(lookups.read_lookup(spark, _src(data_dir).lookup))


def load_emission_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, deduplicated lookup table and return it; its row count is logged."""
    out = new_run_folder(spark, "lookup")
    write_table(_lookup(spark, _src(data_dir)).coalesce(1), out)
    table = read_table(spark, out, LOOKUP_SCHEMA)
    log.info("emission lookup loaded: %d rows", table.count())
    return table


def lookup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and factor statistics of the deduplicated lookup."""
    return quality.lookup_stats(_lookup(spark, _src(data_dir)))


# Fact table


def join_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with their CO2 factor and CO2 in kilograms."""
    src = _src(data_dir)
    return join_factors(cleaning.clean_trips(spark, src), _lookup(spark, src))


def write_fact(spark: SparkSession, src: TripSources, path: str) -> DataFrame:
    """Full refresh of the fact table at ``path``, partitioned by fleet and trip year."""
    write_table(enrich(cleaning.clean_trips(spark, src), _lookup(spark, src)), path, ["vehicle_type", "trip_year"])
    return read_table(spark, path, FACT_SCHEMA)


def enrich_trips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and write the trip fact table."""
    return write_fact(spark, _src(data_dir), out or new_run_folder(spark, "fact"))


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact rows as CSV with a header and return the file read back."""
    return export_csv(spark, fact_rows(spark, data_dir), new_run_folder(spark, "fact-csv"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and those with unknown speed or CO2."""
    return reports.null_profile(fact_rows(spark, data_dir))


def filter_report_scope(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Fact rows that the yearly reports use."""
    return _scoped(spark, data_dir, first, last)


# Reports


def largest_trip(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Each fleet's trip with the most CO2 in the report years."""
    return reports.largest_trip(_scoped(spark, data_dir, first, last))


def avg_co2_by_hour(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.avg_co2_by_hour(_rollup(spark, data_dir, first, last))


def avg_co2_by_weekday(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.avg_co2_by_weekday(_rollup(spark, data_dir, first, last))


def avg_co2_by_week(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.avg_co2_by_week(_rollup(spark, data_dir, first, last), 52)


def avg_co2_by_month(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.avg_co2_by_month(_rollup(spark, data_dir, first, last))


def _heavy_light(spark, data_dir, grain: buckets.Grain, what: str, first: int, last: int) -> DataFrame:
    return buckets.heavy_light_named(buckets.bucket_means(_rollup(spark, data_dir, first, last), grain), what)


def heavy_light_hour(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Lightest and heaviest pickup hour by mean CO2 per trip, per fleet."""
    return _heavy_light(spark, data_dir, buckets.hour_grain(), "hour", first, last)


def heavy_light_weekday(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Lightest and heaviest pickup weekday by mean CO2 per trip, per fleet."""
    return _heavy_light(spark, data_dir, buckets.weekday_grain(), "weekday", first, last)


def heavy_light_week(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Lightest and heaviest ISO week 1-52 by mean CO2 per trip, per fleet."""
    return _heavy_light(spark, data_dir, buckets.week_grain(52), "week", first, last)


def heavy_light_week_iso(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Lightest and heaviest ISO week 1-53 by mean CO2 per trip, per fleet."""
    return _heavy_light(spark, data_dir, buckets.week_grain(53), "week", first, last)


def heavy_light_month(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Lightest and heaviest pickup month by mean CO2 per trip, per fleet."""
    return _heavy_light(spark, data_dir, buckets.month_grain(), "month", first, last)


def heavy_light_weekday_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lightest and heaviest pickup weekday over every year, per fleet."""
    rollup = hourly_rollup(any_year(fact_rows(spark, data_dir)))
    return buckets.heavy_light_named(buckets.bucket_means(rollup, buckets.weekday_grain()), "weekday")


def co2_by_year_month(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.co2_by_year_month(_rollup(spark, data_dir, first, last))


def co2_by_month_of_year(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.co2_by_month_of_year(spark, _rollup(spark, data_dir, first, last))


def co2_monthly_series(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.co2_monthly_series(spark, _rollup(spark, data_dir, first, last), _window(first, last))


def co2_by_year(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.co2_by_year(spark, _rollup(spark, data_dir, first, last), _window(first, last))


def monthly_trip_stats(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.monthly_trip_stats(_rollup(spark, data_dir, first, last))


def hour_weekday_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.hour_weekday_co2(_rollup(spark, data_dir, first, last))


def fleet_share_by_month(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.fleet_share_by_month(spark, _rollup(spark, data_dir, first, last), _window(first, last))


def year_over_year_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.year_over_year(co2_monthly_series(spark, data_dir, first, last), _window(first, last))


def rolling_12m_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.rolling_12m(co2_monthly_series(spark, data_dir, first, last))


def monthly_co2_trend(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.linear_trend(co2_monthly_series(spark, data_dir, first, last), _window(first, last))


def forecast_monthly_co2(
    spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024, horizon_months: int = 12
) -> DataFrame:
    return series.forecast(co2_monthly_series(spark, data_dir, first, last), _window(first, last), horizon_months)


def check_bucket_coverage(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.check_bucket_coverage(spark, _rollup(spark, data_dir, first, last))


def speed_histogram(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.speed_histogram(_scoped(spark, data_dir, first, last))


def distance_histogram(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.distance_histogram(_scoped(spark, data_dir, first, last))


def approx_distance_quantiles(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.approx_distance_quantiles(_scoped(spark, data_dir, first, last))


def approx_co2_median_by_hour(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return reports.approx_co2_median_by_hour(_scoped(spark, data_dir, first, last))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct trips per fleet and file year, without a deduplication."""
    std = standardized_trips(spark, _src(data_dir))
    return std.groupBy("vehicle_type", "source_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("pickup_ts", "dropoff_ts", "passenger_count", "trip_distance_mi"), 0.01).alias(
            "distinct_trips"
        ),
    )


def emissions_report(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """The long-form yearly emissions report, written as a table."""
    out = new_run_folder(spark, "report")
    report = reports.emissions_report(spark, _scoped(spark, data_dir, first, last), _window(first, last))
    write_table(report.coalesce(1), out)
    return spark.read.parquet(out).select("vehicle_type", "metric", "bucket", "co2_kgs")


def co2_by_driven_hour(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return series.co2_by_driven_hour(_scoped(spark, data_dir, first, last))


def fleet_swap_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    src = _src(data_dir)
    return reports.fleet_swap_co2(cleaning.clean_trips(spark, src), _lookup(spark, src), _window(first, last))


# Zones


def _zones(spark: SparkSession, data_dir: str, first: int, last: int) -> DataFrame:
    src = _src(data_dir)
    return zone_trips(spark, src, _lookup(spark, src), _window(first, last))


def co2_by_pickup_zone(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return zone_totals(_zones(spark, data_dir, first, last))


def top_pickup_zones(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return top_zones(zone_totals(_zones(spark, data_dir, first, last)), 10)


def zone_pair_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return zone_pairs(_zones(spark, data_dir, first, last))


def zone_hour_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return zone_hours(_zones(spark, data_dir, first, last))


# Quality


def _std(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_trips(spark, _src(data_dir))


def check_present(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return quality.check_present(spark, _std(spark, data_dir), _window(first, last))


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(data_dir)
    stored = lookups.read_lookup(spark, src.lookup)
    return quality.trip_checks(_std(spark, data_dir), [quality.DUPLICATE_ROWS]).unionByName(
        quality.lookup_duplicate_rows(stored)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_checks(_std(spark, data_dir), [quality.DUPLICATE_KEYS])


def check_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_checks(_std(spark, data_dir), ["passengers"])


def check_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_checks(_std(spark, data_dir), ["distance"])


def check_null_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_checks(_std(spark, data_dir), ["null_timestamps"])


def check_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_checks(_std(spark, data_dir), ["duration"])


def check_lookup_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_lookup_ranges(_lookup(spark, _src(data_dir)))


def check_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_lookup_keys(_lookup(spark, _src(data_dir)))


def quality_report(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Post-clean audit of the cleaned trips and the lookup, written as a table, with a verdict row."""
    src = _src(data_dir)
    out = new_run_folder(spark, "audit")
    return run_audit(spark, cleaning.clean_trips(spark, src), _lookup(spark, src), out, _window(first, last))


def profile_raw_trips(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return quality.profile_raw_trips(spark, raw_trips(spark, _src(data_dir)), _window(first, last))


def trip_row_balance(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    src = _src(data_dir)
    return quality.trip_row_balance(raw_trips(spark, src), cleaning.source_rules(spark, src), _window(first, last))


# Loading and files


def write_raw(spark: SparkSession, src: TripSources, path: str) -> DataFrame:
    """Full refresh of the raw table: one folder per fleet, file year and file month."""
    write_table(raw_trips(spark, src), path, ["vehicle_type", "source_year", "source_month"])
    return read_table(spark, path, RAW_SCHEMA)


def load_raw_trips(
    spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024, out: str | None = None
) -> DataFrame:
    """Load both fleets' monthly files into the raw table and record each expected file's status."""
    src = _src(data_dir)
    out = out or new_run_folder(spark, "raw")
    raw = write_raw(spark, src, f"{out}/raw")
    status = file_reports.load_file_status(spark, raw, _trip_files(spark, src), _window(first, last))
    write_table(status.coalesce(1), f"{out}/file_status")
    return raw


def _trip_files(spark: SparkSession, src: TripSources) -> DataFrame:
    return spark.read.parquet(src.files)


def load_file_status(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    src = _src(data_dir)
    return file_reports.load_file_status(spark, raw_trips(spark, src), _trip_files(spark, src), _window(first, last))


# Default checkpoint time for file reloads: the start of 2024.
DEFAULT_RELOAD_CHECKPOINT = (2024, 1, 1)


def files_to_reload(spark: SparkSession, data_dir: str, checkpoint: tuple[int, int, int] = DEFAULT_RELOAD_CHECKPOINT) -> DataFrame:
    """Monthly files whose latest publication came after the checkpoint time."""
    y, m, d = checkpoint
    ts = F.make_timestamp_ntz(F.lit(y), F.lit(m), F.lit(d), F.lit(0), F.lit(0), F.lit(0))
    return file_reports.files_to_reload(_trip_files(spark, _src(data_dir)), ts)


def late_rows_by_file(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    return file_reports.late_rows_by_file(raw_trips(spark, _src(data_dir)), first, last)


def reconcile_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(data_dir)
    return file_reports.reconcile_file_rows(raw_trips(spark, src), _trip_files(spark, src), spark.read.parquet(src.manifests))


def load_monthly_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a folder of drifting monthly files into the raw table, leaving out damaged files."""
    return monthly.load_monthly_folder(spark, folder, f"{out or new_run_folder(spark, 'raw')}/raw")


def load_monthly_folder_status(spark: SparkSession, folder: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Whether each expected monthly file of a folder can be loaded, and its rows."""
    return monthly.read_monthly_folder(spark, folder, _window(first, last))[1]


def _received(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_src(data_dir).received)


def load_received_files(
    spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024, out: str | None = None
) -> DataFrame:
    """Load the chosen years' received files into the raw table, and profile each fleet and file year."""
    out, window = out or new_run_folder(spark, "received"), _window(first, last)
    raw, status = received.load_received(spark, _received(spark, data_dir), f"{out}/raw", f"{out}/file_status", window)
    return quality.profile_received(spark, raw, status, window)


def status_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received file that can't be read in full, and what is damaged."""
    return received.damaged_files(_received(spark, data_dir))


def unfit_values_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received files with passenger counts or distances that a lenient load turns into NULL."""
    return received.unfit_values(_received(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once per fleet and day; a trip that came in files of two years counts once."""
    src = _src(data_dir)
    trips = standardized_trips(spark, src).drop("source_year")
    return peak_trips(cleaning.clean(trips, cleaning.source_rules(spark, src)))


def unmeasured_trip_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Estimated CO2 that the yearly reports miss because trips have no usable distance."""
    src = _src(data_dir)
    return unmeasured_trips(spark, src, _lookup(spark, src), _window(first, last))
