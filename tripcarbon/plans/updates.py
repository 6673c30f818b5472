"""The monthly production run: new files in, all tables and reports up to date, and what changed.

One folder holds the state between runs: the raw, clean and fact tables, partial
aggregates of the facts, the emissions report, the monthly totals of each
checkpoint, and the checkpoint, the latest publication taken in. Trips are deduplicated within fleet and file
year, so a new file can only change the clean and fact rows of its own file
year. Both tables are partitioned by fleet and file year, and only the years of
new files are rebuilt. So are the partial aggregates, hourly sums and largest
trips of each fleet and file year: a run reads the facts of the new files' years only and merges
the stored aggregates of all others into the report.

The checkpoint is saved last. A run that stopped earlier starts again from the
old one, replaces the same partitions by the same rows, and still finds the
totals from before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcarbon.functions.columns import ntz_literal, source_year_of
from tripcarbon.operators.cleaning import clean, rules_for
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans.reports import largest_trip, report_rows, rollup_and_largest
from tripcarbon.plans.scope import any_year, merged_rollup
from tripcarbon.plans.series import calendar_spine
from tripcarbon.schema import FACT_SCHEMA, FLEETS, RAW_SCHEMA, STANDARD_SCHEMA, ReportWindow, TripSources
from tripcarbon.sources.incremental import last_checkpoint, reload_files, save_checkpoint, write_raw_snapshot
from tripcarbon.sources.lookup import load_emission_lookup
from tripcarbon.sources.tables import materialize, read_table, replace_partitions, write_table
from tripcarbon.sources.trips import absent_columns, fleet_sources, standard_from_raw

PARTITIONS = ("vehicle_type", "source_year")
MONTH = ["vehicle_type", "trip_year", "month_of_year"]
YEARLY_FACTS = T.StructType([*FACT_SCHEMA, T.StructField("source_year", T.IntegerType())])


def _totals_path(out: str, through: datetime) -> str:
    return f"{out}/monthly_totals/{through:%Y%m%dT%H%M%S.%f}"


def _rebuild(spark: SparkSession, sources: TripSources, out: str, years: list[int] | None) -> None:
    """Clean rows, fact rows and partial aggregates of the given file years, or of all, from the stored raw table."""
    keys = [(fleet, year) for fleet in FLEETS for year in years or ()]

    def put(rows: DataFrame, path: str) -> None:
        replace_partitions(rows, path, PARTITIONS, keys) if keys else write_table(rows, path, PARTITIONS)

    def stored(name: str, schema) -> DataFrame:
        table = read_table(spark, f"{out}/{name}", schema)
        return table.where(F.col("source_year").isin(years)) if keys else table

    rules = rules_for(absent_columns(fleet_sources(spark, sources)))
    put(clean(standard_from_raw(stored("raw", RAW_SCHEMA)), rules), f"{out}/clean")
    lookup = load_emission_lookup(spark, sources.lookup)
    put(enrich(stored("clean", STANDARD_SCHEMA), lookup, "source_year"), f"{out}/fact")
    hourly, largest = rollup_and_largest(any_year(stored("fact", YEARLY_FACTS)), "source_year")
    put(hourly, f"{out}/hourly")
    put(largest, f"{out}/largest")


def _report(spark: SparkSession, out: str, through: datetime, window: ReportWindow) -> None:
    """The emissions report and the monthly totals, merged from the stored partial aggregates."""
    day = F.col("trip_date")
    rollup = merged_rollup(spark.read.parquet(f"{out}/hourly").where(F.year(day).between(window.first, window.last)))
    largest = largest_trip(read_table(spark, f"{out}/largest", FACT_SCHEMA).where(F.col("trip_year").between(window.first, window.last)))
    rollup = materialize(rollup)
    write_table(report_rows(spark, rollup, largest, window).coalesce(1), f"{out}/report")
    month = [F.year(day).cast("bigint").alias("trip_year"), F.month(day).cast("bigint").alias("month_of_year")]
    totals = rollup.groupBy("vehicle_type", *month).agg(F.sum("trips").alias("trips"), F.sum("co2_kgs").alias("co2_kgs"))
    write_table(totals.coalesce(1), _totals_path(out, through))


def first_load(
    spark: SparkSession, raw: DataFrame, sources: TripSources, out: str, through: datetime, window: ReportWindow = ReportWindow()
) -> None:
    """Build all tables under ``out`` from ``raw``, the rows of every file published up to ``through``.

    Needed once before the monthly runs, and again when the factor lookup changes.
    """
    write_raw_snapshot(raw, f"{out}/raw")
    _rebuild(spark, sources, out, None)
    _report(spark, out, through, window)
    save_checkpoint(spark, f"{out}/_load_checkpoint", ntz_literal(through))


def monthly_update(spark: SparkSession, sources: TripSources, out: str, window: ReportWindow = ReportWindow()) -> DataFrame:
    """Take in the files published since the last run and return each month's trips and CO2 before and after.

    One row per fleet, report year and month. Without new files nothing is
    rebuilt and both sides are equal.
    """
    checkpoint = f"{out}/_load_checkpoint"
    since = last_checkpoint(spark, checkpoint)
    if since is None:
        raise ValueError(f"{out} holds no tables yet: run first_load")
    files = reload_files(spark, sources, f"{out}/raw", since)
    through = max((f.published_at for f in files), default=since)
    if files:
        names = spark.createDataFrame([(f.file_name,) for f in files], "file_name string")
        years = [r.year for r in names.select(source_year_of("file_name").alias("year")).distinct().collect()]
        _rebuild(spark, sources, out, None if None in years else years)
        _report(spark, out, through, window)
        save_checkpoint(spark, checkpoint, ntz_literal(through))

    months = calendar_spine(spark, FLEETS, window)
    for when, at in (("before", since), ("after", through)):
        columns = F.col("trips").alias(f"trips_{when}"), F.col("co2_kgs").alias(f"co2_kgs_{when}")
        months = months.join(spark.read.parquet(_totals_path(out, at)).select(*MONTH, *columns), MONTH, "left")
    return months.na.fill(0).select(*MONTH, "trips_before", "co2_kgs_before", "trips_after", "co2_kgs_after")
