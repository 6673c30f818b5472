"""The whole run: load, clean, audit, enrich and report, each stage reading the last one's table.

Stages write their tables under one run folder and then append their name to
the run's stage manifest (a small Parquet table). A run started again on the
same folder skips the stages the manifest lists and resumes at the first
unfinished one; stage writes overwrite, so a stage cut off mid-way is simply
redone. Reading each stage back from storage also cuts the lineage: a lost
executor recomputes from the last written table, not from the raw files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.operators.cleaning import clean, rules_for
from tripcarbon.operators.enrichment import enrich
from tripcarbon.operators.quality import lookup_stats, profile_raw_trips
from tripcarbon.plans.jobs import run_audit
from tripcarbon.plans.reports import emissions_report
from tripcarbon.plans.scope import in_scope
from tripcarbon.schema import FACT_SCHEMA, LOOKUP_SCHEMA, RAW_SCHEMA, STANDARD_SCHEMA, ReportWindow, TripSources
from tripcarbon.sources.files import load_file_status
from tripcarbon.sources.lookup import load_emission_lookup
from tripcarbon.sources.monthly import load_monthly_folder
from tripcarbon.sources.tables import (
    completed_stages,
    mark_stage,
    new_run_folder,
    read_table,
    write_table,
)
from tripcarbon.sources.trips import absent_columns, fleet_sources, raw_trips, standard_from_raw

log = logging.getLogger(__name__)

#: Standard columns that a fleet's files lack, recorded beside the raw table.
ABSENT_SCHEMA = "fleet string, columns array<string>"
STAGES = ("load_raw", "load_lookup", "clean", "audit", "enrich", "report")


def run_pipeline(
    spark: SparkSession,
    sources: TripSources,
    out: str,
    window: ReportWindow = ReportWindow(),
    stop_after: str | None = None,
) -> DataFrame:
    """Run every stage not yet done under ``out`` and return the emissions report.

    Stages written from other sources or for other report years are redone,
    with all stages after them. ``stop_after`` ends the run after the named
    stage, as a planned stop.
    """
    manifest, settings = f"{out}/_stages", repr((sources, window))
    done = completed_stages(spark, manifest, settings)
    paths = {name: f"{out}/{name}" for name in ("raw", "lookup", "clean", "audit", "fact", "report", "file_status", "absent_columns", "profile", "lookup_stats")}

    def stage(name: str, work) -> None:
        if name in done:
            log.info("stage %s already complete; skipping", name)
            return
        done.clear()
        mark_stage(spark, manifest, name, settings, done=False)
        work()
        mark_stage(spark, manifest, name, settings, done=True)

    def load_raw() -> None:
        if sources.monthly:
            load_monthly_folder(spark, sources.monthly, paths["raw"])
            absent = {}
        else:
            write_table(raw_trips(spark, sources), paths["raw"], ["vehicle_type", "source_year", "source_month"])
            absent = absent_columns(fleet_sources(spark, sources))
        write_table(spark.createDataFrame(list(absent.items()), ABSENT_SCHEMA).coalesce(1), paths["absent_columns"])
        write_table(profile_raw_trips(spark, read_table(spark, paths["raw"], RAW_SCHEMA), window).coalesce(1), paths["profile"])
        if sources.files:
            status = load_file_status(
                spark, read_table(spark, paths["raw"], RAW_SCHEMA), spark.read.parquet(sources.files), window
            )
            write_table(status.coalesce(1), paths["file_status"])

    def load_lookup() -> None:
        write_table(load_emission_lookup(spark, sources.lookup).coalesce(1), paths["lookup"])
        write_table(lookup_stats(read_table(spark, paths["lookup"], LOOKUP_SCHEMA)).coalesce(1), paths["lookup_stats"])

    def clean_stage() -> None:
        std = standard_from_raw(read_table(spark, paths["raw"], RAW_SCHEMA))
        absent = {r.fleet: r.columns for r in spark.read.schema(ABSENT_SCHEMA).parquet(paths["absent_columns"]).collect()}
        write_table(clean(std, rules_for(absent)), paths["clean"], ["vehicle_type", "source_year"])

    def audit_stage() -> None:
        run_audit(
            spark,
            read_table(spark, paths["clean"], STANDARD_SCHEMA),
            read_table(spark, paths["lookup"], LOOKUP_SCHEMA),
            paths["audit"],
            window,
        )

    def enrich_stage() -> None:
        fact = enrich(read_table(spark, paths["clean"], STANDARD_SCHEMA), read_table(spark, paths["lookup"], LOOKUP_SCHEMA))
        write_table(fact, paths["fact"], ["vehicle_type", "trip_year"])

    def report_stage() -> None:
        scoped = in_scope(read_table(spark, paths["fact"], FACT_SCHEMA), window)
        write_table(emissions_report(spark, scoped, window).coalesce(1), paths["report"])

    for name, work in zip(
        STAGES, (load_raw, load_lookup, clean_stage, audit_stage, enrich_stage, report_stage), strict=True
    ):
        stage(name, work)
        if stop_after == name:
            return spark.createDataFrame([], "vehicle_type string, metric string, bucket string, co2_kgs double")
    return spark.read.parquet(paths["report"]).select("vehicle_type", "metric", "bucket", "co2_kgs")


def end_to_end_run(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024, out: str | None = None) -> DataFrame:
    """Load, clean, audit, enrich and report the inputs in ``data_dir``; a run stopped in ``out`` resumes there."""
    return run_pipeline(spark, TripSources.in_folder(data_dir), out or new_run_folder(spark, "run"), ReportWindow(first, last))
