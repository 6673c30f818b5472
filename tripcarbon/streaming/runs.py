"""The streaming jobs run to completion over the inputs in one folder.

Each run streams every available input file once (``availableNow``) into a
fresh table and checkpoint under the cluster's shared folder and returns the
table as it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.schema import ReportWindow, TripSources
from tripcarbon.sources.tables import new_run_folder
from tripcarbon.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_folder(spark, name)
    return f"{base}/table", f"{base}/_checkpoint"


def stream_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fleets' trip files into the raw table."""
    table, ck = _folders(spark, "stream-raw")
    return jobs.stream_raw_trips(spark, TripSources.in_folder(data_dir), table, ck)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fleets' trip files into the clean table."""
    table, ck = _folders(spark, "stream-clean")
    return jobs.stream_clean_trips(spark, TripSources.in_folder(data_dir), table, ck)


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fleets' trip files into the fact table."""
    table, ck = _folders(spark, "stream-fact")
    return jobs.stream_enrich_trips(spark, TripSources.in_folder(data_dir), table, ck)


def stream_monthly_co2(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Stream trips into monthly CO2 totals per fleet."""
    table, ck = _folders(spark, "stream-monthly")
    return jobs.stream_monthly_co2(spark, TripSources.in_folder(data_dir), table, ck, ReportWindow(first, last))


def stream_file_status(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2024) -> DataFrame:
    """Stream publications and trip rows into the load status of every expected file."""
    table, ck = _folders(spark, "stream-files")
    return jobs.stream_file_status(spark, TripSources.in_folder(data_dir), table, ck, ReportWindow(first, last))
