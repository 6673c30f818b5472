"""Written tables: streaming restarts, incremental loads, partition refresh, CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tables import FILES_SCHEMA, GREEN_SCHEMA, YELLOW_SCHEMA, green_row, ts, write, write_inputs, yellow_row
from tripcarbon.compare import diff_rows
from tripcarbon.operators.cleaning import clean_trips
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans import jobs
from tripcarbon.schema import TripSources
from tripcarbon.sources.incremental import incremental_load, refresh_fact_partition, save_checkpoint, write_raw_snapshot
from tripcarbon.sources.lookup import load_emission_lookup
from tripcarbon.sources.trips import raw_trips
from tripcarbon.streaming import jobs as streams


def rows(df):
    return [tuple(r) for r in df.collect()]


def _month(colour: str, month: int, n: int, repeat: int = 0):
    maker = yellow_row if colour == "yellow" else green_row
    out = []
    for i in range(n):
        p = f"2024-{month:02d}-{1 + i % 27:02d} {i % 24:02d}:05:00"
        d = f"2024-{month:02d}-{1 + i % 27:02d} {i % 24:02d}:35:00"
        out.append(maker(p, d, miles=1.0 + i, source=f"{colour}_tripdata_2024-{month:02d}.parquet"))
    return out + out[:repeat]


def _stream_sources(folder: str) -> TripSources:
    return TripSources(
        yellow=f"{folder}/yellow", green=f"{folder}/green", lookup=f"{folder}/vehicle_emissions.parquet",
        files=f"{folder}/trip_files.parquet",
    )


def test_stream_clean_restart_matches_batch(spark, scratch_dir):
    write_inputs(scratch_dir, [])
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-01", _month("yellow", 1, 20, repeat=3), YELLOW_SCHEMA)
    write(f"{scratch_dir}/green", "green_tripdata_2024-01", _month("green", 1, 8, repeat=2), GREEN_SCHEMA)
    src = _stream_sources(scratch_dir)
    table, ck = f"{scratch_dir}/out/clean", f"{scratch_dir}/out/_ck"
    first = streams.stream_clean_trips(spark, src, table, ck).count()
    assert first == 28
    # A new month arrives, with a late repeat of January rows: restart from the checkpoint.
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-02", _month("yellow", 2, 10) + _month("yellow", 1, 20)[:4], YELLOW_SCHEMA)
    after = streams.stream_clean_trips(spark, src, table, ck)
    again = streams.stream_clean_trips(spark, src, table, ck)
    batch = clean_trips(spark, src)
    assert not diff_rows(rows(after), rows(batch))
    assert not diff_rows(rows(again), rows(batch))


@pytest.mark.parametrize("job", ["stream_clean_trips", "stream_enrich_trips", "stream_monthly_co2", "stream_raw_trips", "stream_file_status"])
def test_streams_resume_and_survive_a_repeated_batch(spark, scratch_dir, job):
    """A stream that starts anew over the same table sees every batch again; only the raw table's own log can't know that."""
    publications = [(1, "yellow_tripdata_2024-01.parquet", "yellow", 2024, 1, ts("2024-02-10"), 1)]
    write_inputs(scratch_dir, [], files=_files(publications))
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-01", _month("yellow", 1, 6, repeat=2), YELLOW_SCHEMA)
    write(f"{scratch_dir}/green", "green_tripdata_2024-01", _month("green", 1, 3), GREEN_SCHEMA)
    src, run, table = _stream_sources(scratch_dir), getattr(streams, job), f"{scratch_dir}/out/table"
    first = rows(run(spark, src, table, f"{scratch_dir}/out/_ck"))
    assert not diff_rows(rows(run(spark, src, table, f"{scratch_dir}/out/_ck")), first)
    if job != "stream_raw_trips":
        assert not diff_rows(rows(run(spark, src, table, f"{scratch_dir}/out/_again")), first)
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-02", _month("yellow", 2, 4) + _month("yellow", 1, 6)[:1], YELLOW_SCHEMA)
    resumed = rows(run(spark, src, table, f"{scratch_dir}/out/_ck"))
    fresh = rows(run(spark, src, f"{scratch_dir}/fresh/table", f"{scratch_dir}/fresh/_ck"))
    assert not diff_rows(resumed, fresh) and diff_rows(resumed, first)


def test_raw_stream_takes_a_backlog_in_bounded_batches(spark, scratch_dir):
    write_inputs(scratch_dir, [])
    for month in (1, 2, 3):
        write(f"{scratch_dir}/yellow", f"yellow_tripdata_2024-{month:02d}", _month("yellow", month, 10, repeat=2), YELLOW_SCHEMA)
    write(f"{scratch_dir}/green", "green_tripdata_2024-01", _month("green", 1, 5), GREEN_SCHEMA)
    src, ck = _stream_sources(scratch_dir), f"{scratch_dir}/out/_ck"
    got = streams.stream_raw_trips(spark, src, f"{scratch_dir}/out/table", ck, batch_bytes=1)
    assert not diff_rows(rows(got), rows(raw_trips(spark, src)))
    files = len(spark.read.parquet(src.yellow).inputFiles())
    assert len([f for f in os.listdir(f"{ck}/commits") if f.isdigit()]) == files >= 3


def test_stream_monthly_updates_late_rows(spark, scratch_dir):
    write_inputs(scratch_dir, [])
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-03", _month("yellow", 3, 12), YELLOW_SCHEMA)
    write(f"{scratch_dir}/green", "green_tripdata_2024-03", _month("green", 3, 4), GREEN_SCHEMA)
    src = _stream_sources(scratch_dir)
    table, ck = f"{scratch_dir}/m/table", f"{scratch_dir}/m/_ck"
    streams.stream_monthly_co2(spark, src, table, ck)
    write(f"{scratch_dir}/yellow", "yellow_tripdata_2024-04", _month("yellow", 1, 5), YELLOW_SCHEMA)
    got = {(r.vehicle_type, r.month_of_year): r.trips for r in streams.stream_monthly_co2(spark, src, table, ck).collect()}
    assert got[("yellow_taxi", 1)] == 5 and got[("yellow_taxi", 3)] == 12 and got[("green_taxi", 3)] == 4


def _files(rows_):
    return [dict(zip(FILES_SCHEMA.names, r)) for r in rows_]


def test_incremental_load_replaces_files_and_is_idempotent(spark, scratch_dir):
    yellow = _month("yellow", 1, 6) + _month("yellow", 2, 5)
    files = _files([
        (1, "yellow_tripdata_2024-01.parquet", "yellow", 2024, 1, ts("2024-02-10 00:00:00"), 100),
        (2, "yellow_tripdata_2024-02.parquet", "yellow", 2024, 2, ts("2024-03-10 00:00:00"), 100),
        (3, "yellow_tripdata_2024-01.parquet", "yellow", 2024, 1, ts("2024-04-01 00:00:00"), 100),
    ])
    write_inputs(scratch_dir, yellow, [], files=files)
    src = TripSources.in_folder(scratch_dir)
    raw_table, ck = f"{scratch_dir}/raw", f"{scratch_dir}/_load_ck"
    # State at the checkpoint: January loaded once already, February not yet.
    before = raw_trips(spark, src).filter(F.col("source_month") == 1)
    write_raw_snapshot(before, raw_table)
    save_checkpoint(spark, ck, F.make_timestamp_ntz(F.lit(2024), F.lit(3), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    want = rows(raw_trips(spark, src))
    assert not diff_rows(rows(incremental_load(spark, src, raw_table, ck)), want)
    assert not diff_rows(rows(incremental_load(spark, src, raw_table, ck)), want)


def test_refresh_one_partition(spark, small_dir, scratch_dir):
    src = TripSources.in_folder(small_dir)
    fact = enrich(clean_trips(spark, src), load_emission_lookup(spark, src.lookup))
    path = f"{scratch_dir}/fact"
    jobs.write_fact(spark, src, path)
    changed = fact.withColumn("trip_co2_kgs", F.when(F.col("trip_year").isin(2018, 2019), F.col("trip_co2_kgs") * 2).otherwise(F.col("trip_co2_kgs")))
    refreshed = (F.col("vehicle_type") == "yellow_taxi") & (F.col("trip_year") == 2019)
    want = rows(fact.where(~refreshed).union(changed.where(refreshed)))
    assert diff_rows(rows(fact), want)
    for _ in range(2):
        assert not diff_rows(rows(refresh_fact_partition(spark, path, changed, "yellow_taxi", 2019)), want)
    emptied = refresh_fact_partition(spark, path, fact.where("trip_year != 2019"), "yellow_taxi", 2019)
    assert not diff_rows(rows(emptied), rows(fact.where(~refreshed)))


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    write_inputs(scratch_dir, [])
    folder = f"{scratch_dir}/parts"
    for month in (1, 2):
        write(f"{folder}/yellow_trips.parquet", f"part-{month}", _month("yellow", month, 5), YELLOW_SCHEMA)
        write(f"{folder}/green_trips.parquet", f"part-{month}", _month("green", month, 3), GREEN_SCHEMA)
    src = TripSources(
        yellow=f"{folder}/yellow_trips.parquet", green=f"{folder}/green_trips.parquet",
        lookup=f"{scratch_dir}/vehicle_emissions.parquet", files=f"{scratch_dir}/trip_files.parquet",
    )
    got = streams.stream_clean_trips(spark, src, f"{scratch_dir}/out/clean", f"{scratch_dir}/out/_ck")
    assert got.count() == 16 and not diff_rows(rows(got), rows(clean_trips(spark, src)))


def test_incremental_load_follows_rows_not_sizes(spark, scratch_dir):
    early, late = ts("2024-03-01 00:00:00"), ts("2024-04-01 00:00:00")
    name = "yellow_tripdata_2024-{:02d}.parquet".format
    publish = lambda i, m, at, size: (i, name(m), "yellow", 2024, m, at, size)
    # January is published again with size 0 but has rows; February with a size but without rows (both made up).
    files = [publish(1, 1, early, 9), publish(2, 2, early, 9), publish(3, 1, late, 0), publish(4, 2, late, 9)]
    folder = write_inputs(scratch_dir, _month("yellow", 1, 4) + _month("yellow", 2, 3), files=files)
    table, checkpoints = f"{scratch_dir}/out/raw", f"{scratch_dir}/out/loads"
    write_raw_snapshot(raw_trips(spark, TripSources.in_folder(folder)), table)
    save_checkpoint(spark, checkpoints, F.lit("2024-03-15 00:00:00"))
    folder = write_inputs(scratch_dir, _month("yellow", 1, 6), files=files)
    got = incremental_load(spark, TripSources.in_folder(folder), table, checkpoints)
    assert {r[0]: r[1] for r in got.groupBy("source_month").count().collect()} == {1: 6}


def test_partitioned_writes_make_few_files(spark, scratch_dir):
    from tripcarbon.sources.tables import write_table

    df = spark.range(4000).select("id", (F.col("id") % 5).alias("year")).repartition(40, "id")
    write_table(df, f"{scratch_dir}/t", ["year"])
    assert len(spark.read.parquet(f"{scratch_dir}/t").inputFiles()) <= 10
