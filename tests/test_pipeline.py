"""The staged run resumes after a stop and ends with the same report as a run from scratch."""

from __future__ import annotations

from tables import YELLOW_SCHEMA, green_row, write, write_inputs, yellow_row
from tripcarbon.compare import diff_rows
from tripcarbon.plans import jobs
from tripcarbon.plans.pipeline import STAGES, run_pipeline
from tripcarbon.schema import ReportWindow, TripSources
from tripcarbon.streaming import runs


def test_resume_after_stop(spark, small_dir, scratch_dir):
    src = TripSources.in_folder(small_dir)
    window = ReportWindow(2015, 2024)
    fresh = [tuple(r) for r in run_pipeline(spark, src, f"{scratch_dir}/fresh", window).collect()]
    stopped = run_pipeline(spark, src, f"{scratch_dir}/resumed", window, stop_after="audit")
    assert stopped.count() == 0
    resumed = [tuple(r) for r in run_pipeline(spark, src, f"{scratch_dir}/resumed", window).collect()]
    assert not diff_rows(resumed, fresh)
    stages = [r.stage for r in spark.read.parquet(f"{scratch_dir}/resumed/_stages").where("done").collect()]
    assert sorted(stages) == sorted(STAGES)
    again = [tuple(r) for r in run_pipeline(spark, src, f"{scratch_dir}/resumed", window).collect()]
    assert not diff_rows(again, fresh)


def test_other_report_years_redo_the_report(spark, small_dir, scratch_dir):
    src = TripSources.in_folder(small_dir)
    one_year = [tuple(r) for r in run_pipeline(spark, src, f"{scratch_dir}/run", ReportWindow(2024, 2024)).collect()]
    run_pipeline(spark, src, f"{scratch_dir}/run", ReportWindow(2020, 2024), stop_after="clean")
    again = [tuple(r) for r in run_pipeline(spark, src, f"{scratch_dir}/run", ReportWindow(2024, 2024)).collect()]
    assert not diff_rows(again, one_year)
    wider = run_pipeline(spark, src, f"{scratch_dir}/run", ReportWindow(2020, 2024))
    assert wider.where("metric like '%month%'").count() > len([r for r in one_year if "month" in r[1]])


def test_a_fleet_without_passenger_counts_is_kept(spark, scratch_dir):
    yellow = [yellow_row(f"2024-01-0{d} 10:00:00", f"2024-01-0{d} 10:30:00") for d in range(1, 6)]
    folder = write_inputs(f"{scratch_dir}/in", yellow, [green_row("2024-01-01 08:00:00", "2024-01-01 08:10:00", passengers=0)])
    write(folder, "yellow_trips", yellow, YELLOW_SCHEMA.remove(YELLOW_SCHEMA.get_field_index("passenger_count")))
    assert jobs.clean_trips(spark, folder).count() == 5
    assert runs.stream_clean_trips(spark, folder).count() == 5
    assert jobs.co2_by_pickup_zone(spark, folder).first().trips == 5
    run_pipeline(spark, TripSources.in_folder(folder), f"{scratch_dir}/run")
    assert spark.read.parquet(f"{scratch_dir}/run/fact").count() == 5
