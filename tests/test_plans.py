"""Physical plan shape: pruned scans, pushed filters, broadcast factor join, no Python in the hot path."""

from __future__ import annotations

from tripcarbon.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_scans_are_pruned_and_filtered(spark, small_dir):
    p = plan(jobs.heavy_light_hour(spark, small_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "fare_amount" not in p
    assert "PushedFilters: [IsNotNull(trip_distance)" in p or "GreaterThan(trip_distance,0.0)" in p
    assert "LessThan(tpep_pickup_datetime" in p


def test_no_python_evaluation(spark, small_dir):
    for name in ("clean_trips", "emissions_report", "quality_report", "co2_by_pickup_zone", "largest_trip"):
        fn = getattr(jobs, name)
        p = plan(fn(spark, small_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_largest_trip_limits_before_shuffle(spark, small_dir):
    p = plan(jobs.largest_trip(spark, small_dir))
    assert "WindowGroupLimit" in p
