"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import numpy as np

from tripcarbon.plans import jobs


def _ranks_ok(values: np.ndarray, got: float, q: float) -> bool:
    """True when ``got`` is a value whose ascending rank lies within 1% of n of q x n."""
    n = len(values)
    s = np.sort(values)
    lo = np.searchsorted(s, got, side="left") + 1
    hi = np.searchsorted(s, got, side="right")
    return hi >= lo and (lo - 0.01 * n <= q * n + 1 <= hi + 0.01 * n + 1)


def test_distance_quantiles(spark, odd_dir):
    scoped = jobs.filter_report_scope(spark, odd_dir)
    result = {r.vehicle_type: r for r in jobs.approx_distance_quantiles(spark, odd_dir).collect()}
    for fleet in ("yellow_taxi", "green_taxi"):
        vals = np.array([r[0] for r in scoped.filter(f"vehicle_type = '{fleet}'").select("trip_distance_mi").collect()])
        row = result[fleet]
        for q, got in ((0.5, row.p50_mi), (0.9, row.p90_mi), (0.99, row.p99_mi)):
            assert got in set(vals)
            assert _ranks_ok(vals, got, q), (fleet, q, got)


def test_median_by_hour(spark, odd_dir):
    scoped = jobs.filter_report_scope(spark, odd_dir).select("vehicle_type", "hour_of_day", "trip_co2_kgs").toPandas()
    for r in jobs.approx_co2_median_by_hour(spark, odd_dir).collect():
        vals = scoped[(scoped.vehicle_type == r.vehicle_type) & (scoped.hour_of_day == r.hour_of_day)].trip_co2_kgs.to_numpy()
        assert r.trips == len(vals)
        assert _ranks_ok(vals, r.median_co2_kgs, 0.5)


def test_distinct_trips_within_five_percent(spark, odd_dir):
    exact = {(r.vehicle_type, r.source_year): r["count"] for r in jobs.dedup_trips(spark, odd_dir).groupBy("vehicle_type", "source_year").count().collect()}
    raw = {(r.vehicle_type, r.source_year): r["count"] for r in jobs.standardize_trips(spark, odd_dir).groupBy("vehicle_type", "source_year").count().collect()}
    for r in jobs.approx_distinct_trips(spark, odd_dir).collect():
        key = (r.vehicle_type, r.source_year)
        assert r.rows == raw[key]
        assert abs(r.distinct_trips - exact[key]) <= 0.05 * exact[key]
