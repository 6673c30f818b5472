"""Edge cases of cleaning and enrichment, under two session time zones.

Each case is one hand-built yellow trip. The base trip runs 10:00-10:30 on a
day of its own with one passenger over 10 miles: 20 mph, 3.8 kg of CO2.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tables import green_row, write_inputs, yellow_row
from tripcarbon.operators.cleaning import clean_trips, rejected_trips
from tripcarbon.operators.enrichment import enrich
from tripcarbon.plans import buckets, reports
from tripcarbon.plans.scope import hourly_rollup, in_scope
from tripcarbon.plans.series import co2_monthly_series
from tripcarbon.schema import ReportWindow, TripSources
from tripcarbon.sources.lookup import load_emission_lookup


def day(n: int, clock: str = "10:00:00") -> str:
    return f"2024-02-{n:02d} {clock}"


# (label, yellow row, expected passenger count or None when removed)
CASES = [
    ("base", yellow_row(day(1), day(1, "10:30:00")), 1),
    ("zero passengers", yellow_row(day(2), day(2, "10:30:00"), passengers=0.0), None),
    ("negative passengers", yellow_row(day(3), day(3, "10:30:00"), passengers=-1.0), None),
    ("null passengers", yellow_row(day(4), day(4, "10:30:00"), passengers=None), None),
    ("half passenger", yellow_row(day(5), day(5, "10:30:00"), passengers=0.5), None),
    ("0.6 passengers", yellow_row(day(6), day(6, "10:30:00"), passengers=0.6), 1),
    ("2.5 passengers", yellow_row(day(7), day(7, "10:30:00"), passengers=2.5), 2),
    ("zero miles", yellow_row(day(8), day(8, "10:30:00"), miles=0.0), None),
    ("negative miles", yellow_row(day(9), day(9, "10:30:00"), miles=-1.0), None),
    ("null miles", yellow_row(day(10), day(10, "10:30:00"), miles=None), None),
    ("100 miles", yellow_row(day(11), day(11, "10:30:00"), miles=100.0), 1),
    ("100.01 miles", yellow_row(day(12), day(12, "10:30:00"), miles=100.01), None),
    ("NaN miles", yellow_row(day(13), day(13, "10:30:00"), miles=math.nan), None),
    ("minus one second", yellow_row(day(14), day(14, "09:59:59")), None),
    ("zero seconds", yellow_row(day(15), day(15)), None),
    ("86401 seconds", yellow_row(day(16), "2024-02-17 10:00:01"), None),
    ("one second", yellow_row(day(18), day(18, "10:00:01")), 1),
    ("86400 seconds", yellow_row(day(19), "2024-02-20 10:00:00"), 1),
    ("boundary crossed", yellow_row("2024-02-21 00:00:00.9", "2024-02-21 00:00:01.1"), 1),
    ("within one second", yellow_row("2024-02-22 00:00:00.1", "2024-02-22 00:00:00.9"), None),
    ("daylight saving gap", yellow_row("2024-03-10 02:30:00", "2024-03-10 03:10:00"), 1),
    ("null dropoff", yellow_row(day(23), None), 1),
    ("null pickup", yellow_row(None, day(24, "10:30:00")), 1),
    ("iso week 53", yellow_row("2021-01-01 10:00:00", "2021-01-01 10:30:00", source="yellow_tripdata_2021-01.parquet"), 1),
    ("week 1 of next year", yellow_row("2024-12-30 10:00:00", "2024-12-30 10:30:00", source="yellow_tripdata_2024-12.parquet"), 1),
    ("late new year", yellow_row("2025-01-01 00:00:00", "2025-01-01 00:30:00", source="yellow_tripdata_2024-12.parquet"), 1),
]

EXTRA = [
    # A copy differing only in fare collapses; a copy in another file year stays.
    yellow_row(day(1), day(1, "10:30:00"), fare=99.0),
    yellow_row(day(1), day(1, "10:30:00"), source="yellow_tripdata_2023-12.parquet"),
]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture
def cases_dir(scratch_dir):
    return write_inputs(scratch_dir, [row for _, row, _ in CASES] + EXTRA, [green_row(day(1), day(1, "10:30:00"))])


def _fact(spark, folder):
    src = TripSources.in_folder(folder)
    return enrich(clean_trips(spark, src), load_emission_lookup(spark, src.lookup))


def test_cleaning_rules(spark, zone, cases_dir):
    src = TripSources.in_folder(cases_dir)
    kept = clean_trips(spark, src).filter(F.col("vehicle_type") == "yellow_taxi").collect()
    for label, row, passengers in CASES:
        matches = [
            r for r in kept
            if r.pickup_ts == row["tpep_pickup_datetime"] and r.dropoff_ts == row["tpep_dropoff_datetime"]
            and (r.source_year == int(row["source_file"][16:20]))
        ]
        if passengers is None:
            assert not matches, label
        else:
            assert len(matches) == 1, label
            assert matches[0].passenger_count == passengers, label
    base = [r for r in kept if r.pickup_ts == CASES[0][1]["tpep_pickup_datetime"]]
    assert sorted(r.source_year for r in base) == [2023, 2024]


def test_rejected_reasons(spark, zone, cases_dir):
    reasons = {
        (r.pickup_ts, r.dropoff_ts, r.trip_distance_mi): r.reason
        for r in rejected_trips(spark, TripSources.in_folder(cases_dir)).collect()
    }
    by_label = {label: row for label, row, _ in CASES}

    def reason(label):
        row = by_label[label]
        for (p, d, m), why in reasons.items():
            if p == row["tpep_pickup_datetime"] and d == row["tpep_dropoff_datetime"]:
                return why
        return None

    assert reason("zero passengers") == "passengers"
    assert reason("null passengers") == "passengers"
    assert reason("null miles") == "distance_min"
    assert reason("NaN miles") == "distance_min"
    assert reason("100.01 miles") == "distance_max"
    assert reason("86401 seconds") == "duration"
    assert reason("base") is None


def test_fact_columns(spark, zone, cases_dir):
    fact = {(r.pickup_ts, r.dropoff_ts): r for r in _fact(spark, cases_dir).filter("vehicle_type = 'yellow_taxi'").collect()}
    by_label = {label: row for label, row, _ in CASES}

    def get(label):
        row = by_label[label]
        return fact[(row["tpep_pickup_datetime"], row["tpep_dropoff_datetime"])]

    base = get("base")
    assert base.avg_mph == pytest.approx(20.0)
    assert base.trip_co2_kgs == pytest.approx(3.8)
    assert (base.trip_year, base.hour_of_day, base.day_of_week, base.week_of_year, base.month_of_year) == (
        2024, 10, "Thursday", 5, 2)
    gap = get("daylight saving gap")
    assert gap.hour_of_day == 2 and gap.avg_mph == pytest.approx(10.0 / (2400 / 3600))
    assert get("boundary crossed").avg_mph == pytest.approx(36000.0)
    assert get("null dropoff").avg_mph is None
    nul = get("null pickup")
    assert (nul.trip_year, nul.hour_of_day, nul.day_of_week, nul.week_of_year, nul.month_of_year) == (None,) * 5
    assert (get("iso week 53").trip_year, get("iso week 53").week_of_year) == (2021, 53)
    assert (get("week 1 of next year").trip_year, get("week 1 of next year").week_of_year) == (2024, 1)
    assert get("late new year").trip_year == 2025


def test_report_scope_edges(spark, zone, cases_dir):
    scoped = in_scope(_fact(spark, cases_dir), ReportWindow(2024, 2024))
    pickups = [r.pickup_ts for r in scoped.select("pickup_ts").collect()]
    assert None not in pickups
    assert all(p.year == 2024 for p in pickups)
    week = buckets.bucket_means(hourly_rollup(in_scope(_fact(spark, cases_dir), ReportWindow(2021, 2021))), buckets.week_grain(52))
    assert week.count() == 0
    week53 = buckets.bucket_means(hourly_rollup(in_scope(_fact(spark, cases_dir), ReportWindow(2021, 2021))), buckets.week_grain(53))
    assert [r.label for r in week53.collect()] == [53]


def test_equal_means_pick_earliest(spark, scratch_dir):
    # Two hours with the same mean: the earlier is both lightest and heaviest.
    folder = write_inputs(scratch_dir, [yellow_row("2024-01-01 05:00:00", "2024-01-01 05:30:00"),
                                        yellow_row("2024-01-01 03:00:00", "2024-01-01 03:30:00")])
    rollup = hourly_rollup(in_scope(_fact(spark, folder), ReportWindow(2024, 2024)))
    (row,) = buckets.heavy_light(buckets.bucket_means(rollup, buckets.hour_grain())).collect()
    assert (row.light, row.heavy) == (3, 3)


def test_equal_means_in_any_row_order(spark, scratch_dir):
    # The same distances in every hour, each time in another order: all sums must be equal.
    miles = [round(0.1 + 0.37 * k, 2) for k in range(40)]
    trips = [yellow_row(f"2024-01-{1 + (k * 7 + h) % 28:02d} {h:02d}:{k:02d}:00", f"2024-01-{1 + (k * 7 + h) % 28:02d} {h:02d}:59:00",
                        miles=miles[(k * (2 * h + 1)) % 40 if (2 * h + 1) % 5 else (k + h) % 40]) for h in range(24) for k in range(40)]
    rollup = hourly_rollup(in_scope(_fact(spark, write_inputs(scratch_dir, trips)), ReportWindow(2024, 2024)))
    (row,) = buckets.heavy_light(buckets.bucket_means(rollup, buckets.hour_grain())).collect()
    assert (row.light, row.heavy) == (0, 0)


def test_largest_trip_prefers_known_dropoff(spark, scratch_dir):
    folder = write_inputs(scratch_dir, [yellow_row("2024-01-01 05:00:00", None, miles=100.0),
                                        yellow_row("2024-01-02 05:00:00", "2024-01-02 06:00:00", miles=100.0)])
    (row,) = reports.largest_trip(in_scope(_fact(spark, folder), ReportWindow(2024, 2024))).collect()
    assert row.dropoff_ts is not None


def test_empty_month_is_zero_in_series(spark, scratch_dir):
    folder = write_inputs(scratch_dir, [yellow_row("2024-01-05 05:00:00", "2024-01-05 05:30:00")])
    window = ReportWindow(2024, 2024)
    rows = co2_monthly_series(spark, hourly_rollup(in_scope(_fact(spark, folder), window)), window).collect()
    assert len(rows) == 24
    yellow = {r.month_of_year: r.total_co2_kgs for r in rows if r.vehicle_type == "yellow_taxi"}
    assert yellow[1] == pytest.approx(3.8) and yellow[2] == 0.0
    assert all(r.total_co2_kgs == 0.0 for r in rows if r.vehicle_type == "green_taxi")
