"""Trend, forecast, year-over-year and rolling sums against plain numpy on a made-up series."""

from __future__ import annotations

import numpy as np
import pytest

from tripcarbon.plans.series import forecast, linear_trend, rolling_12m, year_over_year
from tripcarbon.schema import ReportWindow

WINDOW = ReportWindow(2020, 2022)


@pytest.fixture
def series(spark):
    rng = np.random.default_rng(7)
    rows = []
    for fleet, base, slope in (("yellow_taxi", 1000.0, 12.0), ("green_taxi", 300.0, -2.0)):
        for t in range(36):
            y = base + slope * t + 50.0 * np.sin(2 * np.pi * (t % 12) / 12) + rng.normal(0, 5)
            rows.append((fleet, 2020 + t // 12, t % 12 + 1, float(max(y, 0.0))))
    return spark.createDataFrame(rows, "vehicle_type string, trip_year bigint, month_of_year bigint, total_co2_kgs double")


def _points(series, fleet):
    pdf = series.filter(f"vehicle_type = '{fleet}'").toPandas().sort_values(["trip_year", "month_of_year"])
    t = 12 * (pdf.trip_year - WINDOW.first) + pdf.month_of_year - 1
    return t.to_numpy(dtype=float), pdf.total_co2_kgs.to_numpy()


def test_linear_trend_matches_polyfit(series):
    for r in linear_trend(series, WINDOW).collect():
        t, y = _points(series, r.vehicle_type)
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (intercept + slope * t)
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert r.months == 36
        assert r.slope_kgs_per_month == pytest.approx(slope, rel=1e-9)
        assert r.intercept_kgs == pytest.approx(intercept, rel=1e-9)
        assert r.r2 == pytest.approx(r2, rel=1e-9)


def test_flat_series_has_no_r2(spark):
    flat = spark.createDataFrame([("yellow_taxi", 2020, m, 5.0) for m in range(1, 13)],
                                 "vehicle_type string, trip_year bigint, month_of_year bigint, total_co2_kgs double")
    (r,) = linear_trend(flat, ReportWindow(2020, 2020)).collect()
    assert r.r2 is None and r.slope_kgs_per_month == pytest.approx(0.0)


def test_forecast_is_trend_plus_season(series):
    out = forecast(series, WINDOW, 12).collect()
    assert len(out) == 24
    for fleet in ("yellow_taxi", "green_taxi"):
        t, y = _points(series, fleet)
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (intercept + slope * t)
        season = {m: resid[(t.astype(int) % 12) == m - 1].mean() for m in range(1, 13)}
        for r in (r for r in out if r.vehicle_type == fleet):
            assert r.trip_year == 2023
            expect = max(0.0, intercept + slope * (36 + r.month_of_year - 1) + season[r.month_of_year])
            assert r.forecast_co2_kgs == pytest.approx(expect, rel=1e-6, abs=1e-6)


def test_forecast_beats_flat_mean_on_held_out_year(series):
    train = series.filter("trip_year < 2022")
    held = {(r.vehicle_type, r.month_of_year): r.total_co2_kgs for r in series.filter("trip_year = 2022").collect()}
    pred = forecast(train, ReportWindow(2020, 2021), 12).collect()
    means = {f: np.mean([r.total_co2_kgs for r in train.collect() if r.vehicle_type == f]) for f in ("yellow_taxi", "green_taxi")}
    err_model = sum(abs(r.forecast_co2_kgs - held[(r.vehicle_type, r.month_of_year)]) for r in pred)
    err_flat = sum(abs(means[f] - v) for (f, _), v in held.items())
    assert err_model < err_flat


def test_year_over_year_and_rolling(series):
    yoy = {(r.vehicle_type, r.trip_year, r.month_of_year): r for r in year_over_year(series, WINDOW).collect()}
    assert len(yoy) == 2 * 24
    vals = {(r.vehicle_type, r.trip_year, r.month_of_year): r.total_co2_kgs for r in series.collect()}
    r = yoy[("yellow_taxi", 2021, 3)]
    assert r.prev_year_co2_kgs == vals[("yellow_taxi", 2020, 3)]
    assert r.change_kgs == pytest.approx(vals[("yellow_taxi", 2021, 3)] - vals[("yellow_taxi", 2020, 3)])
    roll = {(r.vehicle_type, r.trip_year, r.month_of_year): r for r in rolling_12m(series).collect()}
    assert roll[("green_taxi", 2020, 5)].months_in_window == 5
    last = roll[("green_taxi", 2022, 12)]
    assert last.months_in_window == 12
    assert last.trailing_12m_co2_kgs == pytest.approx(sum(vals[("green_taxi", 2022, m)] for m in range(1, 13)))
