"""Reference SQL (DuckDB) for the report queries, over the same views as the jobs.

Reports use the default years 2015-2024.
"""

from tripcarbon.operators.reference_sql import CLEANED, FACT, LOOKUP

SCOPED = FACT + """,
scoped AS (
  SELECT * FROM fact
  WHERE vehicle_type IN ('yellow_taxi', 'green_taxi')
    AND pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-01-01 00:00:00'
    AND trip_co2_kgs IS NOT NULL
)"""

FILTER_REPORT_SCOPE_SQL = f"WITH {SCOPED} SELECT * FROM scoped"

LARGEST_TRIP_SQL = f"""WITH {SCOPED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY trip_co2_kgs DESC, trip_distance_mi DESC,
         dropoff_ts ASC NULLS LAST, pickup_ts ASC NULLS LAST, passenger_count ASC NULLS LAST) AS rn
  FROM scoped
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""

_WEEKDAY = "strftime(pickup_ts, '%a')"
_DAY_INDEX = "CAST(dayofweek(pickup_ts) + 1 AS INTEGER)"
_MONTH = "strftime(make_date(2000, CAST(month_of_year AS INTEGER), 1), '%b')"

AVG_CO2_BY_HOUR_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, hour_of_day, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped GROUP BY ALL"""

AVG_CO2_BY_WEEKDAY_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, {_WEEKDAY} AS day, {_DAY_INDEX} AS day_index, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped GROUP BY ALL"""

AVG_CO2_BY_WEEK_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, week_of_year, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped WHERE week_of_year BETWEEN 1 AND 52 GROUP BY ALL"""

AVG_CO2_BY_MONTH_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, month_of_year, {_MONTH} AS month, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped GROUP BY ALL"""


def _heavy_light(bucket: str, order: str, label: str, what: str, where: str = "TRUE", scope: str = SCOPED,
                 source: str = "scoped") -> str:
    return f"""WITH {scope},
means AS (
  SELECT vehicle_type, {bucket} AS b, {order} AS o, avg(trip_co2_kgs) AS m
  FROM {source} WHERE {where} GROUP BY ALL
),
light AS (SELECT vehicle_type, arg_min(b, (m, o)) AS b, min(m) AS m FROM means GROUP BY vehicle_type),
heavy AS (SELECT vehicle_type, arg_min(b, (-m, o)) AS b, max(m) AS m FROM means GROUP BY vehicle_type)
SELECT light.vehicle_type, {label.format(x='light.b')} AS light_{what}, light.m AS light_avg_co2_kgs,
       {label.format(x='heavy.b')} AS heavy_{what}, heavy.m AS heavy_avg_co2_kgs
FROM light JOIN heavy USING (vehicle_type)"""


HEAVY_LIGHT_HOUR_SQL = _heavy_light("hour_of_day", "hour_of_day", "{x}", "hour")
HEAVY_LIGHT_WEEKDAY_SQL = _heavy_light(_WEEKDAY, _DAY_INDEX, "{x}", "weekday")
HEAVY_LIGHT_WEEK_SQL = _heavy_light("week_of_year", "week_of_year", "{x}", "week", "week_of_year BETWEEN 1 AND 52")
HEAVY_LIGHT_WEEK_ISO_SQL = _heavy_light("week_of_year", "week_of_year", "{x}", "week", "week_of_year BETWEEN 1 AND 53")
HEAVY_LIGHT_MONTH_SQL = _heavy_light(_MONTH, "month_of_year", "{x}", "month")
HEAVY_LIGHT_WEEKDAY_ALL_YEARS_SQL = _heavy_light(
    _WEEKDAY, _DAY_INDEX, "{x}", "weekday",
    "vehicle_type IN ('yellow_taxi', 'green_taxi') AND pickup_ts IS NOT NULL AND trip_co2_kgs IS NOT NULL",
    FACT, "fact")

CO2_BY_YEAR_MONTH_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, trip_year, month_of_year, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kgs
FROM scoped GROUP BY ALL"""

_SPINE = """
spine AS (
  SELECT f AS vehicle_type, CAST(y AS BIGINT) AS trip_year, CAST(m AS BIGINT) AS month_of_year
  FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(2015, 2025) yr(y), range(1, 13) mo(m)
)"""

CO2_MONTHLY_SERIES_SQL = f"""WITH {SCOPED}, {_SPINE},
totals AS (SELECT vehicle_type, trip_year, month_of_year, sum(trip_co2_kgs) AS t FROM scoped GROUP BY ALL)
SELECT s.vehicle_type, s.trip_year, s.month_of_year,
       CAST(s.trip_year AS VARCHAR) || '-' || strftime(make_date(2000, CAST(s.month_of_year AS INTEGER), 1), '%b') AS period,
       coalesce(t.t, 0.0) AS total_co2_kgs
FROM spine s LEFT JOIN totals t USING (vehicle_type, trip_year, month_of_year)"""

CO2_BY_MONTH_OF_YEAR_SQL = f"""WITH {SCOPED},
spine AS (SELECT f AS vehicle_type, CAST(m AS BIGINT) AS month_of_year FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(1, 13) mo(m)),
totals AS (SELECT vehicle_type, month_of_year, count(*) AS n, sum(trip_co2_kgs) AS t FROM scoped GROUP BY ALL)
SELECT s.vehicle_type, s.month_of_year, strftime(make_date(2000, CAST(s.month_of_year AS INTEGER), 1), '%b') AS month,
       CAST(coalesce(t.n, 0) AS BIGINT) AS trips, coalesce(t.t, 0.0) AS total_co2_kgs
FROM spine s LEFT JOIN totals t USING (vehicle_type, month_of_year)"""

CO2_BY_YEAR_SQL = f"""WITH {SCOPED},
spine AS (SELECT f AS vehicle_type, CAST(y AS BIGINT) AS trip_year FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(2015, 2025) yr(y)),
totals AS (SELECT vehicle_type, trip_year, count(*) AS n, sum(trip_distance_mi) AS mi, sum(trip_co2_kgs) AS t FROM scoped GROUP BY ALL)
SELECT s.vehicle_type, s.trip_year, CAST(coalesce(n, 0) AS BIGINT) AS trips, coalesce(mi, 0.0) AS total_miles,
       coalesce(t, 0.0) AS total_co2_kgs
FROM spine s LEFT JOIN totals t USING (vehicle_type, trip_year)"""

MONTHLY_TRIP_STATS_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, trip_year, month_of_year, count(*) AS trips, sum(trip_distance_mi) AS total_miles,
       sum(trip_co2_kgs) AS total_co2_kgs, avg(avg_mph) AS avg_mph, avg(passenger_count) AS avg_passengers
FROM scoped GROUP BY ALL"""

HOUR_WEEKDAY_CO2_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, {_DAY_INDEX} AS day_index, {_WEEKDAY} AS day, hour_of_day, count(*) AS trips,
       avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped GROUP BY ALL"""

FLEET_SHARE_BY_MONTH_SQL = f"""WITH {SCOPED},
spine AS (SELECT CAST(y AS BIGINT) AS trip_year, CAST(m AS BIGINT) AS month_of_year FROM range(2015, 2025) yr(y), range(1, 13) mo(m)),
totals AS (
  SELECT trip_year, month_of_year,
         sum(trip_co2_kgs) FILTER (WHERE vehicle_type = 'yellow_taxi') AS y,
         sum(trip_co2_kgs) FILTER (WHERE vehicle_type = 'green_taxi') AS g
  FROM scoped GROUP BY ALL
)
SELECT s.trip_year, s.month_of_year, coalesce(y, 0.0) AS yellow_co2_kgs, coalesce(g, 0.0) AS green_co2_kgs,
       CASE WHEN coalesce(y, 0.0) + coalesce(g, 0.0) <> 0 THEN coalesce(g, 0.0) / (coalesce(y, 0.0) + coalesce(g, 0.0)) END AS green_share
FROM spine s LEFT JOIN totals t USING (trip_year, month_of_year)"""

_SERIES = f"""{SCOPED}, {_SPINE},
totals AS (SELECT vehicle_type, trip_year, month_of_year, sum(trip_co2_kgs) AS t FROM scoped GROUP BY ALL),
series AS (
  SELECT s.vehicle_type, s.trip_year, s.month_of_year, coalesce(t.t, 0.0) AS total_co2_kgs
  FROM spine s LEFT JOIN totals t USING (vehicle_type, trip_year, month_of_year)
)"""

YEAR_OVER_YEAR_CO2_SQL = f"""WITH {_SERIES}
SELECT a.vehicle_type, a.trip_year, a.month_of_year, a.total_co2_kgs, b.total_co2_kgs AS prev_year_co2_kgs,
       a.total_co2_kgs - b.total_co2_kgs AS change_kgs,
       CASE WHEN b.total_co2_kgs <> 0 THEN (a.total_co2_kgs - b.total_co2_kgs) / b.total_co2_kgs END AS change_ratio
FROM series a JOIN series b
  ON a.vehicle_type = b.vehicle_type AND a.month_of_year = b.month_of_year AND b.trip_year = a.trip_year - 1"""

ROLLING_12M_CO2_SQL = f"""WITH {_SERIES}
SELECT a.vehicle_type, a.trip_year, a.month_of_year, sum(b.total_co2_kgs) AS trailing_12m_co2_kgs,
       count(*) AS months_in_window
FROM series a JOIN series b
  ON a.vehicle_type = b.vehicle_type
 AND (b.trip_year * 12 + b.month_of_year) BETWEEN (a.trip_year * 12 + a.month_of_year) - 11 AND (a.trip_year * 12 + a.month_of_year)
GROUP BY a.vehicle_type, a.trip_year, a.month_of_year"""

MONTHLY_CO2_TREND_SQL = f"""WITH {_SERIES},
pts AS (SELECT vehicle_type, CAST(12 * (trip_year - 2015) + month_of_year - 1 AS DOUBLE) AS t, total_co2_kgs AS y FROM series),
fit AS (
  SELECT vehicle_type, count(*) AS months, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept FROM pts GROUP BY vehicle_type
)
SELECT f.vehicle_type, f.months, f.slope AS slope_kgs_per_month, f.intercept AS intercept_kgs,
       CASE WHEN sum((p.y - m.my) * (p.y - m.my)) > 0
            THEN 1 - sum((p.y - (f.intercept + f.slope * p.t)) * (p.y - (f.intercept + f.slope * p.t))) / sum((p.y - m.my) * (p.y - m.my))
       END AS r2
FROM fit f JOIN pts p USING (vehicle_type) JOIN (SELECT vehicle_type, avg(y) AS my FROM pts GROUP BY vehicle_type) m USING (vehicle_type)
GROUP BY f.vehicle_type, f.months, f.slope, f.intercept"""

CHECK_BUCKET_COVERAGE_SQL = f"""WITH {SCOPED},
counts AS (
  SELECT vehicle_type, 'hour' AS grain, count(DISTINCT hour_of_day) AS buckets FROM scoped GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'weekday', count(DISTINCT day_of_week) FROM scoped GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'week', count(DISTINCT week_of_year) FILTER (WHERE week_of_year BETWEEN 1 AND 52) FROM scoped GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'month', count(DISTINCT month_of_year) FROM scoped GROUP BY ALL
),
expected AS (
  SELECT f AS vehicle_type, g AS grain, e AS expected
  FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f),
       (VALUES ('hour', 24), ('weekday', 7), ('week', 52), ('month', 12)) gr(g, e)
)
SELECT e.vehicle_type, e.grain, CAST(coalesce(c.buckets, 0) AS BIGINT) AS buckets, CAST(e.expected AS BIGINT) AS expected,
       coalesce(c.buckets, 0) = e.expected AS passed
FROM expected e LEFT JOIN counts c USING (vehicle_type, grain)"""

SPEED_HISTOGRAM_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, CAST(5 * floor(avg_mph / 5) AS BIGINT) AS bin_start, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM scoped WHERE avg_mph IS NOT NULL GROUP BY ALL"""

DISTANCE_HISTOGRAM_SQL = f"""WITH {SCOPED}
SELECT vehicle_type, CAST(floor(trip_distance_mi) AS BIGINT) AS bin_start, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kgs
FROM scoped GROUP BY ALL"""

EMISSIONS_REPORT_SQL = f"""WITH {SCOPED},
largest AS (
  SELECT vehicle_type, strftime(pickup_ts, '%Y-%m-%d %H:%M:%S') AS bucket, trip_co2_kgs AS co2_kgs
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY trip_co2_kgs DESC, trip_distance_mi DESC,
        dropoff_ts ASC NULLS LAST, pickup_ts ASC NULLS LAST, passenger_count ASC NULLS LAST) AS rn FROM scoped)
  WHERE rn = 1
),
means AS (
  SELECT vehicle_type, 'hour' AS g, CAST(hour_of_day AS VARCHAR) AS b, hour_of_day AS o, avg(trip_co2_kgs) AS m FROM scoped GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'weekday', {_WEEKDAY}, {_DAY_INDEX}, avg(trip_co2_kgs) FROM scoped GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'week', CAST(week_of_year AS VARCHAR), week_of_year, avg(trip_co2_kgs) FROM scoped
            WHERE week_of_year BETWEEN 1 AND 52 GROUP BY ALL
  UNION ALL SELECT vehicle_type, 'month', {_MONTH}, month_of_year, avg(trip_co2_kgs) FROM scoped GROUP BY ALL
),
extremes AS (
  SELECT vehicle_type, 'light_' || g AS metric, arg_min(b, (m, o)) AS bucket, min(m) AS co2_kgs FROM means GROUP BY vehicle_type, g
  UNION ALL
  SELECT vehicle_type, 'heavy_' || g, arg_min(b, (-m, o)), max(m) FROM means GROUP BY vehicle_type, g
), {_SPINE},
totals AS (SELECT vehicle_type, trip_year, month_of_year, sum(trip_co2_kgs) AS t FROM scoped GROUP BY ALL)
SELECT vehicle_type, 'largest_trip' AS metric, bucket, co2_kgs FROM largest
UNION ALL SELECT vehicle_type, metric, bucket, co2_kgs FROM extremes
UNION ALL
SELECT s.vehicle_type, 'monthly_total',
       CAST(s.trip_year AS VARCHAR) || '-' || strftime(make_date(2000, CAST(s.month_of_year AS INTEGER), 1), '%b'),
       coalesce(t.t, 0.0)
FROM spine s LEFT JOIN totals t USING (vehicle_type, trip_year, month_of_year)"""
END_TO_END_RUN_SQL = EMISSIONS_REPORT_SQL

_ZONES = r"""
zstd AS (
  SELECT 'yellow_taxi' AS vehicle_type,
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance_mi,
         pu_location_id, do_location_id
  FROM yellow_trips
  UNION ALL
  SELECT 'green_taxi', TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER),
         lpep_pickup_datetime, lpep_dropoff_datetime, TRY_CAST(passenger_count AS INTEGER), CAST(trip_distance AS DOUBLE),
         pu_location_id, do_location_id
  FROM green_trips
),
zdedup AS (SELECT DISTINCT * FROM zstd),
zclean AS (
  SELECT * FROM zdedup
  WHERE passenger_count > 0 AND trip_distance_mi > 0 AND NOT isnan(trip_distance_mi) AND trip_distance_mi <= 100
    AND (date_diff('second', pickup_ts, dropoff_ts) IS NULL OR date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 86400)
),
zones AS (
  SELECT z.*, z.trip_distance_mi * (CAST(l.co2_grams_per_mile AS DOUBLE) / 1000.0) AS trip_co2_kgs
  FROM zclean z JOIN (SELECT DISTINCT * FROM vehicle_emissions) l ON z.vehicle_type = l.vehicle_type
  WHERE z.pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND z.pickup_ts < TIMESTAMP '2025-01-01 00:00:00'
    AND l.co2_grams_per_mile IS NOT NULL
)"""

CO2_BY_PICKUP_ZONE_SQL = f"""WITH {_ZONES}
SELECT vehicle_type, pu_location_id, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kgs, avg(trip_co2_kgs) AS avg_co2_kgs
FROM zones GROUP BY ALL"""

TOP_PICKUP_ZONES_SQL = f"""WITH {_ZONES},
totals AS (SELECT vehicle_type, pu_location_id, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kgs FROM zones GROUP BY ALL)
SELECT vehicle_type, CAST(rank AS INTEGER) AS rank, pu_location_id, trips, total_co2_kgs FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY total_co2_kgs DESC, pu_location_id ASC) AS rank FROM totals
) WHERE rank <= 10"""

ZONE_PAIR_CO2_SQL = f"""WITH {_ZONES}
SELECT vehicle_type, pu_location_id, do_location_id, count(*) AS trips, sum(trip_co2_kgs) AS total_co2_kgs,
       avg(trip_distance_mi) AS avg_distance_mi
FROM zones GROUP BY ALL"""

ZONE_HOUR_CO2_SQL = f"""WITH {_ZONES}
SELECT vehicle_type, pu_location_id, CAST(hour(pickup_ts) AS BIGINT) AS hour_of_day, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2_kgs
FROM zones GROUP BY ALL"""

FLEET_SWAP_CO2_SQL = f"""WITH {CLEANED}, {LOOKUP},
totals AS (
  SELECT vehicle_type, count(*) AS trips, sum(trip_distance_mi) AS total_miles FROM clean
  WHERE pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL
)
SELECT t.vehicle_type, l.vehicle_type AS swap_vehicle_type, l.fuel_type, l.co2_grams_per_mile, t.trips, t.total_miles,
       t.total_miles * l.co2_grams_per_mile / 1000 AS total_co2_kgs
FROM totals t, lookup l"""

CO2_BY_DRIVEN_HOUR_SQL = f"""WITH {SCOPED},
timed AS (
  SELECT vehicle_type, trip_co2_kgs, pickup_ts AS s, coalesce(dropoff_ts, pickup_ts + INTERVAL 1 MICROSECOND) AS e FROM scoped
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM timed
)
SELECT vehicle_type, hour_start, count(*) AS trips,
       sum(trip_co2_kgs * date_diff('microsecond', greatest(s, hour_start), least(e, hour_start + INTERVAL 1 HOUR))
           / date_diff('microsecond', s, e)) AS co2_kgs
FROM hours GROUP BY ALL"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {CLEANED},
trips AS (SELECT DISTINCT * EXCLUDE (source_year) FROM clean WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL),
days AS (
  SELECT vehicle_type, CAST(d AS DATE) AS trip_date, greatest(pickup_ts, d) AS s, least(dropoff_ts, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_ts), dropoff_ts, INTERVAL 1 DAY)) AS d FROM trips)
),
pieces AS (SELECT * FROM days WHERE s < e),
moments AS (
  SELECT m.vehicle_type, m.trip_date, m.s AS moment, count(*) AS n
  FROM (SELECT DISTINCT vehicle_type, trip_date, s FROM pieces) m
  JOIN pieces p ON p.vehicle_type = m.vehicle_type AND p.trip_date = m.trip_date AND p.s <= m.s AND m.s < p.e
  GROUP BY ALL
)
SELECT vehicle_type, trip_date, max(n) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_at FROM moments GROUP BY ALL"""

UNMEASURED_TRIP_CO2_SQL = f"""WITH {_ZONES},
unmeasured AS (
  SELECT *, CAST(year(pickup_ts) AS BIGINT) AS trip_year FROM zdedup
  WHERE passenger_count > 0 AND (trip_distance_mi IS NULL OR isnan(trip_distance_mi) OR trip_distance_mi <= 0 OR trip_distance_mi > 100)
    AND (date_diff('second', pickup_ts, dropoff_ts) IS NULL OR date_diff('second', pickup_ts, dropoff_ts) BETWEEN 1 AND 86400)
    AND pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-01-01 00:00:00'
),
pairs AS (SELECT vehicle_type, pu_location_id, do_location_id, median(trip_distance_mi) AS miles FROM zclean GROUP BY ALL),
fleets AS (SELECT vehicle_type, median(trip_distance_mi) AS miles FROM zclean GROUP BY ALL),
yearly AS (
  SELECT u.vehicle_type, trip_year, count(*) AS trips, sum(coalesce(p.miles, f.miles)) AS miles
  FROM unmeasured u LEFT JOIN pairs p USING (vehicle_type, pu_location_id, do_location_id) LEFT JOIN fleets f ON f.vehicle_type = u.vehicle_type
  GROUP BY ALL
)
SELECT vehicle_type, trip_year, trips, miles AS estimated_miles,
       miles * (SELECT sum(co2_grams_per_mile) FROM (SELECT DISTINCT * FROM vehicle_emissions) l WHERE l.vehicle_type = y.vehicle_type) / 1000.0
         AS estimated_co2_kgs
FROM yearly y"""
