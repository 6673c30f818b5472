"""Reference SQL (DuckDB) for the loading and file bookkeeping queries.

The views are named after the input tables (yellow_trips, green_trips,
vehicle_emissions, trip_files). Streaming and incremental jobs end in the
same state as their batch counterparts, so they share their SQL.
"""

from tripcarbon.operators import reference_sql as ops
from tripcarbon.plans import reference_sql as plans

_YEAR = r"TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER)"
_MONTH = r"TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER)"

RAW = f"""
raw AS (
  SELECT 'yellow_taxi' AS vehicle_type, {_YEAR} AS source_year, {_MONTH} AS source_month, source_file, vendor_id,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, ratecode_id, store_and_fwd_flag,
         pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount, CAST(NULL AS BIGINT) AS trip_type,
         congestion_surcharge, airport_fee
  FROM yellow_trips
  UNION ALL
  SELECT 'green_taxi', {_YEAR}, {_MONTH}, source_file, vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE), trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id,
         do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
         improvement_surcharge, total_amount, trip_type, congestion_surcharge, CAST(NULL AS DOUBLE)
  FROM green_trips
)"""

LOAD_RAW_TRIPS_SQL = f"WITH {RAW} SELECT * FROM raw"
STREAM_RAW_TRIPS_SQL = LOAD_RAW_TRIPS_SQL
INCREMENTAL_LOAD_SQL = LOAD_RAW_TRIPS_SQL

LOAD_FILE_STATUS_SQL = f"""WITH {RAW},
expected AS (
  SELECT c AS taxi_color, CAST(y AS INTEGER) AS file_year, CAST(m AS INTEGER) AS file_month,
         printf('%s_tripdata_%04d-%02d.parquet', c, y, m) AS file_name
  FROM (VALUES ('yellow'), ('green')) co(c), range(2015, 2025) yr(y), range(1, 13) mo(m)
),
rows AS (SELECT source_file AS file_name, count(*) AS n FROM raw GROUP BY 1),
pubs AS (SELECT file_name, count(*) AS p, max(published_at) AS last_published_at FROM trip_files GROUP BY 1)
SELECT e.taxi_color, e.file_year, e.file_month,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'loaded' WHEN coalesce(p.p, 0) > 0 THEN 'empty' ELSE 'missing' END AS status,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rows, CAST(coalesce(p.p, 0) AS BIGINT) AS publications, p.last_published_at
FROM expected e LEFT JOIN rows r USING (file_name) LEFT JOIN pubs p USING (file_name)"""
STREAM_FILE_STATUS_SQL = LOAD_FILE_STATUS_SQL

FILES_TO_RELOAD_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY published_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS times_published
  FROM trip_files
)
SELECT file_name, delivery_id, published_at, byte_size, times_published
FROM ranked WHERE rn = 1 AND published_at > TIMESTAMP '2024-01-01 00:00:00'"""

LATE_ROWS_BY_FILE_SQL = f"""WITH {RAW}
SELECT source_file, vehicle_type, source_year, source_month, count(*) AS rows,
       count(*) FILTER (WHERE pickup_ts IS NULL) AS null_pickup,
       count(*) FILTER (WHERE pickup_ts IS NOT NULL AND (year(pickup_ts) <> source_year OR month(pickup_ts) <> source_month)) AS other_month,
       count(*) FILTER (WHERE pickup_ts IS NOT NULL AND (year(pickup_ts) < 2015 OR year(pickup_ts) > 2024)) AS outside_span
FROM raw GROUP BY ALL"""

STREAM_CLEAN_TRIPS_SQL = ops.CLEAN_TRIPS_SQL
STREAM_ENRICH_TRIPS_SQL = ops.ENRICH_TRIPS_SQL
REFRESH_FACT_PARTITION_SQL = ops.ENRICH_TRIPS_SQL
EXPORT_FACT_CSV_SQL = ops.ENRICH_TRIPS_SQL
STREAM_MONTHLY_CO2_SQL = plans.CO2_BY_YEAR_MONTH_SQL

QUALITY_REPORT_SQL = f"""WITH {ops.CLEANED}, {ops.LOOKUP},
groups AS (
  SELECT vehicle_type, source_year, pickup_ts, dropoff_ts, passenger_count, trip_distance_mi, count(*) AS n
  FROM clean GROUP BY ALL
),
per_scope AS (
  SELECT vehicle_type || '/' || CAST(source_year AS VARCHAR) AS scope,
         sum(n) - count(*) AS duplicate_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_keys,
         coalesce(sum(n) FILTER (WHERE NOT coalesce(passenger_count > 0, false)), 0) AS passengers,
         coalesce(sum(n) FILTER (WHERE NOT coalesce({ops.KEEP_DISTANCE_MIN} AND {ops.KEEP_DISTANCE_MAX}, false)), 0) AS distance,
         coalesce(sum(n) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL), 0) AS null_timestamps,
         coalesce(sum(n) FILTER (WHERE {ops.DURATION} IS NOT NULL AND NOT ({ops.DURATION} BETWEEN 1 AND 86400)), 0) AS duration
  FROM groups GROUP BY vehicle_type, source_year
),
trip_checks AS (
  UNPIVOT per_scope ON duplicate_rows, duplicate_keys, passengers, distance, null_timestamps, duration
  INTO NAME "check" VALUE violations
),
present AS (
  SELECT e.f || '/' || CAST(e.y AS VARCHAR) AS scope, 'present' AS "check",
         CASE WHEN EXISTS (SELECT 1 FROM clean c WHERE c.vehicle_type = e.f AND c.source_year = e.y) THEN 0 ELSE 1 END AS violations
  FROM (SELECT f, y FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(2015, 2025) yr(y)) e
),
lookup_checks AS (
  SELECT 'vehicle_emissions' AS scope, 'duplicate_rows' AS "check",
         (SELECT count(*) FROM lookup) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lookup)) AS violations
  UNION ALL SELECT 'vehicle_emissions', 'negative_factor', count(*) FILTER (WHERE co2_grams_per_mile < 0) FROM lookup
  UNION ALL SELECT 'vehicle_emissions', 'vehicle_year',
         count(*) FILTER (WHERE vehicle_year_avg IS NULL OR vehicle_year_avg < 1980 OR vehicle_year_avg > 2035) FROM lookup
  UNION ALL SELECT 'vehicle_emissions', 'lookup_keys',
         (SELECT count(*) FROM (SELECT vehicle_type FROM lookup GROUP BY vehicle_type HAVING count(*) > 1))
),
checks AS (
  SELECT scope, "check", CASE WHEN "check" = 'null_timestamps' THEN 'warn' ELSE 'error' END AS severity,
         CAST(violations AS BIGINT) AS violations
  FROM (SELECT * FROM trip_checks UNION ALL SELECT * FROM present UNION ALL SELECT * FROM lookup_checks)
)
SELECT scope, "check", severity, violations, violations = 0 AS passed FROM checks
UNION ALL
SELECT 'all', 'overall', 'error', count(*) FILTER (WHERE severity = 'error' AND violations <> 0),
       count(*) FILTER (WHERE severity = 'error' AND violations <> 0) = 0
FROM checks"""

TRIP_ROW_BALANCE_SQL = f"""WITH {RAW}, {ops.SCREENED},
whole AS (SELECT vehicle_type, source_year, count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY ALL),
loaded AS (SELECT vehicle_type, source_year, count(*) AS n FROM raw GROUP BY ALL),
judged AS (
  SELECT vehicle_type, source_year, count(*) AS trips, count(*) FILTER (reason IS NOT NULL) AS rejected,
         count(*) FILTER (reason IS NULL AND pickup_ts >= TIMESTAMP '2015-01-01' AND pickup_ts < TIMESTAMP '2025-01-01') AS reported
  FROM screened GROUP BY ALL
)
SELECT l.vehicle_type, l.source_year, l.n AS raw_rows, l.n - w.n AS repeated_rows, w.n - j.trips AS merged_rows,
       j.rejected AS rejected_rows, j.trips - j.rejected - j.reported AS outside_rows, j.reported AS report_rows
FROM loaded l
JOIN whole w ON l.vehicle_type = w.vehicle_type AND l.source_year IS NOT DISTINCT FROM w.source_year
JOIN judged j ON l.vehicle_type = j.vehicle_type AND l.source_year IS NOT DISTINCT FROM j.source_year"""

RECONCILE_FILE_ROWS_SQL = f"""WITH {RAW},
loaded AS (SELECT source_file AS file_name, count(*) AS n FROM raw GROUP BY ALL),
latest AS (
  SELECT file_name, delivery_id FROM trip_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY published_at DESC, delivery_id DESC) = 1
),
declared AS (
  SELECT delivery_id, CASE WHEN count(*) = count(declared_rows) THEN CAST(sum(declared_rows) AS BIGINT) END AS declared_rows
  FROM file_manifests GROUP BY ALL
),
compared AS (
  SELECT file_name, delivery_id, declared_rows, coalesce(n, 0) AS loaded_rows, coalesce(n, 0) - declared_rows AS difference
  FROM loaded FULL JOIN latest USING (file_name) LEFT JOIN declared USING (delivery_id)
)
SELECT *, CASE WHEN delivery_id IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared' WHEN difference = 0 THEN 'complete'
               WHEN difference < 0 THEN 'short' ELSE 'surplus' END AS status
FROM compared"""
