"""Reference SQL (DuckDB) for the cleaning, enrichment and quality queries.

Each ``*_SQL`` constant states what the query of the same name returns, over
views named yellow_trips, green_trips and vehicle_emissions. The tests run
them in DuckDB and compare with the Spark jobs.
"""

# Both fleets in the standard schema. DuckDB's double-to-integer cast rounds
# half to even, and date_diff('second', ...) counts second boundaries crossed.
STANDARDIZED = r"""
standardized AS (
  SELECT 'yellow_taxi' AS vehicle_type,
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
         tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance_mi
  FROM yellow_trips
  UNION ALL
  SELECT 'green_taxi',
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER),
         lpep_pickup_datetime,
         lpep_dropoff_datetime,
         TRY_CAST(passenger_count AS INTEGER),
         CAST(trip_distance AS DOUBLE)
  FROM green_trips
)"""

DEDUPED = STANDARDIZED + """,
deduped AS (SELECT DISTINCT * FROM standardized)"""

KEEP_PASSENGERS = "passenger_count > 0"
KEEP_DISTANCE_MIN = "(trip_distance_mi > 0 AND NOT isnan(trip_distance_mi))"
KEEP_DISTANCE_MAX = "(trip_distance_mi IS NULL OR trip_distance_mi <= 100)"
DURATION = "date_diff('second', pickup_ts, dropoff_ts)"
KEEP_DURATION = f"({DURATION} IS NULL OR {DURATION} BETWEEN 1 AND 86400)"

CLEANED = DEDUPED + f""",
clean AS (
  SELECT * FROM deduped
  WHERE {KEEP_PASSENGERS} AND {KEEP_DISTANCE_MIN} AND {KEEP_DISTANCE_MAX} AND {KEEP_DURATION}
)"""

LOOKUP = """
lookup AS (SELECT DISTINCT * FROM vehicle_emissions)"""

FACT = CLEANED + "," + LOOKUP + """,
fact AS (
  SELECT c.pickup_ts, c.dropoff_ts, c.trip_distance_mi, c.passenger_count,
         CAST(year(c.pickup_ts) AS BIGINT) AS trip_year,
         CAST(hour(c.pickup_ts) AS BIGINT) AS hour_of_day,
         dayname(c.pickup_ts) AS day_of_week,
         CAST(weekofyear(c.pickup_ts) AS INTEGER) AS week_of_year,
         CAST(month(c.pickup_ts) AS BIGINT) AS month_of_year,
         CASE WHEN date_diff('second', c.pickup_ts, c.dropoff_ts) > 0
              THEN c.trip_distance_mi / (CAST(date_diff('second', c.pickup_ts, c.dropoff_ts) AS DOUBLE) / 3600.0)
         END AS avg_mph,
         c.trip_distance_mi * (CAST(l.co2_grams_per_mile AS DOUBLE) / 1000.0) AS trip_co2_kgs,
         c.vehicle_type
  FROM clean c
  LEFT JOIN (SELECT * FROM lookup WHERE vehicle_type IN ('yellow_taxi', 'green_taxi')) l
    ON c.vehicle_type = l.vehicle_type
)"""

STANDARDIZE_TRIPS_SQL = f"WITH {STANDARDIZED} SELECT * FROM standardized"
DEDUP_TRIPS_SQL = f"WITH {DEDUPED} SELECT * FROM deduped"
FILTER_PASSENGERS_SQL = f"WITH {STANDARDIZED} SELECT * FROM standardized WHERE {KEEP_PASSENGERS}"
FILTER_MIN_DISTANCE_SQL = f"WITH {STANDARDIZED} SELECT * FROM standardized WHERE {KEEP_DISTANCE_MIN}"
FILTER_MAX_DISTANCE_SQL = f"WITH {STANDARDIZED} SELECT * FROM standardized WHERE {KEEP_DISTANCE_MAX}"
FILTER_DURATION_SQL = f"WITH {STANDARDIZED} SELECT * FROM standardized WHERE {KEEP_DURATION}"
CLEAN_TRIPS_SQL = f"WITH {CLEANED} SELECT * FROM clean"

SCREENED = DEDUPED + f""",
screened AS (
  SELECT *, CASE
    WHEN NOT coalesce({KEEP_PASSENGERS}, false) THEN 'passengers'
    WHEN NOT coalesce({KEEP_DISTANCE_MIN}, false) THEN 'distance_min'
    WHEN NOT coalesce({KEEP_DISTANCE_MAX}, false) THEN 'distance_max'
    WHEN NOT coalesce({KEEP_DURATION}, false) THEN 'duration'
  END AS reason
  FROM deduped
)"""

REJECTED_TRIPS_SQL = f"WITH {SCREENED} SELECT * FROM screened WHERE reason IS NOT NULL"
REJECTED_BY_REASON_SQL = f"""WITH {SCREENED}
SELECT vehicle_type, source_year, reason, count(*) AS trips FROM screened WHERE reason IS NOT NULL GROUP BY ALL"""

DEDUP_LOOKUP_SQL = f"WITH {LOOKUP} SELECT * FROM lookup"
LOAD_EMISSION_LOOKUP_SQL = DEDUP_LOOKUP_SQL

JOIN_EMISSION_FACTORS_SQL = f"""WITH {CLEANED}, {LOOKUP}
SELECT c.*, CAST(l.co2_grams_per_mile AS DOUBLE) / 1000.0 AS co2_kg_per_mile,
       c.trip_distance_mi * (CAST(l.co2_grams_per_mile AS DOUBLE) / 1000.0) AS trip_co2_kgs
FROM clean c LEFT JOIN lookup l ON c.vehicle_type = l.vehicle_type"""

ENRICH_TRIPS_SQL = f"WITH {FACT} SELECT * FROM fact"
NULL_PROFILE_SQL = f"""WITH {FACT}
SELECT count(*) AS rows, count(*) FILTER (WHERE avg_mph IS NULL) AS null_avg_mph,
       count(*) FILTER (WHERE trip_co2_kgs IS NULL) AS null_trip_co2_kgs
FROM fact"""

CROSS_YEAR_COPIES_SQL = f"""WITH {CLEANED}
SELECT vehicle_type, pickup_ts, dropoff_ts, passenger_count, trip_distance_mi,
       count(DISTINCT source_year) AS source_years,
       min(source_year) AS first_source_year, max(source_year) AS last_source_year
FROM clean
GROUP BY vehicle_type, pickup_ts, dropoff_ts, passenger_count, trip_distance_mi
HAVING count(DISTINCT source_year) > 1"""

# Trip checks per fleet and file year; NULL-safe grouping via GROUP BY.
_TRIP_CHECK = """
SELECT vehicle_type || '/' || CAST(source_year AS VARCHAR) AS scope, '{check}' AS "check",
       '{severity}' AS severity, CAST({violations} AS BIGINT) AS violations,
       CAST({violations} AS BIGINT) = 0 AS passed
FROM {source}
GROUP BY vehicle_type, source_year"""

_GROUPS = """,
groups AS (
  SELECT vehicle_type, source_year, pickup_ts, dropoff_ts, passenger_count, trip_distance_mi, count(*) AS n
  FROM standardized
  GROUP BY ALL
)"""

CHECK_PASSENGERS_SQL = f"WITH {STANDARDIZED} " + _TRIP_CHECK.format(
    check="passengers", severity="error", violations="count(*) FILTER (WHERE NOT coalesce(passenger_count > 0, false))",
    source="standardized")
CHECK_DISTANCE_SQL = f"WITH {STANDARDIZED} " + _TRIP_CHECK.format(
    check="distance", severity="error",
    violations=f"count(*) FILTER (WHERE NOT coalesce({KEEP_DISTANCE_MIN} AND {KEEP_DISTANCE_MAX}, false))",
    source="standardized")
CHECK_NULL_TIMESTAMPS_SQL = f"WITH {STANDARDIZED} " + _TRIP_CHECK.format(
    check="null_timestamps", severity="warn",
    violations="count(*) FILTER (WHERE pickup_ts IS NULL OR dropoff_ts IS NULL)", source="standardized")
CHECK_DURATION_SQL = f"WITH {STANDARDIZED} " + _TRIP_CHECK.format(
    check="duration", severity="error",
    violations=f"count(*) FILTER (WHERE {DURATION} IS NOT NULL AND NOT ({DURATION} BETWEEN 1 AND 86400))",
    source="standardized")
CHECK_DUPLICATE_KEYS_SQL = f"WITH {STANDARDIZED}{_GROUPS} " + _TRIP_CHECK.format(
    check="duplicate_keys", severity="error", violations="count(*) FILTER (WHERE n > 1)", source="groups")
CHECK_DUPLICATE_ROWS_SQL = f"WITH {STANDARDIZED}{_GROUPS} " + _TRIP_CHECK.format(
    check="duplicate_rows", severity="error", violations="sum(n) - count(*)", source="groups") + """
UNION ALL
SELECT 'vehicle_emissions', 'duplicate_rows', 'error',
       CAST((SELECT count(*) FROM vehicle_emissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_emissions)) AS BIGINT),
       (SELECT count(*) FROM vehicle_emissions) = (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_emissions))"""

CHECK_PRESENT_SQL = f"""WITH {STANDARDIZED},
expected AS (
  SELECT f AS vehicle_type, y AS source_year
  FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(2015, 2025) yr(y)
),
present AS (SELECT DISTINCT vehicle_type, source_year FROM standardized)
SELECT e.vehicle_type || '/' || CAST(e.source_year AS VARCHAR) AS scope, 'present' AS "check", 'error' AS severity,
       CAST(CASE WHEN p.vehicle_type IS NULL THEN 1 ELSE 0 END AS BIGINT) AS violations,
       p.vehicle_type IS NOT NULL AS passed
FROM expected e LEFT JOIN present p ON e.vehicle_type = p.vehicle_type AND e.source_year = p.source_year"""

CHECK_LOOKUP_RANGES_SQL = f"""WITH {LOOKUP}
SELECT 'vehicle_emissions' AS scope, 'negative_factor' AS "check", 'error' AS severity,
       count(*) FILTER (WHERE co2_grams_per_mile < 0) AS violations,
       count(*) FILTER (WHERE co2_grams_per_mile < 0) = 0 AS passed
FROM lookup
UNION ALL
SELECT 'vehicle_emissions', 'vehicle_year', 'error',
       count(*) FILTER (WHERE vehicle_year_avg IS NULL OR vehicle_year_avg < 1980 OR vehicle_year_avg > 2035),
       count(*) FILTER (WHERE vehicle_year_avg IS NULL OR vehicle_year_avg < 1980 OR vehicle_year_avg > 2035) = 0
FROM lookup"""

CHECK_LOOKUP_KEYS_SQL = f"""WITH {LOOKUP},
keys AS (SELECT vehicle_type, count(*) AS n FROM lookup GROUP BY vehicle_type)
SELECT 'vehicle_emissions' AS scope, 'lookup_keys' AS "check", 'error' AS severity,
       count(*) FILTER (WHERE n > 1) AS violations, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM keys"""

LOOKUP_STATS_SQL = f"""WITH {LOOKUP}
SELECT count(*) AS rows, avg(co2_grams_per_mile) AS avg_co2_g_per_mile,
       min(co2_grams_per_mile) AS min_co2_g_per_mile, max(co2_grams_per_mile) AS max_co2_g_per_mile,
       CAST(quantile_cont(co2_grams_per_mile, 0.5) AS DOUBLE) AS median_co2_g_per_mile,
       avg(vehicle_year_avg) AS avg_vehicle_year
FROM lookup"""

PROFILE_RAW_TRIPS_SQL = r"""WITH raw AS (
  SELECT 'yellow_taxi' AS vehicle_type,
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year, trip_distance
  FROM yellow_trips
  UNION ALL
  SELECT 'green_taxi', TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER), trip_distance
  FROM green_trips
),
grid AS (SELECT f AS vehicle_type, y AS source_year FROM (VALUES ('yellow_taxi'), ('green_taxi')) fl(f), range(2015, 2025) yr(y)),
per_year AS (
  SELECT g.vehicle_type, CAST(g.source_year AS INTEGER) AS source_year, count(r.vehicle_type) AS trips,
         coalesce(sum(r.trip_distance), 0.0) AS s, count(r.trip_distance) AS n
  FROM grid g LEFT JOIN raw r ON g.vehicle_type = r.vehicle_type AND g.source_year = r.source_year
  GROUP BY ALL
)
SELECT vehicle_type, source_year, CAST(trips AS BIGINT) AS trips,
       CASE WHEN n > 0 THEN s / n ELSE 0.0 END AS mean_distance_mi FROM per_year
UNION ALL
SELECT vehicle_type, NULL, CAST(sum(trips) AS BIGINT), CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) ELSE 0.0 END
FROM per_year GROUP BY vehicle_type"""
