"""DuckDB statements of the report and data-quality jobs, over the raw trip tables.

Each builds on the warehouse statements of :mod:`tripmart.plans.warehouse_sql`
and is used to test the Spark jobs of :mod:`tripmart.plans.reports`.
"""

from __future__ import annotations

from tripmart.plans.warehouse_sql import (
    DIM_DATE_SQL,
    DIM_LOCATIONS_SQL,
    DIM_PAYMENTS_SQL,
    DIM_RATE_TYPES_SQL,
    DIM_TIME_SQL,
    FACT_TRIPS_SQL,
    SILVER_TRIPS_SQL,
    STANDARDIZED_ROWS_SQL,
    STANDARDIZED_WITH_SOURCE_SQL,
    TRIP_ID,
    tip_bin_sql,
    tip_ratio_sql,
)

_FACT = f"WITH f AS MATERIALIZED ({FACT_TRIPS_SQL})"

TRIPS_BY_ZONE_DAY_SQL = f"""{_FACT}
SELECT pickup_location_id, pickup_date, count(*) AS trips, sum(fare_amount) AS fare_total,
       sum(tip_amount) AS tip_total, sum(total_amount) AS amount_total
FROM f GROUP BY pickup_location_id, pickup_date"""

HOURLY_DEMAND_SQL = f"""{_FACT}
SELECT d.day_category, t.time_of_day_category, t.hour, count(*) AS trips,
       avg(f.trip_duration_minutes) AS avg_duration, avg(f.trip_distance) AS avg_distance
FROM f LEFT JOIN ({DIM_DATE_SQL}) AS d ON d.date_id = f.pickup_date_id
LEFT JOIN ({DIM_TIME_SQL}) AS t ON t.time_id = f.pickup_time_id
GROUP BY d.day_category, t.time_of_day_category, t.hour"""

PAYMENT_MIX_BY_SERVICE_SQL = f"""{_FACT}
SELECT f.taxi_type_id, f.payment_id, p.payment_method, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY f.taxi_type_id) AS share,
       sum(f.fare_amount) AS fare_total, sum(f.tip_amount) AS tip_total
FROM f LEFT JOIN ({DIM_PAYMENTS_SQL}) AS p ON p.payment_id = f.payment_id
GROUP BY f.taxi_type_id, f.payment_id, p.payment_method"""

TIP_BINS_BY_PAYMENT_SQL = f"""{_FACT}
SELECT p.payment_method, {tip_bin_sql('f.tip_amount')} AS tip_amount_bin, count(*) AS trips,
       avg({tip_ratio_sql('f.tip_amount', 'f.fare_amount')}) AS avg_tip_percentage
FROM f LEFT JOIN ({DIM_PAYMENTS_SQL}) AS p ON p.payment_id = f.payment_id
GROUP BY 1, 2"""

ZONE_PAIR_FLOWS_SQL = f"""{_FACT}
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(trip_duration_minutes) AS avg_duration,
       avg(trip_distance) AS avg_distance
FROM f GROUP BY pickup_location_id, dropoff_location_id"""

TOP_ZONE_PAIRS_SQL = f"""{_FACT},
pairs AS (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM f GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id)
                          AS INTEGER) AS rank FROM pairs),
names AS (SELECT location_id, min(zone) AS zone FROM ({DIM_LOCATIONS_SQL}) AS l GROUP BY location_id)
SELECT r.rank, r.pickup_location_id, r.dropoff_location_id, r.trips, pu.zone AS pickup_zone, dz.zone AS dropoff_zone
FROM ranked AS r LEFT JOIN names AS pu ON pu.location_id = r.pickup_location_id
LEFT JOIN names AS dz ON dz.location_id = r.dropoff_location_id
WHERE r.rank <= 20"""

DAILY_REVENUE_SQL = f"""{_FACT}
SELECT pickup_date, taxi_type_id, count(*) AS trips, sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       sum(total_amount) AS amount_total
FROM f GROUP BY pickup_date, taxi_type_id"""

BOROUGH_MONTH_SUMMARY_SQL = f"""{_FACT}
SELECT l.borough, CAST(year(f.pickup_date) AS BIGINT) AS year, CAST(month(f.pickup_date) AS BIGINT) AS month,
       count(*) AS trips, sum(f.fare_amount) AS fare_total, avg(f.trip_duration_minutes) AS avg_duration
FROM f LEFT JOIN ({DIM_LOCATIONS_SQL}) AS l ON l.location_id = f.pickup_location_id
GROUP BY 1, 2, 3"""

RATE_TYPE_SUMMARY_SQL = f"""{_FACT}
SELECT f.rate_code_id, r.rate_type, count(*) AS trips, sum(f.fare_amount) / sum(f.trip_distance) AS fare_per_mile,
       avg(f.trip_duration_minutes) AS avg_duration
FROM f LEFT JOIN ({DIM_RATE_TYPES_SQL}) AS r ON r.rate_id = f.rate_code_id
GROUP BY f.rate_code_id, r.rate_type"""

STAR_TRIPS_SQL = f"""{_FACT}
SELECT f.trip_id, f.taxi_type_id, f.pickup_date, d.day_of_week, d.day_category, t.hour, t.time_of_day_category,
       pu.borough AS pickup_borough, pu.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       p.payment_method, r.rate_type, f.trip_distance, f.trip_duration_minutes, f.fare_amount, f.tip_amount,
       f.total_amount
FROM f LEFT JOIN ({DIM_DATE_SQL}) AS d ON d.date_id = f.pickup_date_id
LEFT JOIN ({DIM_TIME_SQL}) AS t ON t.time_id = f.pickup_time_id
LEFT JOIN ({DIM_LOCATIONS_SQL}) AS pu ON pu.location_id = f.pickup_location_id
LEFT JOIN ({DIM_LOCATIONS_SQL}) AS dz ON dz.location_id = f.dropoff_location_id
LEFT JOIN ({DIM_PAYMENTS_SQL}) AS p ON p.payment_id = f.payment_id
LEFT JOIN ({DIM_RATE_TYPES_SQL}) AS r ON r.rate_id = f.rate_code_id"""

HEAVY_PICKUP_ZONES_SQL = f"""{_FACT},
z AS (SELECT pickup_location_id, count(*) AS trips FROM f GROUP BY 1)
SELECT pickup_location_id, trips FROM z WHERE trips >= 0.01 * (SELECT count(*) FROM f)"""

OUTSIDE_CALENDAR_TRIPS_SQL = f"""{_FACT}
SELECT taxi_type_id, CAST(year(pickup_date) AS BIGINT) AS pickup_year,
       count(*) FILTER (WHERE pickup_date_id IS NULL) AS null_pickup_key,
       count(*) FILTER (WHERE dropoff_date_id IS NULL) AS null_dropoff_key
FROM f GROUP BY 1, 2
HAVING count(*) FILTER (WHERE pickup_date_id IS NULL OR dropoff_date_id IS NULL) > 0"""

UNMAPPED_LOCATION_TRIPS_SQL = f"""{_FACT},
roles AS (SELECT 'pickup' AS role, pickup_location_id AS location_id FROM f
          UNION ALL SELECT 'dropoff', dropoff_location_id FROM f)
SELECT role, location_id, count(*) AS trips FROM roles
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM ({DIM_LOCATIONS_SQL}) AS l
                                                 WHERE location_id IS NOT NULL)
GROUP BY role, location_id"""

_STD = f"WITH s AS MATERIALIZED ({STANDARDIZED_ROWS_SQL})"

INVALID_TRIP_REASONS_SQL = f"""{_STD},
flags AS (SELECT taxi_type,
  CAST(passenger_count IS NULL OR NOT passenger_count > 0 AS INTEGER) AS passengers,
  CAST(fare_amount IS NULL OR isnan(fare_amount) OR NOT fare_amount > 0 AS INTEGER) AS fare,
  CAST(trip_distance IS NULL OR isnan(trip_distance) OR NOT trip_distance > 0 AS INTEGER) AS distance,
  CAST(pickup_datetime IS NULL OR dropoff_datetime IS NULL OR NOT dropoff_datetime > pickup_datetime AS INTEGER)
    AS time_order
  FROM s),
tagged AS (SELECT *, passengers + fare + distance + time_order AS n FROM flags),
rules AS (SELECT unnest(['passengers', 'fare', 'distance', 'time_order']) AS rule)
SELECT t.taxi_type, r.rule,
  CAST(sum(CASE r.rule WHEN 'passengers' THEN passengers WHEN 'fare' THEN fare WHEN 'distance' THEN distance
       ELSE time_order END) AS BIGINT) AS failing,
  CAST(sum(CASE WHEN n = 1 AND (CASE r.rule WHEN 'passengers' THEN passengers WHEN 'fare' THEN fare
       WHEN 'distance' THEN distance ELSE time_order END) = 1 THEN 1 ELSE 0 END) AS BIGINT) AS only_rule
FROM tagged AS t CROSS JOIN rules AS r
GROUP BY t.taxi_type, r.rule"""

LATE_ARRIVING_TRIPS_SQL = f"""{_STD}
SELECT taxi_type, year, month, count(*) AS rows,
  count(*) FILTER (WHERE year(pickup_datetime) * 100 + month(pickup_datetime) < year * 100 + month) AS earlier,
  count(*) FILTER (WHERE year(pickup_datetime) * 100 + month(pickup_datetime) > year * 100 + month) AS later,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS no_pickup
FROM s GROUP BY taxi_type, year, month"""

_IDENTITY = ("vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, "
             "payment_type, fare_amount, extra, tip_amount, total_amount, pickup_location_id, dropoff_location_id, "
             "trip_type, taxi_type")

REPEATED_RAW_ROWS_SQL = f"""
WITH s AS MATERIALIZED ({STANDARDIZED_WITH_SOURCE_SQL}),
g AS (SELECT {_IDENTITY}, count(*) AS copies, count(DISTINCT source_file) AS files,
             min(year * 100 + month) <> max(year * 100 + month) AS cross_month
      FROM s GROUP BY {_IDENTITY})
SELECT {TRIP_ID} AS trip_id, copies, files, cross_month FROM g WHERE copies >= 2"""

SHARED_TRIP_IDS_SQL = f"""
WITH s AS MATERIALIZED ({SILVER_TRIPS_SQL})
SELECT trip_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS collision
FROM (SELECT trip_id, count(*) AS n FROM s
      GROUP BY trip_id, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
               passenger_count, trip_distance, fare_amount, tip_amount, total_amount, taxi_type, trip_type,
               rate_code_id, payment_type, trip_duration_minutes) AS x
GROUP BY trip_id HAVING sum(n) >= 2"""

ZONE_LOOKUP_CONFLICTS_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, count(*) AS rows,
       list_sort(list_distinct(list(Zone) FILTER (WHERE Zone IS NOT NULL))) AS zones
FROM zone_lookup GROUP BY 1 HAVING count(*) >= 2"""

IMPLAUSIBLE_TRIPS_SQL = f"""{_FACT}
SELECT taxi_type_id, CAST(year(pickup_date) AS BIGINT) AS year, CAST(month(pickup_date) AS BIGINT) AS month,
       count(*) AS trips,
       count(*) FILTER (WHERE trip_distance * 60 / greatest(trip_duration_minutes, 1.0) > 100) AS too_fast,
       count(*) FILTER (WHERE trip_duration_minutes > 1440) AS too_long,
       count(*) FILTER (WHERE trip_distance > 500) AS too_far,
       count(*) FILTER (WHERE NOT isnan(total_amount) AND total_amount > 1000) AS huge_total
FROM f GROUP BY 1, 2, 3"""

_NUMBERS = ("vendor_id", "passenger_count", "trip_distance", "rate_code_id", "payment_type", "fare_amount", "extra", "tip_amount",
            "total_amount", "pickup_location_id", "dropoff_location_id", "trip_type")
_CELLS = " UNION ALL ".join(f"SELECT taxi_type, year, month, '{c}' AS column_name, NULLIF(CAST({c} AS DOUBLE), 'nan'::DOUBLE) AS v FROM s"
                            for c in _NUMBERS)

SOURCE_MONTH_DRIFT_SQL = f"""{_STD},
cells AS MATERIALIZED ({_CELLS}),
sizes AS (SELECT taxi_type, year, month, column_name, count(*) AS n, count(v) AS n_values, (count(*) - count(v)) / count(*) AS missing
  FROM cells GROUP BY ALL),
steps AS (SELECT *, lag(year) OVER w AS year0, lag(month) OVER w AS month0, lag(missing) OVER w AS missing0, lag(n_values) OVER w AS values0
  FROM sizes WINDOW w AS (PARTITION BY taxi_type, column_name ORDER BY year, month)),
points AS (
  SELECT t.taxi_type, t.year, t.month, column_name, v, n_values, values0, 1 AS own, 0 AS former
  FROM cells JOIN steps t USING (taxi_type, year, month, column_name) WHERE v IS NOT NULL AND values0 > 0
  UNION ALL
  SELECT t.taxi_type, t.year, t.month, t.column_name, v, n_values, values0, 0, 1 FROM cells c JOIN steps t
    ON c.taxi_type = t.taxi_type AND c.column_name = t.column_name AND c.year = year0 AND c.month = month0 WHERE v IS NOT NULL AND n_values > 0),
sums AS (SELECT taxi_type, year, month, column_name, sum(own) OVER upto / n_values - sum(former) OVER upto / values0 AS gap FROM points
  WINDOW upto AS (PARTITION BY taxi_type, year, month, column_name ORDER BY v RANGE UNBOUNDED PRECEDING)),
shifts AS (SELECT taxi_type, year, month, column_name, max(abs(gap)) AS shift FROM sums GROUP BY ALL)
SELECT taxi_type, year, month, column_name, missing AS missing_share, missing - missing0 AS missing_change, shift
FROM steps LEFT JOIN shifts USING (taxi_type, year, month, column_name)"""
