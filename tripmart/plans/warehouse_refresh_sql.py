"""DuckDB statement of the warehouse refresh report: the row count of each of the nine tables."""

from __future__ import annotations

from tripmart.plans.warehouse_sql import DIM_LOCATIONS_SQL, SILVER_TRIPS_SQL

WAREHOUSE_REFRESH_SQL = f"""
WITH s AS MATERIALIZED ({SILVER_TRIPS_SQL})
SELECT 'silver_trips' AS table_name, (SELECT count(*) FROM s) AS row_count
UNION ALL SELECT 'dim_date', 7670
UNION ALL SELECT 'dim_time', 24
UNION ALL SELECT 'dim_locations', (SELECT count(*) FROM ({DIM_LOCATIONS_SQL}) AS l)
UNION ALL SELECT 'dim_payments', (SELECT count(DISTINCT payment_type) FROM s)
UNION ALL SELECT 'dim_rate_types', (SELECT count(DISTINCT rate_code_id) FROM s)
UNION ALL SELECT 'dim_taxi_types', 2
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM s)
UNION ALL SELECT 'trip_metrics', (SELECT count(*) FROM s)"""
