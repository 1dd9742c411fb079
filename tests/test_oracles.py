"""Every job with a DuckDB statement returns exactly the statement's rows on the small table set."""

from __future__ import annotations

import pytest

from compare import check, duck
from tripmart.plans import ingest, ingest_sql, reports, reports_sql, warehouse, warehouse_sql
from tripmart.plans.warehouse_refresh_sql import WAREHOUSE_REFRESH_SQL

JOBS = {
    "silver_trips": (warehouse.silver_trips, warehouse_sql.SILVER_TRIPS_SQL),
    "fact_trips": (warehouse.fact_trips, warehouse_sql.FACT_TRIPS_SQL),
    "trip_metrics": (warehouse.trip_metrics, warehouse_sql.TRIP_METRICS_SQL),
    "dim_payments": (warehouse.dim_payments, warehouse_sql.DIM_PAYMENTS_SQL),
    "dim_rate_types": (warehouse.dim_rate_types, warehouse_sql.DIM_RATE_TYPES_SQL),
    "dim_locations": (warehouse.dim_locations, warehouse_sql.DIM_LOCATIONS_SQL),
    "warehouse_refresh": (warehouse.warehouse_refresh, WAREHOUSE_REFRESH_SQL),
    "star_trips": (reports.star_trips, reports_sql.STAR_TRIPS_SQL),
    "trips_by_zone_day": (reports.trips_by_zone_day, reports_sql.TRIPS_BY_ZONE_DAY_SQL),
    "hourly_demand": (reports.hourly_demand, reports_sql.HOURLY_DEMAND_SQL),
    "payment_mix_by_service": (reports.payment_mix_by_service, reports_sql.PAYMENT_MIX_BY_SERVICE_SQL),
    "tip_bins_by_payment": (reports.tip_bins_by_payment, reports_sql.TIP_BINS_BY_PAYMENT_SQL),
    "zone_pair_flows": (reports.zone_pair_flows, reports_sql.ZONE_PAIR_FLOWS_SQL),
    "top_zone_pairs": (reports.top_zone_pairs, reports_sql.TOP_ZONE_PAIRS_SQL),
    "daily_revenue": (reports.daily_revenue, reports_sql.DAILY_REVENUE_SQL),
    "borough_month_summary": (reports.borough_month_summary, reports_sql.BOROUGH_MONTH_SUMMARY_SQL),
    "rate_type_summary": (reports.rate_type_summary, reports_sql.RATE_TYPE_SUMMARY_SQL),
    "heavy_pickup_zones": (reports.heavy_pickup_zones, reports_sql.HEAVY_PICKUP_ZONES_SQL),
    "outside_calendar_trips": (reports.outside_calendar_trips, reports_sql.OUTSIDE_CALENDAR_TRIPS_SQL),
    "unmapped_location_trips": (reports.unmapped_location_trips, reports_sql.UNMAPPED_LOCATION_TRIPS_SQL),
    "invalid_trip_reasons": (reports.invalid_trip_reasons, reports_sql.INVALID_TRIP_REASONS_SQL),
    "late_arriving_trips": (reports.late_arriving_trips, reports_sql.LATE_ARRIVING_TRIPS_SQL),
    "repeated_raw_rows": (reports.repeated_raw_rows, reports_sql.REPEATED_RAW_ROWS_SQL),
    "shared_trip_ids": (reports.shared_trip_ids, reports_sql.SHARED_TRIP_IDS_SQL),
    "zone_lookup_conflicts": (reports.zone_lookup_conflicts, reports_sql.ZONE_LOOKUP_CONFLICTS_SQL),
    "implausible_trips": (reports.implausible_trips, reports_sql.IMPLAUSIBLE_TRIPS_SQL),
    "source_month_drift": (reports.source_month_drift, reports_sql.SOURCE_MONTH_DRIFT_SQL),
    "ingest_manifest": (ingest.ingest_manifest, ingest_sql.INGEST_MANIFEST_SQL),
    "source_locations": (ingest.source_locations, ingest_sql.SOURCE_LOCATIONS_SQL),
    "pending_partitions": (ingest.pending_partitions, ingest_sql.PENDING_PARTITIONS_SQL),
    "fetch_outcomes": (ingest.fetch_outcomes, ingest_sql.FETCH_OUTCOMES_SQL),
    "land_files": (ingest.land_files, ingest_sql.LAND_FILES_SQL),
    "changed_partitions": (ingest.changed_partitions, ingest_sql.CHANGED_PARTITIONS_SQL),
    "reload_scope": (ingest.reload_scope, ingest_sql.RELOAD_SCOPE_SQL),
    "incremental_ingest": (ingest.incremental_ingest, ingest_sql.INCREMENTAL_INGEST_SQL),
    "landing_inventory": (ingest.landing_inventory, ingest_sql.LANDING_INVENTORY_SQL),
    "match_files": (ingest.match_files, ingest_sql.MATCH_FILES_SQL),
    "path_metadata_hive": (ingest.path_metadata_hive, ingest_sql.PATH_METADATA_HIVE_SQL),
    "path_metadata_filename": (ingest.path_metadata_filename, ingest_sql.PATH_METADATA_FILENAME_SQL),
    "skip_unlabelled_files": (ingest.skip_unlabelled_files, ingest_sql.SKIP_UNLABELLED_FILES_SQL),
    "skip_corrupt_files": (ingest.skip_corrupt_files, ingest_sql.SKIP_CORRUPT_FILES_SQL),
}


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, tables, con, name):
    job, sql = JOBS[name]
    check(job(spark, tables), con, sql)


@pytest.mark.parametrize("name", ["silver_trips", "repeated_raw_rows", "ingest_manifest", "incremental_ingest"])
def test_odd_tables_match_statement(spark, name):
    from inputs import data_dir

    odd = f"{data_dir()}/odd"
    job, sql = JOBS[name]
    check(job(spark, odd), duck(odd), sql)
