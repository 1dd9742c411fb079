"""Report jobs over the warehouse, each reading the raw trip tables of a folder.

The fact rows are derived from the raw trip tables in the same plan (silver
filter, keys, broadcast dimension lookups), so each report is one Spark job
whose only shuffle is its own aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.operators import drift, vehicles
from tripmart.operators import quality as q
from tripmart.operators import reports as r
from tripmart.operators import warehouse as wh
from tripmart.plans.warehouse import (
    fact_rows,
    silver_rows,
    standardized_rows,
    standardized_with_source,
    warehouse_for,
    zone_dimension,
)
from tripmart.workspace import read_table

DAYS = wh.calendar_days(schemas.CALENDAR_START, schemas.CALENDAR_END)


def star_trips(spark: SparkSession, folder: str) -> DataFrame:
    return r.star_trips(fact_rows(spark, folder), wh.dim_date(spark), wh.dim_time(spark),
                        zone_dimension(spark, folder), date_rows=DAYS)


def trips_by_zone_day(spark: SparkSession, folder: str) -> DataFrame:
    return r.trips_by_zone_day(fact_rows(spark, folder))


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return r.hourly_demand(fact_rows(spark, folder), wh.dim_date(spark), wh.dim_time(spark), DAYS)


def payment_mix_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return r.payment_mix_by_service(fact_rows(spark, folder))


def tip_bins_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return r.tip_bins_by_payment(fact_rows(spark, folder))


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    return r.zone_pair_flows(fact_rows(spark, folder))


def top_zone_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return r.top_zone_pairs(r.zone_pair_flows(fact_rows(spark, folder)), zone_dimension(spark, folder), k)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return r.daily_revenue(fact_rows(spark, folder))


def borough_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return r.borough_month_summary(fact_rows(spark, folder), zone_dimension(spark, folder))


def rate_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return r.rate_type_summary(fact_rows(spark, folder))


def approx_distinct_trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_distinct_trips_per_day(fact_rows(spark, folder))


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_fare_quantiles_by_zone(fact_rows(spark, folder))


def approx_duration_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return r.approx_duration_quantiles_by_hour(fact_rows(spark, folder))


def heavy_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return r.heavy_pickup_zones(fact_rows(spark, folder))


def invalid_trip_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return q.invalid_trip_reasons(standardized_rows(spark, folder))


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.repeated_raw_rows(standardized_with_source(spark, folder))


def shared_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    return q.shared_trip_ids(silver_rows(spark, folder))


def late_arriving_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.late_arriving_trips(standardized_rows(spark, folder))


def outside_calendar_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.outside_calendar_trips(fact_rows(spark, folder))


def unmapped_location_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.unmapped_location_trips(fact_rows(spark, folder), zone_dimension(spark, folder))


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return q.zone_lookup_conflicts(read_table(spark, folder, "zone_lookup"))


def implausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.implausible_trips(fact_rows(spark, folder))


def monthly_zone_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    return r.monthly_zone_service_mix(wh.silver_trips(standardized_rows(spark, folder), carried=("year", "month")))


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    return r.peak_trips_in_progress(silver_rows(spark, folder))


def empty_vehicle_moves(spark: SparkSession, folder: str) -> DataFrame:
    return vehicles.empty_vehicle_moves(silver_rows(spark, folder))


def source_month_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.source_month_drift(standardized_rows(spark, folder))


def warehouse_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then check its keys and references."""
    warehouse = warehouse_for(spark, folder)
    warehouse.refresh(standardized_rows(spark, folder), read_table(spark, folder, "zone_lookup"))
    return q.warehouse_checks(warehouse.read)
