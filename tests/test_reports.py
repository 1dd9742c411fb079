"""Reports on a few trips made up for the tests, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.operators import quality, reports


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def test_peak_counts_every_day_a_trip_touches(spark):
    trips = [
        ("yellow", at(1, 9), at(1, 10)),
        ("yellow", at(1, 9, 30), at(1, 11)),
        ("yellow", at(1, 10), at(1, 10, 30)),    # begins as the first ends: still two at once
        ("yellow", at(1, 23), at(2, 0)),         # ends at midnight: not on the second
        ("yellow", at(3, 22), at(6, 1)),         # passes through the fourth and fifth
        ("yellow", at(6, 0, 30), at(6, 0, 40)),
        ("green", at(1, 23), at(2, 1)),
        ("green", at(1, 23), at(2, 1)),          # repeated
    ]
    found = reports.peak_trips_in_progress(spark.createDataFrame(
        trips, "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    assert {(r["taxi_type"], r["day"].day, r["peak_trips"], r["peak_at"]) for r in found.collect()} == {
        ("yellow", 1, 2, at(1, 9, 30)), ("yellow", 3, 1, at(3, 22)), ("yellow", 4, 1, at(4, 0)), ("yellow", 5, 1, at(5, 0)),
        ("yellow", 6, 2, at(6, 0, 30)), ("green", 1, 2, at(1, 23)), ("green", 2, 2, at(2, 0))}


def test_service_mix_shares_a_zone_month(spark):
    trips = [(161, "yellow", 1, 10.0), (161, "yellow", 1, None), (161, "yellow", 1, 5.0), (161, "green", 1, None), (161, "green", 2, 1.0),
             (None, "green", 1, 2.0)]
    found = reports.monthly_zone_service_mix(spark.createDataFrame(
        trips, "pickup_location_id long, taxi_type string, month long, total_amount double").withColumn("year", F.lit(2024)))
    assert {(r["pickup_location_id"], r["taxi_type"], r["month"]): (r["trips"], r["amount_total"], r["trip_share"])
            for r in found.collect()} == {(161, "yellow", 1): (3, 15.0, 0.75), (161, "green", 1): (1, None, 0.25),
                                          (161, "green", 2): (1, 1.0, 1.0), (None, "green", 1): (1, 2.0, 1.0)}


def test_latest_source_month_wins(spark):
    rows = [("a", 1.0, 2023, 12), ("a", 2.0, 2024, 1), ("a", 2.0, 2024, 1), ("b", None, 2023, 5)]
    found = quality.latest_trips(spark.createDataFrame(rows, "trip_id string, fare_amount double, year long, month long"))
    assert sorted(map(tuple, found.collect())) == [("a", 2.0, 2024, 1), ("b", None, 2023, 5)]


@pytest.fixture()
def small_warehouse(spark):
    """Every column holds 1, 2, 2 and null in the fact table, and 1 elsewhere."""
    columns = {t: {c} for t, c in quality.UNIQUE_KEYS}
    for column, dimension, key in quality.FACT_REFERENCES:
        columns["fact_trips"].add(column)
        columns.setdefault(dimension, set()).add(key)
    return lambda name: spark.createDataFrame([(v,) for v in ((1, 2, 2, None) if name == "fact_trips" else (1,))], "v long").select(
        *(F.col("v").alias(c) for c in columns[name]))


def test_warehouse_checks_count_failures(small_warehouse):
    found = {(r["check_type"], r["table_name"], r["column_name"]): r["failing"]
             for r in quality.warehouse_checks(small_warehouse).collect()}
    assert len(found) == 32
    assert found["unique", "fact_trips", "trip_id"] == 1 and found["unique", "dim_date", "date_id"] == 0
    for column, _, _ in quality.FACT_REFERENCES:
        assert found["relationship", "fact_trips", column] == 2 and found["not_null", "fact_trips", column] == 1
