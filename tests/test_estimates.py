"""Approximate reports, the fare model and the request replay, checked against brute force."""

from __future__ import annotations

import bisect
import statistics
from collections import defaultdict

from pyspark.sql import functions as F
from tripmart.plans import reports, warehouse


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = q * n
    slack = max(0.01 * n, 1)
    return got in values and (lo - slack <= target <= hi + slack)


def test_fare_quantiles_within_rank_error(spark, tables):
    fact = warehouse.fact_rows(spark, tables).select("pickup_location_id", "fare_amount").collect()
    by_zone = defaultdict(list)
    for r in fact:
        by_zone[r[0]].append(r[1])
    for r in reports.approx_fare_quantiles_by_zone(spark, tables).collect():
        values = by_zone[r["pickup_location_id"]]
        assert r["trips"] == len(values)
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            assert _rank_ok(values, q, r[col]), (r["pickup_location_id"], q)


def test_duration_quantiles_within_rank_error(spark, tables):
    fact = warehouse.fact_rows(spark, tables).select("taxi_type_id", "pickup_time_id", "trip_duration_minutes")
    groups = defaultdict(list)
    for t, h, d in fact.collect():
        groups[(t, h - 2001)].append(d)
    for r in reports.approx_duration_quantiles_by_hour(spark, tables).collect():
        values = groups[(r["taxi_type_id"], r["hour"])]
        assert r["trips"] == len(values)
        assert _rank_ok(values, 0.5, r["duration_p50"]) and _rank_ok(values, 0.95, r["duration_p95"])


def test_distinct_keys_per_day_within_error(spark, tables):
    exact = {r[0]: r[1] for r in warehouse.fact_rows(spark, tables).groupBy("pickup_date")
             .agg(F.count_distinct("trip_id")).collect()}
    for r in reports.approx_distinct_trips_per_day(spark, tables).collect():
        true = exact[r["pickup_date"]]
        bound = 2 if true < 100 else 0.05 * true
        assert abs(r["distinct_trip_ids"] - true) <= bound


def test_heavy_zones_cover_every_one_percent_zone(spark, tables):
    fact = warehouse.fact_rows(spark, tables)
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("pickup_location_id").count().collect()}
    got = {r[0]: r[1] for r in reports.heavy_pickup_zones(spark, tables).collect()}
    assert {z for z, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[z] >= 0.005 * n and abs(c - exact[z]) <= 0.005 * n for z, c in got.items())
