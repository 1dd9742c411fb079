"""The demand forecast beats last week's trips and never looks at the month it forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans.demand import daily_counts, fit_demand, forecast_demand, month_start, zone_days
from tripmart.plans.warehouse import silver_rows

OCTOBER = dt.date(2024, 10, 1)


def test_month_start():
    assert [month_start(dt.date(2024, 2, 29), n) for n in (-14, -2, 0, 10, 11)] == [
        dt.date(2022, 12, 1), dt.date(2023, 12, 1), dt.date(2024, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1)]


def test_features_of_a_zone(spark):
    """Made-up counts: zone 1 has one trip on each of the last 14 days before October, zone 2 only trips in October."""
    rows = [(1, OCTOBER - dt.timedelta(days=n), 1) for n in range(1, 15)] + [(1, OCTOBER, 5), (2, OCTOBER, 9)]
    days = zone_days(spark.createDataFrame(rows, "zone long, day date, trips long"), OCTOBER)
    found = {r["day"]: r for r in days.withColumns({c: F.round(F.exp(c) - 0.05, 6) for c in ("last_7", "last_28", "weekday_4")}).collect()}
    assert len(found) == 31 and {r["zone"] for r in found.values()} == {1}
    assert found[OCTOBER]["trips"] == 5 and found[OCTOBER + dt.timedelta(days=1)]["trips"] == 0
    assert [found[OCTOBER][c] for c in ("last_7", "last_28", "weekday_4")] == [1.0, 0.5, 0.5]


def test_forecast_beats_last_week_and_ignores_its_own_month(spark, tables, tmp_path):
    silver = silver_rows(spark, tables)
    rows = forecast_demand(silver, OCTOBER, f"{tmp_path}/a").collect()
    assert len({(r["pickup_location_id"], r["pickup_date"]) for r in rows}) == len(rows) > 0
    assert all(r["predicted_trips"] >= 0 for r in rows)
    last_week = {(r["zone"], r["day"].weekday()): r["trips"] for r in daily_counts(silver).where(
        F.col("day").between(OCTOBER - dt.timedelta(days=7), OCTOBER - dt.timedelta(days=1))).collect()}
    error = lambda guess: sum((r["trips"] - guess(r)) ** 2 for r in rows)
    usual = lambda r: last_week.get((r["pickup_location_id"], r["pickup_date"].weekday()), 0)
    assert error(lambda r: r["predicted_trips"]) < 0.81 * error(usual)

    earlier = silver.where(F.col("pickup_datetime") < F.lit("2024-10-01").cast("timestamp_ntz"))
    blind = {tuple(r)[:2]: r["predicted_trips"] for r in forecast_demand(earlier, OCTOBER, f"{tmp_path}/b").collect()}
    assert {tuple(r)[:2]: round(r["predicted_trips"], 6) for r in rows} == {k: round(v, 6) for k, v in blind.items()}


def test_nothing_to_learn_from(spark, tmp_path):
    counts = spark.createDataFrame([(1, dt.date(2024, 9, 20), 3)], "zone long, day date, trips long")
    assert fit_demand(counts.where("trips > 3"), OCTOBER) is None
