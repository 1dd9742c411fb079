"""Releases of the warehouse: months taken in, loads that stop between tables, and what readers see meanwhile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tripmart import schemas
from tripmart.operators import warehouse as wh
from tripmart.plans.releases import TABLES, ReleasedWarehouse
from tripmart.plans.warehouse import standardized_rows
from tripmart.workspace import read_table

OCTOBER = "(year = 2024 and month = 10)"


class Stopped(Exception):
    """Stands for a cluster that is lost in the middle of a load."""


def stop_after(table):
    def finished(name):
        if name == table:
            raise Stopped(name)
    return finished


@pytest.fixture(scope="module")
def trips(spark, tables, tmp_path_factory):
    """Some of the standardized trips, stored once; code 77 is paid in October only."""
    path = str(tmp_path_factory.mktemp("trips") / "standardized")
    rows = standardized_rows(spark, tables).where(F.crc32(F.col("total_amount").cast("string").cast("binary")) % 16 == 0)
    rare = F.expr(f"{OCTOBER} and payment_type = 2")
    rows.withColumn("payment_type", F.when(rare, 77).otherwise(F.col("payment_type")).cast("long")).write.parquet(path)
    return spark.read.parquet(path)


def contents(warehouse):
    return {t: normalized(warehouse.read(t).collect()) for t in TABLES}


def test_month_taken_in_after_a_stop_equals_a_refresh(spark, tables, trips, tmp_path):
    zones = read_table(spark, tables, "zone_lookup")
    whole = ReleasedWarehouse(spark, f"{tmp_path}/whole")
    whole.refresh("all", trips, zones)
    wanted = contents(whole)
    assert wanted["silver_trips"] == normalized(wh.silver_trips(trips).collect())

    monthly = ReleasedWarehouse(spark, f"{tmp_path}/monthly")
    monthly.refresh("first", trips.where(f"not {OCTOBER}"), zones)
    before = contents(monthly)
    arriving = trips.where(OCTOBER)
    with pytest.raises(Stopped):
        monthly.add_month("october", 2024, 10, arriving, stop_after("silver_trips"))
    assert contents(monthly) == before
    built = []
    monthly.add_month("october", 2024, 10, arriving, built.append)
    assert built == ["dim_payments", "dim_rate_types", "fact_trips", "trip_metrics"]
    assert contents(monthly) == wanted != before
    assert any(r["payment_id"] == 77 for r in monthly.read("dim_payments").collect())

    # Again under the same name: nothing happens. A new delivery replaces the old one.
    monthly.add_month("october", 2024, 10, arriving, built.append)
    assert len(built) == 4
    monthly.add_month("october-again", 2024, 10, arriving)
    assert contents(monthly) == wanted
    days = monthly.trips_added("october-again")
    totals = days.agg(F.sum("trips_before"), F.sum("trips_added")).first()
    assert tuple(totals) == (sum(before["fact_trips"].values()), wh.silver_trips(arriving).count())


def test_stopped_refresh_keeps_the_old_tables(spark, tables, trips, tmp_path):
    zones = read_table(spark, tables, "zone_lookup")
    warehouse = ReleasedWarehouse(spark, f"{tmp_path}/warehouse")
    with pytest.raises(LookupError):
        warehouse.read("fact_trips")
    few = trips.where("month = 3")
    warehouse.refresh("march", few, zones)
    old = {r["table_name"]: r["row_count"] for r in warehouse.row_counts().collect()}
    more = trips.where("month in (3, 4)")
    for table in ("silver_trips", "fact_trips"):
        with pytest.raises(Stopped):
            warehouse.refresh("spring", more, zones, stop_after(table))
        assert {r["table_name"]: r["row_count"] for r in warehouse.row_counts().collect()} == old
    warehouse.refresh("spring", more, zones)
    new = {r["table_name"]: r["row_count"] for r in warehouse.row_counts().collect()}
    assert set(new) == set(schemas.WAREHOUSE_TABLES) and new["fact_trips"] == wh.silver_trips(more).count() > old["fact_trips"]


def test_months_that_cant_be_taken_in(spark, tables, trips, tmp_path):
    warehouse = ReleasedWarehouse(spark, f"{tmp_path}/warehouse")
    with pytest.raises(LookupError):
        warehouse.add_month("october", 2024, 10, trips)
    warehouse.refresh("march", trips.where("month = 3 and year = 2024"), read_table(spark, tables, "zone_lookup"))
    with pytest.raises(ValueError, match="2024-03"):
        warehouse.add_month("march-again", 2024, 3, trips)
    with pytest.raises(ValueError, match="name"):
        warehouse.add_month("../x", 2024, 4, trips)
    warehouse.add_month("empty", 2031, 1, trips.limit(0))
    assert warehouse.read("fact_trips").count() == wh.silver_trips(trips.where("month = 3 and year = 2024")).count()
