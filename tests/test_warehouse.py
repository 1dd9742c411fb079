"""Star-schema rules on hand-made trips, laws between the tables, and plan shape."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import standardize as st
from tripmart.operators import warehouse as wh
from tripmart.plans import warehouse
from tripmart.workspace import read_table

STD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STANDARDIZED.fields)


def std_rows(spark, rows):
    """Standardized trips made up for the test: (pickup, dropoff, passengers, distance, fare, tip)."""
    full = [(1, p, d, n, dist, None, None, fare, 0.0, tip, 10.0, 1, 2, None, "yellow", 2024, 1)
            for p, d, n, dist, fare, tip in rows]
    return spark.createDataFrame(full, STD_DDL)


def test_validity_filter_drops_each_bad_case(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    later = t0 + dt.timedelta(minutes=5)
    rows = [
        (t0, later, 1, 1.0, 10.0, 1.0),            # kept
        (t0, later, 0, 1.0, 10.0, 1.0),            # no passengers
        (t0, later, None, 1.0, 10.0, 1.0),
        (t0, later, 1, 1.0, 0.0, 1.0),             # no fare
        (t0, later, 1, 1.0, -3.0, 1.0),
        (t0, later, 1, 1.0, float("nan"), 1.0),
        (t0, later, 1, 0.0, 10.0, 1.0),            # no distance
        (t0, later, 1, float("nan"), 10.0, 1.0),
        (t0, t0, 1, 1.0, 10.0, 1.0),               # dropoff not after pickup
        (later, t0, 1, 1.0, 10.0, 1.0),
        (None, later, 1, 1.0, 10.0, 1.0),
    ]
    silver = wh.silver_trips(std_rows(spark, rows))
    assert silver.count() == 1
    row = silver.first()
    assert row["rate_code_id"] == 99 and row["payment_type"] == 0 and row["trip_duration_minutes"] == 5.0


def test_repeated_trips_stay_repeated(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    row = (t0, t0 + dt.timedelta(minutes=3), 1, 1.0, 10.0, 1.0)
    silver = wh.silver_trips(std_rows(spark, [row, row]))
    ids = [r["trip_id"] for r in silver.collect()]
    assert len(ids) == 2 and ids[0] == ids[1]


def test_date_and_hour_keys(spark):
    rows = [
        (dt.datetime(2010, 1, 1, 8), dt.datetime(2010, 1, 1, 9), 1, 1.0, 10.0, 1.0),
        (dt.datetime(2024, 1, 1, 23, 59, 50), dt.datetime(2024, 1, 2, 0, 30, 49), 1, 1.0, 10.0, 1.0),
        (dt.datetime(2030, 12, 31, 1), dt.datetime(2030, 12, 31, 2), 1, 1.0, 10.0, 1.0),
        (dt.datetime(2009, 12, 31, 1), dt.datetime(2009, 12, 31, 2), 1, 1.0, 10.0, 1.0),
    ]
    fact = warehouse.fact_from_silver(spark, wh.silver_trips(std_rows(spark, rows)))
    got = sorted((r["pickup_date"], r["pickup_date_id"], r["dropoff_date_id"], r["pickup_time_id"],
                  r["dropoff_time_id"]) for r in fact.collect())
    assert got == [
        (dt.date(2009, 12, 31), None, None, 2002, 2003),
        (dt.date(2010, 1, 1), 1001, 1001, 2009, 2010),
        (dt.date(2024, 1, 1), 6114, 6115, 2024, 2001),
        (dt.date(2030, 12, 31), 8670, 8670, 2002, 2003),
    ]


def test_dimensions(spark):
    dates = wh.dim_date(spark)
    assert dates.count() == 7670
    first = dates.orderBy("full_date").first()
    assert (first["date_id"], first["quarter"], first["day_of_week"], first["day_category"]) == (
        1001, "Q1", "Friday", "Weekday")
    sunday = dates.where(F.col("full_date") == dt.date(2024, 1, 7)).first()
    assert (sunday["day_of_week"], sunday["day_category"]) == ("Sunday", "Weekend")
    times = {r["hour"]: (r["time_id"], r["time_value"]) for r in wh.dim_time(spark).collect()}
    assert times[0] == (2001, "00:00:00") and times[23] == (2024, "23:00:00") and len(times) == 24
    assert sorted(tuple(r) for r in wh.dim_taxi_types(spark).collect()) == [(1, "Green Taxi"), (2, "Yellow Taxi")]


def test_silver_fact_metrics_counts_agree(spark, tables):
    silver = warehouse.silver_rows(spark, tables)
    fact = warehouse.fact_from_silver(spark, silver)
    assert silver.count() == fact.count() == wh.trip_metrics(fact).count()


def test_keys_do_not_depend_on_session_zone_or_partitions(spark, tables):
    base = sorted(r["trip_id"] for r in warehouse.silver_rows(spark, tables).select("trip_id").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(r["trip_id"] for r in warehouse.silver_rows(spark, tables).select("trip_id").collect())
        days = sorted(tuple(r) for r in warehouse.fact_rows(spark, tables).select("pickup_date", "pickup_time_id")
                      .collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
    assert days == sorted(tuple(r) for r in warehouse.fact_rows(spark, tables).select("pickup_date", "pickup_time_id")
                          .collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(warehouse.silver_rows(spark, tables))
    assert "unused_note" not in plan and "store_and_fwd_flag" not in plan and "congestion_surcharge" not in plan


def test_warehouse_refresh_replaces_tables(spark, tables):
    first = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_refresh(spark, tables).collect()}
    second = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_refresh(spark, tables).collect()}
    assert first == second
    assert first["silver_trips"] == first["fact_trips"] == first["trip_metrics"]
    assert (first["dim_date"], first["dim_time"], first["dim_taxi_types"]) == (7670, 24, 2)
    wh_ = warehouse.warehouse_for(spark, tables)
    assert wh_.read("fact_trips").count() == first["fact_trips"]


def test_refresh_writes_fact_from_stored_silver_without_shuffle(spark, tables):
    store = warehouse.warehouse_for(spark, tables)
    store.write("silver_trips", warehouse.silver_rows(spark, tables))
    fact = wh.fact_trips(store.read("silver_trips"), wh.dim_date(spark), wh.dim_time(spark), date_rows=7670)
    plan = _plan(fact.sortWithinPartitions("pickup_date"))
    assert "ShuffleExchange" not in plan.replace("BroadcastExchange", "")


def test_silver_code_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    pickup = "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, id)"
    spark.range(9).selectExpr(
        "cast(id as int) VendorID", f"{pickup} tpep_pickup_datetime", f"{pickup} + interval 9 minutes tpep_dropoff_datetime",
        *(f"cast(id as double) {c}" for c in ("passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "tip_amount", "total_amount")),
        *(f"cast(id as int) {c}" for c in ("PULocationID", "DOLocationID")), "id payment_type",
        "concat('taxi_type=yellow/year=2024/month=01/', id) source_file").write.parquet(f"{tmp_path}/rows.parquet")
    wh.silver_trips(st.standardize(read_table(spark, str(tmp_path), "rows"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_labels_are_looked_up_by_file_not_searched_in_every_row(spark, tmp_path, capsys):
    """Rows of two labelled files and an unlabelled one, made up for the test."""
    path = "element_at(array('taxi_type=yellow/year=2024/month=01/a', 'taxi_type=green/year=2023/month=12/b', 'misc/c'), cast(id % 3 as int) + 1)"
    for name in warehouse.TRIP_TABLES:
        spark.range(9).selectExpr("id VendorID", f"{path} source_file").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = warehouse.standardized_rows(spark, str(tmp_path)).where("year = 2024 or month = 12")
    rows.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "regexp" not in plan
    found = {tuple(r) for r in rows.groupBy("taxi_type", "year", "month").count().collect()}
    assert found == {("yellow", 2024, 1, 9), ("green", 2023, 12, 9)}
