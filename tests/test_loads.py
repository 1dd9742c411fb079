"""Loads from a small landing zone the tests build: mixed layouts, odd files, reloads and restarts.

All trip values below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tripmart import schemas
from tripmart.sinks import tables as sink
from tripmart.sources import files as src
from tripmart.streaming.standardize import read_stream_output, run_standardize_stream

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def yellow(n: int, vendor_type=pa.int32(), start=T0, passengers=None) -> pa.Table:
    pick = [start + dt.timedelta(hours=i) for i in range(n)]
    return pa.table({
        "VendorID": pa.array([1 + i % 2 for i in range(n)], vendor_type),
        "tpep_pickup_datetime": pa.array(pick, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=12) for p in pick], pa.timestamp("us")),
        "passenger_count": pa.array(passengers or [1.0] * n, pa.float64()),
        "trip_distance": pa.array([2.5] * n, pa.float64()),
        "RatecodeID": pa.array([1.0] * n, pa.float64()),
        "PULocationID": pa.array([161] * n, pa.int32()),
        "DOLocationID": pa.array([7] * n, pa.int32()),
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([12.5] * n, pa.float64()),
        "extra": pa.array([0.5] * n, pa.float64()),
        "tip_amount": pa.array([2.0] * n, pa.float64()),
        "total_amount": pa.array([15.0 + i for i in range(n)], pa.float64()),
        "unused_note": pa.array([None] * n, pa.string()),
    })


def text_rows() -> pa.Table:
    return pa.table({
        "VendorID": ["2", "1.0", "x"],
        "lpep_pickup_datetime": ["2024-03-05 10:00:00", "2024-03-05T10:00:00+02:00", "bad"],
        "lpep_dropoff_datetime": ["2024-03-05 10:20:00", "2024-03-05T10:30:00+02:00", None],
        "passenger_count": [" 2 ", "inf", "1"],
        "trip_distance": ["1_000", "3.5", "NaN"],
        "fare_amount": ["20", "1e1", "abc"],
        "total_amount": ["25", "12", ""],
    })


def write(root: str, rel: str, table: pa.Table) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "zone")
    write(root, "landing/taxi_type=yellow/year=2024/month=01/yellow_tripdata_2024-01.parquet", yellow(5))
    write(root, "landing/taxi_type=yellow/year=2024/month=02/yellow_tripdata_2024-02.parquet",
          yellow(4, pa.float64(), T0 + dt.timedelta(days=31), passengers=[1.0, float("inf"), 2.0, 1.0]))
    write(root, "landing/adhoc/green_tripdata_2024-03.parquet", text_rows())
    write(root, "landing/misc/trips.parquet", yellow(3))
    write(root, "landing/taxi_type=yellow/year=2024/month=03/empty.parquet", yellow(0))
    os.makedirs(os.path.join(root, "landing/taxi_type=yellow/year=2024/month=04"), exist_ok=True)
    with open(os.path.join(root, "landing/taxi_type=yellow/year=2024/month=04/broken.parquet"), "wb") as f:
        f.write(b"<html>not a parquet file</html>")  # made up: a saved error page
    return root


def test_file_metadata(spark, landing):
    files = {f.path: f for f in src.landed_files(spark, landing)}
    assert len(files) == 6
    assert files["landing/misc/trips.parquet"].labelled is False
    assert files["landing/taxi_type=yellow/year=2024/month=04/broken.parquet"].readable is False
    assert files["landing/adhoc/green_tripdata_2024-03.parquet"].taxi_type == "green"
    assert files["landing/taxi_type=yellow/year=2024/month=03/empty.parquet"].row_count == 0


def test_stream_restart_processes_each_file_once(spark, landing, tmp_path):
    out = str(tmp_path / "stream_out")
    checkpoint = str(tmp_path / "stream_cp")
    run_standardize_stream(spark, landing, out, checkpoint)
    assert read_stream_output(spark, out).count() == 10
    write(landing, "landing/taxi_type=yellow/year=2024/month=01/yellow_tripdata_2024-01-late.parquet", yellow(2))
    run_standardize_stream(spark, landing, out, checkpoint)
    assert read_stream_output(spark, out).count() == 12
    old = "landing/taxi_type=yellow/year=2024/month=01/yellow_tripdata_2024-01-old.parquet"
    write(landing, old, yellow(3))
    os.utime(f"{landing}/{old}", (1.6e9, 1.6e9))  # years before the files already read
    run_standardize_stream(spark, landing, out, checkpoint)
    assert read_stream_output(spark, out).count() == 15


def damage(path, row_group, column):
    """Overwrite the pages of one column in one row group, for the test."""
    found = pq.ParquetFile(path).metadata.row_group(row_group).column(column)
    times = os.stat(path).st_atime_ns, os.stat(path).st_mtime_ns
    with open(path, "r+b") as file:
        file.seek(found.dictionary_page_offset or found.data_page_offset)
        file.write(b"\xff" * found.total_compressed_size)
    os.utime(path, ns=times)


def test_each_file_is_decoded_once(spark, landing):
    path = "landing/taxi_type=yellow/year=2024/month=01/yellow_tripdata_2024-01.parquet"
    assert {f.path: f for f in src.landed_files(spark, landing)}[path].readable
    # The same size and time: the file isn't looked at again, so its damage goes unseen.
    damage(f"{landing}/{path}", 0, 1)
    write(landing, "landing/taxi_type=yellow/year=2024/month=05/yellow_tripdata_2024-05.parquet", yellow(1))
    files = {f.path: f for f in src.landed_files(spark, landing)}
    assert files[path].readable and len(files) == 7
    assert spark.read.parquet(f"{landing}/_checked_files").count() == 7
    os.utime(f"{landing}/{path}")
    assert not {f.path: f for f in src.landed_files(spark, landing)}[path].readable


def test_reject_scan_pushes_infinity_filter_to_parquet(spark, landing):
    files = [f for f in src.loadable(src.landed_files(spark, landing)) if f.taxi_type == "yellow"]
    raw = src.read_raw_groups(spark, landing, files)[0]
    from tripmart.operators import standardize as st

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        raw.where(st.may_hold_infinity(raw, src.PATH_COL)).explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "In(passenger_count, [-Infinity,Infinity])" in pushed[0]


def test_reading_a_daily_table_lists_its_folders_with_one_task_per_core(spark, tmp_path):
    days = spark.range(60).selectExpr("timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(id) pickup_datetime", "id")
    table, sc = str(tmp_path / "daily"), spark.sparkContext
    sink.write_daily(days, table, "append", sort_cols=())
    sc.setJobGroup("reading-days", "")
    try:
        assert len(sink.read_daily(spark, table, days.schema).columns) == 2
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("reading-days")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= sc.defaultParallelism
