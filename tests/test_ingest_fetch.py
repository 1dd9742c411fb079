"""Ingest against a local folder standing in for the public source (file:// URLs).

The source files and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tripmart.plans.ingest import ingest_and_load


def source_file(folder: str, name: str, n: int) -> None:
    pick = [dt.datetime(2024, 2, 1, 8) + dt.timedelta(hours=i) for i in range(n)]
    table = pa.table({
        "VendorID": pa.array([1] * n, pa.int32()),
        "tpep_pickup_datetime": pa.array(pick, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([p + dt.timedelta(minutes=9) for p in pick], pa.timestamp("us")),
        "passenger_count": [1.0] * n, "trip_distance": [1.2] * n, "fare_amount": [9.0] * n,
        "total_amount": [11.0] * n,
    })
    pq.write_table(table, os.path.join(folder, name))


def requests(spark, bodies):
    rows = [(i + 1, dt.datetime(2024, 3, 15, 12), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body string")


def test_report_covers_damaged_empty_and_missing_files(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    source_file(str(source), "yellow_tripdata_2024-01.parquet", 3)
    # Made up: a saved web page and an empty file in place of trip files.
    (source / "yellow_tripdata_2023-02.parquet").write_text("<html>not here</html>")
    (source / "yellow_tripdata_2024-02.parquet").write_bytes(b"")
    wanted = requests(spark, [json.dumps({"taxi_types": ["yellow"], "years": [2023, 2024], "months": [1, 2]})] * 2)
    args = str(tmp_path / "zone"), str(tmp_path / "table"), str(tmp_path / "state"), f"file://{source}/"
    for _ in range(2):
        rows = {(r["year"], r["month"]): r for r in ingest_and_load(spark, wanted, *args).collect()}
        assert {k: (r["status"], r["size_bytes"], r["table_rows"]) for k, r in rows.items()} == {
            (2024, 1): ("loaded", os.path.getsize(source / "yellow_tripdata_2024-01.parquet"), 3),
            (2023, 2): ("unreadable", 21, 0), (2024, 2): ("unreadable", 0, 0), (2023, 1): ("not_found", None, 0)}
        whole = (source / "yellow_tripdata_2024-01.parquet").read_bytes()
        assert rows[2024, 1]["sha256"] == hashlib.sha256(whole).hexdigest()
        assert rows[2024, 2]["sha256"] == hashlib.sha256(b"").hexdigest() and rows[2023, 1]["landing_key"] is None


def test_report_when_nothing_was_found(spark, tmp_path):
    wanted = requests(spark, [json.dumps({"years": [2024], "months": [1], "taxi_types": ["yellow"]})])
    os.makedirs(f"{tmp_path}/source")
    args = f"{tmp_path}/zone", f"{tmp_path}/table", f"{tmp_path}/state", f"file://{tmp_path}/source/"
    rows = ingest_and_load(spark, wanted, *args).collect()
    assert [(r["year"], r["month"], r["status"], r["landing_key"], r["size_bytes"], r["table_rows"]) for r in rows] == [
        (2024, 1, "not_found", None, None, 0)]
