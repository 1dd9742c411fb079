"""Column expressions on hand-made values, each checked against a value worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import parsing, paths, trips


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_integer_text_truncates_toward_zero(spark):
    values = ["3.7", "-3.7", " 4 ", "1e3", "", "abc", "NaN", None, "1_000", "1d", "1.2e+01", "N/A", "--", "null"]
    df = one_col(spark, values, "string")
    value, infinite = parsing.integer_parts(F.col("v"), T.StringType())
    got = [tuple(r) for r in df.select("v", value, infinite).collect()]
    expected = {"3.7": 3, "-3.7": -3, " 4 ": 4, "1e3": 1000, "": None, "abc": None, "NaN": None, None: None,
                "1_000": 1000, "1d": None, "1.2e+01": 12, "N/A": None, "--": None, "null": None}
    assert {v: n for v, n, _ in got} == expected
    assert not any(flag for _, _, flag in got)


@pytest.mark.parametrize("text", ["inf", "Infinity", "-inf", "INF", " +infinity "])
def test_infinite_integer_text_is_flagged(spark, text):
    value, infinite = parsing.integer_parts(F.col("v"), T.StringType())
    row = one_col(spark, [text], "string").select(value.alias("n"), infinite.alias("inf")).first()
    assert row["n"] is None and row["inf"] is True


def test_double_column_keeps_nan_and_infinity(spark):
    df = one_col(spark, [float("nan"), float("inf"), 2.5, None], "double")
    got = [r[0] for r in df.select(parsing.as_double(F.col("v"), T.DoubleType())).collect()]
    assert math.isnan(got[0]) and got[1] == float("inf") and got[2] == 2.5 and got[3] is None


def test_infinite_double_in_integer_column_rejects(spark):
    df = one_col(spark, [float("inf"), float("nan"), 3.9], "double")
    value, infinite = parsing.integer_parts(F.col("v"), T.DoubleType())
    assert [tuple(r) for r in df.select(value, infinite).collect()] == [(None, True), (None, False), (3, False)]


def test_timestamp_text(spark):
    values = {
        "2024-05-28 08:24:42.000000-05:00": dt.datetime(2024, 5, 28, 13, 24, 42),
        "2024-05-21T14:37:10+02:00": dt.datetime(2024, 5, 21, 12, 37, 10),
        "2024-05-02T08:37:24.726984Z": dt.datetime(2024, 5, 2, 8, 37, 24, 726984),
        "2024-05-09 11:35:16.773104": dt.datetime(2024, 5, 9, 11, 35, 16, 773104),
        "2024-01-05": dt.datetime(2024, 1, 5),
        "not a time": None,
        "": None,
        "2024-02-30 10:00:00": None,
        "31/12/2023 23:10": None,
        "2024": None,
    }
    df = one_col(spark, list(values), "string")
    got = dict(tuple(r) for r in df.select("v", parsing.timestamp_from_text(F.col("v"))).collect())
    assert got == values


def test_timestamp_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2024-03-10 02:30:00", "2024-03-10T02:30:00Z"], "string")
        got = [r[0] for r in df.select(parsing.timestamp_from_text(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30)]


@pytest.mark.parametrize("seconds,minutes,label", [
    (20, 0, "short"), (599, 9, "short"), (600, 10, "medium"), (30 * 60 + 59, 30, "medium"), (31 * 60, 31, "long"),
])
def test_duration_truncates_to_whole_minutes(spark, seconds, minutes, label):
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=seconds))], "a timestamp_ntz, b timestamp_ntz")
    d = trips.trip_duration_minutes(F.col("a"), F.col("b"))
    row = df.select(d.alias("d"), trips.duration_bin(d).alias("bin")).first()
    assert row["d"] == float(minutes) and row["bin"] == label


@pytest.mark.parametrize("fn,cases", [
    (trips.distance_bin, {1.99: "0-2 miles", 2.0: "2-5 miles", 5.0: "2-5 miles", 5.01: "5+ miles"}),
    (trips.fare_bin, {9.99: "low", 10.0: "medium", 30.0: "medium", 30.01: "high"}),
    (trips.tip_bin, {0.0: "no tip", 0.01: "low", 2.0: "low", 2.01: "standard", 5.0: "standard", 5.01: "generous",
                     0.005: "generous", 2.005: "generous", -1.0: "generous", None: "generous"}),
])
def test_bins(spark, fn, cases):
    df = one_col(spark, list(cases), "double")
    assert dict(tuple(r) for r in df.select("v", fn(F.col("v"))).collect()) == cases


def test_tip_ratio(spark):
    rows = [(2.0, 10.0, 0.2), (1.0, 8.0, 0.13), (None, 10.0, None), (1.0, 0.0, None), (1.0, -5.0, None),
            (0.0, 4.0, 0.0)]
    df = spark.createDataFrame([r[:2] for r in rows], "tip double, fare double")
    got = [r[0] for r in df.select(trips.tip_ratio(F.col("tip"), F.col("fare"))).collect()]
    assert got == [r[2] for r in rows]


def test_day_parts(spark):
    expected = {0: "Midnight", 4: "Midnight", 5: "Morning", 11: "Morning", 12: "Afternoon", 16: "Afternoon",
                17: "Evening", 20: "Evening", 21: "Night", 23: "Night"}
    df = one_col(spark, list(expected), "bigint")
    assert dict(tuple(r) for r in df.select("v", trips.day_part(F.col("v"))).collect()) == expected


def test_code_labels(spark):
    df = one_col(spark, [None, 0, 1, 5, 7, 99], "bigint")
    pay = [r[0] for r in df.select(trips.payment_label(F.col("v"))).collect()]
    rate = [r[0] for r in df.select(trips.rate_label(F.col("v"))).collect()]
    assert pay == ["Unknown", "Unknown", "Credit card", "Unknown", "Other", "Other"]
    assert rate == ["Unknown", "Unknown", "Standard rate", "Negotiated fare", "Other", "Other"]


@pytest.mark.parametrize("value,text", [
    (12.0, "12"), (12.5, "12.5"), (1e7, "10000000"), (1.5e-5, "0.000015"), (0.001, "0.001"), (100.0, "100"),
    (123456789.123, "123456789.123"), (99566097.45, "99566097.45"), (0.00025, "0.00025"), (-0.0, "-0"),
    (float("nan"), "nan"), (float("inf"), "inf"),
])
def test_double_text(spark, value, text):
    assert one_col(spark, [value], "double").select(trips.double_text(F.col("v"))).first()[0] == text


def test_double_text_of_any_size(spark):
    """Shortest digits that read back as the same number, without an exponent, from tiny to 1e25."""
    draw = random.Random(2)
    values = [draw.choice([-1, 1]) * draw.random() * 10.0 ** draw.randint(-12, 25) for _ in range(3000)]
    values += [2.3235174907713238e17, 6.56e22, 1e7, 12345678.5, 1e-3, 9.99e-4, 2e23, 1.5e300]
    rows = one_col(spark, values, "double").select("v", trips.double_text(F.col("v"))).collect()
    shortest = lambda v: format(Decimal(repr(v)).normalize(), "f")
    assert all(float(text) == v and "E" not in text for v, text in rows)
    assert [(v, text) for v, text in rows if text != shortest(v) and abs(v) < 1e17] == []
    assert all(len(text) == len(shortest(v)) and text.rstrip("0")[:-1] == shortest(v).rstrip("0")[:-1] for v, text in rows)



def test_timestamp_key_text(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 50)
    values = [base, base.replace(microsecond=120000), base.replace(microsecond=123456), base.replace(microsecond=5)]
    got = [r[0] for r in one_col(spark, values, "timestamp_ntz").select(trips.timestamp_text(F.col("v"))).collect()]
    assert got == ["2024-01-01 00:00:50+00", "2024-01-01 00:00:50.120+00", "2024-01-01 00:00:50.123456+00",
                   "2024-01-01 00:00:50.000005+00"]


def test_trip_key_vectors(spark):
    rows = [(1, 12.0), (None, 12.5)]
    df = spark.createDataFrame(
        [(v, dt.datetime(2024, 1, 1, 0, 0, 50), dt.datetime(2024, 1, 1, 0, 10, 49), 1, 2, t) for v, t in rows],
        "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "pickup_location_id bigint, dropoff_location_id bigint, total_amount double")
    got = [r["trip_id"] for r in trips.with_trip_id(df).collect()]
    texts = ["1-2024-01-01 00:00:50+00-2024-01-01 00:10:49+00-1-2-12",
             "_dbt_utils_surrogate_key_null_-2024-01-01 00:00:50+00-2024-01-01 00:10:49+00-1-2-12.5"]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]
    assert got == ["8be0601e45404802a39d149306857739", "d55d7ac62051f8b26a52bbcd3ab84d09"]


def test_path_labels(spark):
    cases = {
        "landing/taxi_type=green/year=2024/month=3/yellow_tripdata_2023-01.parquet": ("green", 2024, 3),
        "x/my_green_tripdata_2024-03.parquet": ("my_green", 2024, 3),
        "landing/taxi_type=yellow/year=2024/month=13/f.parquet": ("yellow", 2024, 13),
        "x/trips.parquet": (None, None, None),
    }
    df = one_col(spark, list(cases), "string")
    got = {r[0]: tuple(r[1:]) for r in df.select("v", *paths.path_label(F.col("v"))).collect()}
    assert got == cases


def test_glob_and_prefixes(spark):
    df = one_col(spark, ["landing/taxi_type=a/year=2024/month=01/f.parquet", "landing/x.parquet", "a/b/"], "string")
    got = [tuple(r) for r in df.select(paths.matches_glob(F.col("v"), "landing/taxi_type=*/year=*/month=*/*.parquet"),
                                       paths.directory_prefixes(F.col("v"))).collect()]
    assert got[0] == (True, ["landing/", "landing/taxi_type=a/", "landing/taxi_type=a/year=2024/",
                             "landing/taxi_type=a/year=2024/month=01/"])
    assert got[1] == (False, ["landing/"])
    assert got[2] == (False, ["a/", "a/b/"])


def test_nanosecond_integers_become_microsecond_timestamps(spark):
    df = one_col(spark, [1704067250123456789, None], "bigint")
    got = [r[0] for r in df.select(parsing.as_timestamp(F.col("v"), T.LongType())).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 50, 123456), None]
