"""Merging the small files of a daily table, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import types as T

from tripmart.sinks import compaction as C
from tripmart.sinks.tables import write_daily

SCHEMA = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("taxi_type", T.StringType()),
                       T.StructField("total_amount", T.DoubleType())])


class Stopped(Exception):
    pass


def appended(spark, path: str, times: int) -> Counter:
    """Appends of the same days; the first day comes in one of them only."""
    rows = Counter()
    for i in range(times):
        new = [(dt.datetime(2024, 5, d, i), "yellow", float(i)) for d in (2, 3)] + [(None, "green", 1.0)] * 2
        new += [(dt.datetime(2024, 5, 1), None, None)] if i == 0 else []
        write_daily(spark.createDataFrame(new, SCHEMA), path, "append", sort_cols=("taxi_type",))
        rows.update(new)
    return rows


def stored(spark, path: str) -> Counter:
    return Counter(tuple(r) for r in C.read_compacted(spark, path, SCHEMA).collect())


def files(spark, path: str) -> dict:
    return {r["pickup_day"] and r["pickup_day"].day: r["files"] for r in C.files_by_day(spark, path).collect()}


def test_each_day_ends_in_one_small_file(spark, scratch):
    path = f"{scratch}/a table"
    rows = appended(spark, path, 10)
    before = {r["file"] for r in C.daily_files(spark, path).where("day = '2024-05-01'").collect()}
    assert files(spark, path) == {1: 1, 2: 10, 3: 10, None: 10}
    assert C.compact_daily(spark, path, SCHEMA, sort_cols=("taxi_type",)) == 27
    assert files(spark, path) == {1: 1, 2: 1, 3: 1, None: 1} and stored(spark, path) == rows
    assert before == {r["file"] for r in C.daily_files(spark, path).where("day = '2024-05-01'").collect()}
    assert C.compact_daily(spark, path, SCHEMA, sort_cols=("taxi_type",)) == 0
    rows += appended(spark, path, 1)
    assert files(spark, path)[2] == 2 and stored(spark, path) == rows
    C.compact_daily(spark, path, SCHEMA, sort_cols=("taxi_type",))
    assert files(spark, path)[2] == 1 and stored(spark, path) == rows


def test_a_stopped_merge_counts_for_nothing(spark, scratch):
    rows = appended(spark, scratch, 3)

    def stop(run: str) -> None:
        raise Stopped

    with pytest.raises(Stopped):
        C.compact_daily(spark, scratch, SCHEMA, sort_cols=("taxi_type",), written=stop)
    assert files(spark, scratch)[2] == 3 and stored(spark, scratch) == rows
    C.compact_daily(spark, scratch, SCHEMA, sort_cols=("taxi_type",))
    assert files(spark, scratch)[2] == 1 and stored(spark, scratch) == rows


def test_files_of_the_target_size_stay(spark, scratch):
    rows = appended(spark, scratch, 6)
    sizes = [r["size"] for r in C.daily_files(spark, scratch).collect()]
    target = 2 * max(sizes)
    C.compact_daily(spark, scratch, SCHEMA, sort_cols=("taxi_type",), target=target)
    small = Counter(r["day"] for r in C.daily_files(spark, scratch).collect() if r["size"] < target)
    assert max(small.values()) == 1 and stored(spark, scratch) == rows
    assert C.compact_daily(spark, scratch, SCHEMA, sort_cols=("taxi_type",), target=min(sizes)) == 0


def test_rows_are_not_dealt_by_file_to_find_their_part(spark, scratch, capsys):
    appended(spark, f"{scratch}/table", 2)
    found = [(r["file"], r["address"], r["day"], 0) for r in C.daily_files(spark, f"{scratch}/table").collect()]
    plan = spark.createDataFrame(found, "_file string, _address string, _day string, part long")
    rows = C._with_part(C._read_files(spark, [f[0] for f in found], SCHEMA), plan)
    assert rows.count() == 9
    capsys.readouterr()
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
