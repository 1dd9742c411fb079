"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("yellow_trip_rows", "green_trip_rows", "text_trip_rows", "zone_lookup", "landed_objects",
          "ingest_requests", "remote_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalized(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int = 10) -> tuple[Counter, Counter]:
    a, b = normalized(spark_rows, digits), normalized(sql_rows, digits)
    return a - b, b - a


def check(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10, show: int = 5) -> None:
    cols = spark_df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    sql_rows = res.fetchall()
    only_spark, only_sql = diff(spark_rows, sql_rows, digits)
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_sql.values())} only in SQL "
        f"(of {len(spark_rows)} / {len(sql_rows)}):\n spark: {list(only_spark)[:show]}\n sql: {list(only_sql)[:show]}")
