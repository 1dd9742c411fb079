"""Merges the small files that repeated appends leave in a daily table.

Merged files get folders of their own beside the table's, and a list of the files that they replace is written last. Readers
follow the finished lists, so they find the rows either where they were or merged, never both. A merge that stopped leaves
no list and counts for nothing. Stored files are never touched: those replaced can be removed by hand, once
everyone reads the table through :func:`read_compacted`. Appends go on as before, but not during a merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tripmart.sinks.tables import DAY_COLUMN, one_listing_task_per_core
from tripmart.workspace import names_in, path_exists

TARGET_BYTES = 128 << 20
MERGED, REPLACED = "_merged", "_replaced"


def _finished(spark: SparkSession, path: str) -> list[str]:
    return [name for name in names_in(spark, f"{path}/{REPLACED}") if path_exists(spark, f"{path}/{REPLACED}/{name}/_SUCCESS")]


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    # The day's folder name tells days apart, also the one without a day.
    with one_listing_task_per_core(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    return files.select(F.col("path").alias("file"), F.col("_metadata.file_path").alias("address"), F.col("length").alias("size"),
                        F.regexp_extract("path", f"/{DAY_COLUMN}=([^/]+)/", 1).alias("day"))


def daily_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that hold the table's rows now: ``file``, ``size`` in bytes and ``day``, the name of the day's folder.

    ``address`` is the file's path as its rows tell it, with special characters encoded.
    """
    path = path.rstrip("/")
    files, runs = _listed(spark, path), _finished(spark, path)
    for run in runs:
        files = files.union(_listed(spark, f"{path}/{MERGED}/{run}"))
    if runs:
        replaced = spark.read.schema("replaced string").parquet(*(f"{path}/{REPLACED}/{run}" for run in runs))
        files = files.join(replaced, F.col("file") == F.col("replaced"), "left_anti")
    return files


def _read_files(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    # Given as single files, they bring no columns from their folders' names.
    with one_listing_task_per_core(spark):
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*files)


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows, each once, whatever was merged."""
    files = [r["file"] for r in daily_files(spark, path).select("file").collect()]
    return _read_files(spark, files, schema) if files else spark.createDataFrame([], schema)


def _groups_to_merge(files: DataFrame, target: int) -> DataFrame:
    """Small files with the ``part`` of their day that they merge into; each part gets about ``target`` bytes, from two files or more."""
    before = Window.partitionBy("day").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / target)
    parts = files.where(F.col("size") < target).withColumn("part", part)
    return parts.withColumn("together", F.count(F.lit(1)).over(Window.partitionBy("day", "part"))).where("together > 1").drop("together")


def _with_part(small: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of small files with the ``part`` that their file merges into.

    The plan has one row a file and goes to every task, so the rows aren't dealt by file, where a large file's would meet in one task.
    """
    rows = small.withColumn("_from", F.col("_metadata.file_path"))
    return rows.join(F.broadcast(plan), F.col("_from") == F.col("_address")).drop("_from", "_file", "_address", "_day")


def compact_daily(spark: SparkSession, path: str, schema: T.StructType, ts_col: str = "pickup_datetime",
                  sort_cols: tuple[str, ...] = ("taxi_type", "year", "month", "pickup_datetime"), target: int = TARGET_BYTES,
                  written: Callable[[str], None] | None = None) -> int:
    """Merge files smaller than ``target`` bytes until each day has at most one; returns how many files were merged away.

    Only the small files of days with several are read. Merged files can come out smaller than the sum of their
    parts, so passes repeat until nothing is left to merge; each leaves fewer files. ``written`` is told
    the name of each pass when its files are there but don't count yet.
    """
    path, gone = path.rstrip("/"), 0
    while True:
        chosen = [tuple(r) for r in _groups_to_merge(daily_files(spark, path), target).select("file", "address", "day", "part").collect()]
        if not chosen:
            return gone
        run = f"run={uuid.uuid4().hex}"
        plan = spark.createDataFrame(chosen, "_file string, _address string, _day string, part long")
        small = _read_files(spark, [c[0] for c in chosen], schema)
        merged = len({c[2:] for c in chosen})
        (_with_part(small, plan).withColumn(DAY_COLUMN, F.to_date(ts_col)).repartition(merged, DAY_COLUMN, "part")
         .sortWithinPartitions(DAY_COLUMN, "part", *sort_cols)
         .write.partitionBy(DAY_COLUMN, "part").parquet(f"{path}/{MERGED}/{run}"))
        if _read_files(spark, [f"{path}/{MERGED}/{run}"], schema).count() != small.count():
            raise RuntimeError(f"{run} of {path} doesn't hold the rows of the files it merges; it won't count")
        if written:
            written(run)
        plan.select(F.col("_file").alias("replaced")).coalesce(1).write.parquet(f"{path}/{REPLACED}/{run}")
        gone += len(chosen) - merged


def files_by_day(spark: SparkSession, path: str) -> DataFrame:
    """``files`` of every day of the table; the day is null for rows without a time."""
    return daily_files(spark, path).groupBy(F.expr("try_cast(day AS date)").alias(DAY_COLUMN)).agg(F.count(F.lit(1)).alias("files"))


def compact_and_report(spark: SparkSession, path: str, schema: T.StructType, target: int = TARGET_BYTES) -> DataFrame:
    """Compact a table of trips, then tell each day's rows, the sum of their totals, and its files before and after."""
    # One row a day; kept here, since the files change below.
    before = spark.createDataFrame([tuple(r) for r in files_by_day(spark, path).collect()], f"{DAY_COLUMN} date, files_before long")
    compact_daily(spark, path, schema, target=target)
    days = (read_compacted(spark, path, schema).groupBy(F.to_date("pickup_datetime").alias(DAY_COLUMN))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("amount_total")))
    after = files_by_day(spark, path).withColumnRenamed("files", "files_after")
    for counts in (before, after):
        counted = counts.withColumnRenamed(DAY_COLUMN, "_day")
        days = days.join(counted, F.col(DAY_COLUMN).eqNullSafe(F.col("_day")), "left").drop("_day")
    return days
