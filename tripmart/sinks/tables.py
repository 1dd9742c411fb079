"""Table writers with the layouts the warehouse uses.

* daily tables are partitioned by the day of a timestamp through a helper
  date column, rebalanced first so each day lands in few files while a busy
  day is still split across tasks;
* source-month tables are partitioned by the path label (taxi_type, year,
  month) and reloaded one (taxi_type, year) at a time, so a reload replaces
  exactly the months it covers, including months that became empty;
* plain tables are replaced in full.

Readers apply the table schema so partition values keep their types.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_COLUMN = "pickup_day"
#: An overwrite replaces the whole table, whatever the session says about partitions.
WHOLE = ("partitionOverwriteMode", "static")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """While files are looked up; Spark's own setting gives each of a table's thousands of small files or folders a task."""
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def _layout(df: DataFrame, part_col: str, sort_cols: Sequence[str]) -> DataFrame:
    # Rebalancing on the partition column sends each day to few tasks (few
    # files per folder) while adaptive execution splits a skewed day and
    # merges small ones; unlike range partitioning it needs no sampling pass.
    return df.hint("rebalance", part_col).sortWithinPartitions(part_col, *sort_cols)


def write_daily(df: DataFrame, path: str, mode: str, ts_col: str = "pickup_datetime",
                sort_cols: Sequence[str] = ("taxi_type", "year", "month", "pickup_datetime")) -> None:
    """Write partitioned by the day of ``ts_col``; a null timestamp lands in the null-day folder."""
    dated = df.withColumn(DAY_COLUMN, F.to_date(F.col(ts_col)))
    (_layout(dated, DAY_COLUMN, sort_cols).write.mode(mode).option(*WHOLE).partitionBy(DAY_COLUMN).parquet(path))


def read_daily(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(DAY_COLUMN, T.DateType(), True)])
    with one_listing_task_per_core(spark):
        return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def read_loads(spark: SparkSession, path: str, loads: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows of a table's ``load=`` folders, partitioned by day or not."""
    full = T.StructType([*schema.fields, T.StructField(DAY_COLUMN, T.DateType()), T.StructField("load", T.StringType())])
    with one_listing_task_per_core(spark):
        return (spark.read.schema(full).option("basePath", path).parquet(*(f"{path}/load={name}" for name in loads))
                .select(*schema.fieldNames(), "load"))


def write_partitioned(df: DataFrame, path: str, part_col: str, sort_cols: Sequence[str] = (),
                      mode: str = "overwrite", aligned: bool = False) -> None:
    """Write partitioned by ``part_col``.

    ``aligned`` says the input is already laid out by that column (read from a
    table partitioned the same way), so each task holds few partition values and
    the rows are only sorted locally, with no shuffle.
    """
    laid_out = df.sortWithinPartitions(part_col, *sort_cols) if aligned else _layout(df, part_col, sort_cols)
    laid_out.write.mode(mode).option(*WHOLE).partitionBy(part_col).parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with one_listing_task_per_core(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def replace_small_table(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Replace a dimension-sized table with one ordered file."""
    out = df.coalesce(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").parquet(path)


def pair_path(path: str, taxi_type: str, year: int) -> str:
    return f"{path.rstrip('/')}/taxi_type={taxi_type}/year={year}"


def replace_source_years(df: DataFrame, path: str, pairs: Iterable[tuple[str, int]],
                         sort_cols: Sequence[str] = ("pickup_datetime",)) -> None:
    """Replace every month of each (taxi_type, year) with the rows of ``df``.

    Each pair is overwritten as a whole folder, so months that no longer have
    rows disappear and months of other pairs are never touched. Rows of pairs
    not listed are ignored.
    """
    for taxi_type, year in pairs:
        part = df.where((F.col("taxi_type") == taxi_type) & (F.col("year") == year)).drop("taxi_type", "year")
        (_layout(part, "month", sort_cols)
         .write.mode("overwrite").option(*WHOLE).partitionBy("month").parquet(pair_path(path, taxi_type, year)))


def read_source_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table laid out as taxi_type=/year=/month= folders."""
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*schema.fieldNames()))
