"""Keep the fact and metrics tables current from streams of new rows.

Silver rows stream in as files; each micro-batch is joined to the static date
and time dimensions (broadcast, bounded by the calendar) and appended to the
fact table, partitioned by pickup date. Fact rows stream the same way into
the metrics table. The file sink records committed files in its own log, and
the checkpoint records consumed input files, so a restart neither drops nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.operators import warehouse as wh
from tripmart.streaming.standardize import ANY_AGE


def _run(writer, available_now: bool):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def fact_stream(spark: SparkSession, silver_path: str, files_per_batch: int = 100) -> DataFrame:
    silver = spark.readStream.schema(schemas.SILVER).option("maxFilesPerTrigger", files_per_batch)\
        .option("maxFileAge", ANY_AGE).parquet(silver_path)
    days = wh.calendar_days(schemas.CALENDAR_START, schemas.CALENDAR_END)
    return wh.fact_trips(silver, wh.dim_date(spark), wh.dim_time(spark), date_rows=days)


def run_fact_stream(spark: SparkSession, silver_path: str, fact_path: str, checkpoint: str,
                    available_now: bool = True, files_per_batch: int = 100):
    writer = (fact_stream(spark, silver_path, files_per_batch).writeStream.format("parquet")
              .option("path", fact_path).option("checkpointLocation", checkpoint)
              .partitionBy("pickup_date").outputMode("append"))
    return _run(writer, available_now)


def run_metrics_stream(spark: SparkSession, fact_path: str, metrics_path: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 100):
    fact = spark.readStream.schema(schemas.FACT).option("maxFilesPerTrigger", files_per_batch)\
        .option("maxFileAge", ANY_AGE).parquet(fact_path)
    writer = (wh.trip_metrics(fact).writeStream.format("parquet")
              .option("path", metrics_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stream's output table: only files its sink log committed."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
