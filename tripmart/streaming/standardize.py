"""Standardize trip files continuously as they land.

The landing folder is read as a stream of file names (Spark's file stream
source keeps the set of processed files in its checkpoint, so every file is
handled once, files added later to old months included). Each micro-batch
reads its new files' footers, groups them by exact layout, conforms them and
writes its rows to its own ``batch_id=`` folder: a batch that runs again after
a failure overwrites its own output, so the table holds every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions import paths as fp
from tripmart.operators import standardize as st
from tripmart.sources import files as src

BATCH_COLUMN = "batch_id"
#: A century: files are read however long before the newest one they were written.
ANY_AGE = "36500d"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_root).select("path")
    return stream.select(F.col("path").alias("uri"), fp.relative_path(F.col("path"), landing_root).alias("path"))


def standardize_batch(landing_root: str, out_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = src.loadable(src.landed_files_of(batch))
        flagged = src.flagged_from_files(spark, landing_root, files)
        if flagged is None:
            return
        rows = st.standard_columns(st.kept_rows(flagged))
        rows.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return handle


def run_standardize_stream(spark: SparkSession, landing_root: str, out_path: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Process every file landed so far (``available_now``) or keep running; returns the query."""
    writer = (landing_file_stream(spark, landing_root, files_per_batch).writeStream
              .foreachBatch(standardize_batch(landing_root, out_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    schema = T.StructType(list(schemas.STANDARDIZED.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    return spark.read.schema(schema).parquet(out_path).select(*schemas.STANDARDIZED.fieldNames())
