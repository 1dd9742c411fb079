"""Column rules and Arrow helpers that the text operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.workspace import scratch_root

#: The column that tells rows apart whose ids are null or repeated.
ROW_KEY = "_row_key"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def whole_text(docs: DataFrame, id_col: str, text_col: str, others: dict[str, str] | None = None) -> DataFrame:
    """The columns an operator reads, as ``id`` and ``text``; a null text counts as empty.

    ``others`` gives further columns with the names they get.
    """
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       *(docs[c].alias(name) for c, name in (others or {}).items()))


def as_bytes(rows: DataFrame) -> DataFrame:
    """``text`` as UTF-8 bytes, whose ``split``, ``strip`` and ``lower`` know ASCII only."""
    return rows.withColumn("text", F.col("text").cast("binary"))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own each, which stays the same when a task runs again.

    Rows read from Parquet files are told apart by their file and their place in it. Others are stored with a
    number in the checkpoint folder.
    """
    try:
        return docs.select("*", F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias(ROW_KEY))
    except AnalysisException:
        path = f"{scratch_root(docs.sparkSession)}/rows-{uuid.uuid4().hex}"
        docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
        return docs.sparkSession.read.parquet(path)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in the one column of ``dropped``, without their keys."""
    gone = dropped.toDF("_gone").hint("shuffle_hash")
    return rows.join(gone, rows[ROW_KEY] == gone["_gone"], "left_anti").drop(ROW_KEY)


def one_of_each(rows: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """The row with the smallest id of each group, without its key; a null id stays only where the group has no other.

    ``groups`` has two columns: the key of every row, and what the rows of its group share.
    """
    named = groups.toDF("_key", "_group").join(rows.select(ROW_KEY, F.col(id_col).alias("_id")), F.col("_key") == F.col(ROW_KEY))
    first = (named.groupBy("_group").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_first"))
             .select(F.col("_first._key").alias("_kept")).hint("shuffle_hash"))
    return rows.join(first, rows[ROW_KEY] == first["_kept"], "left_semi").drop(ROW_KEY)
