"""Exact duplicates: rows grouped by a 128-bit content hash, with the bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import ascii_lower, whole_text


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 normalize: Callable[[Column], Column] = ascii_lower,
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalized text. ``keep`` is "smallest" or "largest" id.

    Grouping by the hash and the text itself compares whole texts wherever hashes are
    equal, so colliding texts form groups of their own. Copies collapse before the
    shuffle, so a text that fills a third of the table costs one row per task. Rows find
    their group again by the hash and the SHA-256.

    A null text equals an empty one. Null ids stay only in groups without any other id.
    Rows that repeat the kept id and its text all stay: nothing tells them apart.
    """
    rows = whole_text(docs, id_col, text_col).select("id", normalize(F.col("text")).alias("text"))
    rows = rows.withColumn("hash", content_hash(F.col("text")))
    chosen = {"smallest": F.min, "largest": F.max}[keep]("id")
    groups = (rows.groupBy("hash", "text").agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    marked = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return marked.join(groups, ["hash", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
