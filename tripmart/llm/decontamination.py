"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window occurs in a document only if its rarest word does, so that one word is all
that needs joining; its place in the window gives the only possible start, which must
leave room for the whole window. What passes these bounds is compared word by word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import ascii_lower, whole_text

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows are broadcast in blocks of at most about so many bytes.
BLOCK_BYTES = 64 << 20


def _words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z."""
    return F.array_remove(F.split(ascii_lower(text), NOT_A_WORD), "")


def _windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Each distinct window of the items' words, with the items that hold it."""
    words = whole_text(items, item_col, text_col).select("id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = words.select("id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("id").alias("items"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    An item's passages are its windows of ``window`` consecutive words; a shorter item is
    one window. Returns per document ``id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), and ``items`` (sorted ids, as strings, of the items with occurrences).

    The documents are scanned once per block of windows; blocks are bounded in bytes, so
    a benchmark of any size is matched whole. Null texts have no words, and an item
    without words matches nothing. Items with a null id can hit words, but aren't listed.
    Rows that repeat a document id share their hits.
    """
    spark = docs.sparkSession
    windows = _windows(items, item_col, item_text_col, window)
    texts = whole_text(docs, id_col, text_col).select("id", _words(F.col("text")).alias("words"))

    size = windows.agg(F.sum(F.lit(64) + 24 * F.size("window") + F.octet_length(F.concat_ws(" ", "window"))
                             + 16 * F.size("items"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    block = lambda i: windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)

    found = []
    for i in range(blocks):
        vocabulary = block(i).select(F.explode("window").alias("word")).distinct()
        in_docs = texts.select(F.explode_outer("words").alias("word")).select(F.xxhash64("word").alias("token"))
        counts = (in_docs.join(F.broadcast(vocabulary.select(F.xxhash64("word").alias("token")).distinct()), "token")
                  .groupBy("token").agg(F.count(F.lit(1)).alias("times")))
        by_rarity = (block(i).select("window", "items", F.posexplode("window").alias("offset", "word"))
                     .withColumn("token", F.xxhash64("word")).join(counts, "token")
                     .groupBy("window", "items")
                     .agg(F.min(F.struct("times", "token", "offset")).alias("rarest"), F.count(F.lit(1)).alias("present")))
        prefixes = (by_rarity.filter(F.col("present") == F.size("window"))
                    .select("window", "items", "rarest.token", "rarest.offset"))
        placed = (texts.select("id", "words", F.posexplode_outer("words").alias("at", "word"))
                  .select("id", "words", F.xxhash64("word").alias("token"), "at"))
        start, length = F.col("at") - F.col("offset"), F.size("window")
        fits = (start >= 0) & (start + length <= F.size("words"))
        same = F.when(fits, F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
        prefixes = prefixes.withColumnRenamed("token", "prefix")
        found.append(placed.join(F.broadcast(prefixes), (F.col("token") == F.col("prefix")) & same)
                     .select("id", start.alias("start"), (start + length).alias("end"), "items"))

    hits = (reduce(DataFrame.unionAll, found).groupBy(F.col("id").alias("hit_id"))
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("items").alias("items")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end")),
        lambda done: done["n"])
    hits = hits.select("hit_id", covered.cast("long").alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("items").cast("array<string>"))).alias("items"))
    return (texts.select("id", F.size("words").cast("long").alias("n_words"))
            .join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
