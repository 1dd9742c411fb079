"""Lines that many documents repeat: suspected with Bloom filters, confirmed exactly, kept in one document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripmart.llm.seen_twice import FILTER_BITS, seen_twice, suspected
from tripmart.llm.text import as_bytes, small_batches, whole_text


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _long_keys(text: bytes, least: int) -> list[bytes]:
    """The distinct keys of the text's lines with at least so many characters."""
    keys = {_key(line) for line in text.split(b"\n") if len(line) >= least}
    return [k for k in keys if len(k) >= least and (k.isascii() or len(k.decode()) >= least)]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every document without the lines that ``min_docs`` documents share.

    A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters found in at least ``min_docs`` documents
    lose their lines everywhere but in the document with the largest id that holds them.
    Returns ``id``, ``n_lines`` before dropping, ``n_dropped`` and the kept ``text``.

    Only lines that the twice-seen filter suspects are shuffled, to be counted exactly.
    Documents are rows: rows that repeat an id count one by one, and all keep a line
    that their id keeps. A null text is one empty line. A null id never keeps a line
    that another id holds.
    """
    rows = as_bytes(whole_text(docs, id_col, text_col))
    id_type = rows.schema["id"].dataType

    def hashes_of(batch):
        for text in batch.column("text"):
            yield _hashes(_long_keys(text.as_py(), min_chars))

    twice = rows.sparkSession.sparkContext.broadcast(seen_twice(rows.select("text"), hashes_of, filter_bits))

    def suspects(batches):
        for batch in small_batches(batches):
            at, found = [], []
            for i, text in enumerate(batch.column("text")):
                keys = _long_keys(text.as_py(), min_chars)
                for j in np.flatnonzero(suspected(twice.value, _hashes(keys))):
                    at.append(i)
                    found.append(keys[j])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())),
                                              pa.array(found, pa.binary())], ["id", "key"])

    lines = rows.mapInArrow(suspects, StructType([StructField("id", id_type)]).add("key", "binary"))
    repeated = (lines.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keep_id"))
                .filter(F.col("docs") >= min_docs).select("key", "keep_id"))
    drops = (lines.join(repeated, "key").filter(~F.col("id").eqNullSafe(F.col("keep_id")))
             .groupBy(F.col("id").alias("drop_id")).agg(F.collect_set("key").alias("keys")).hint("shuffle_hash"))

    def clean(batches):
        for batch in small_batches(batches):
            n_lines, n_dropped, texts = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                lines = text.split(b"\n")
                gone = set(keys or ())
                kept = [x for x in lines if _key(x) not in gone] if gone else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_lines, pa.int64()),
                                              pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
                                             ["id", "n_lines", "n_dropped", "text"])

    out = StructType([StructField("id", id_type), StructField("n_lines", LongType()),
                      StructField("n_dropped", LongType()), StructField("text", StringType())])
    return (rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")), "left").select("id", "text", "keys")
            .mapInArrow(clean, out))
