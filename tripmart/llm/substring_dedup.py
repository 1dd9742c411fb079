"""Passages that repeat text which stands earlier in the corpus, found by an index of windows of words.

The index is spread over the cluster by the windows' hashes and tells which document holds each
window first. Every window start of a document is looked up, and what windows with an earlier
first place cover is a repeated passage, however long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.seen_twice import FILTER_BITS, seen_twice, suspected
from tripmart.llm.shingles import MULTIPLIERS, runs, word_hashes
from tripmart.llm.text import as_bytes, small_batches, whole_text

ANCHOR_WORDS = 8
#: Rows without an id take places at the end of the order, this many.
LAST, NAMELESS = (1 << 63) - 1, 1 << 48


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of the phrases in it: equal windows have equal anchors."""
    width = min(ANCHOR_WORDS, window)
    phrases, n = runs(hashes, width), hashes.size - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    least = phrases[:n].copy()
    for i in range(1, window - width + 1):
        np.minimum(least, phrases[i:i + n], out=least)
    return least


def _first_starts(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two hashes of every window, 128 bits together, and where its words first start in the same document."""
    one, two = (runs(hashes, window, m) for m in MULTIPLIERS)
    _, first, same = np.unique(one, return_index=True, return_inverse=True)
    return one, two, first[same]


def _covered(starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges)[:-1] > 0


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                           filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus.

    Words are separated by ASCII white space. A word goes if a window of ``window``
    consecutive words covers it whose words also start earlier: in a document with a
    smaller id, or further ahead in the same one. Windows are judged on the input.
    Returns ``id``, ``n_words``, ``n_removed``, the removed ``spans`` (first and last word,
    end exclusive) and the kept words as ``text``, joined by one space.

    Windows without a phrase that two documents share aren't shuffled. Of the others, each
    document sends its distinct ones, and only learns where it holds the first of all.

    Ids are whole numbers. Rows that share an id aren't compared with each other, only with other ids and
    within themselves. Rows without an id come after all others, in the order of a hash of their text; equal texts
    among them count as one. Null, empty and short texts have no window and stay.
    """
    nameless = F.lit(LAST) - F.pmod(F.xxhash64("text"), F.lit(NAMELESS))
    rows = as_bytes(whole_text(docs, id_col, text_col)).withColumn("at", F.coalesce(F.col("id").cast("long"), nameless))

    def anchors_of(batch):
        for text in batch.column("text"):
            yield np.unique(_anchors(word_hashes(text.as_py().split()), window))

    shared = rows.sparkSession.sparkContext.broadcast(seen_twice(rows.select("text"), anchors_of, filter_bits))

    def windows(batches):
        for batch in small_batches(batches):
            for at, text in zip(batch.column("at"), batch.column("text"), strict=True):
                hashes = word_hashes(text.as_py().split())
                if hashes.size < window:
                    continue
                one, two, first = _first_starts(hashes, window)
                starts = np.flatnonzero((first == np.arange(first.size)) & suspected(shared.value, _anchors(hashes, window)))
                if starts.size:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one[starts].view(np.int64)), pa.array(two[starts].view(np.int64)),
                         pa.array(np.full(starts.size, at.as_py()))], ["one", "two", "at"])

    index = (rows.select("at", "text").mapInArrow(windows, "one long, two long, at long")
             .groupBy("one", "two").agg(F.min("at").alias("first_at")))
    firsts = index.groupBy("first_at").agg(F.collect_list("one").alias("firsts")).hint("shuffle_hash")

    def parse(batches):
        for batch in small_batches(batches):
            out = {"id": batch.column("id"), "n_words": [], "n_removed": [], "spans": [], "text": []}
            for text, own in zip(batch.column("text"), batch.column("firsts"), strict=True):
                words = text.as_py().split()
                gone = np.zeros(len(words), bool)
                if len(words) >= window:
                    hashes = word_hashes(words)
                    one, _, first = _first_starts(hashes, window)
                    new = ~suspected(shared.value, _anchors(hashes, window))
                    if own.is_valid:
                        new |= np.isin(one.view(np.int64), own.values.to_numpy())
                    repeats = np.flatnonzero(~new[first] | (first < np.arange(first.size)))
                    gone = _covered(repeats, window, len(words))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                out["n_words"].append(len(words))
                out["n_removed"].append(int(gone.sum()))
                out["spans"].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                out["text"].append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode())
            types = [batch.column("id").type, pa.int64(), pa.int64(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) if isinstance(v, list) else v
                                              for v, t in zip(out.values(), types, strict=True)], list(out))

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(firsts, F.col("at") == F.col("first_at"), "left").select("id", "text", "firsts")
            .mapInArrow(parse, f"id {kind}, n_words long, n_removed long, "
                               "spans array<struct<start: long, end: long>>, text string"))
