"""Near duplicates: BagMinHash signatures, banding, and a check of the real overlap."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.bag_minhash import signatures, weighted_jaccard
from tripmart.llm.components import connected_groups
from tripmart.llm.hot_keys import join_groups
from tripmart.llm.shingles import MULTIPLIERS, runs, shingles
from tripmart.llm.text import as_bytes, small_batches, whole_text
from tripmart.workspace import scratch_root

#: A pair of similarity 0.8 shares a whole band with a chance of 0.999.
BANDS, BAND_ROWS = 40, 8
#: Texts of a bucket that its leader doesn't link are compared in blocks of about so many, first by how many runs fall to each bin.
BLOCK, BINS = 256, 256


def _bag(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(shingles(text, width), return_counts=True)


def _sign(width: int):
    """Of every text with words: a digest that equal bags share, and a hash for each band of its signature."""
    def sign(batches):
        for batch in small_batches(batches, 1024):
            bags = [_bag(text.as_py(), width) for text in batch.column("text")]
            full = [i for i, (elements, _) in enumerate(bags) if elements.size]
            if not full:
                continue
            sizes = [bags[i][0].size for i in full]
            element, weight = (np.concatenate([bags[i][k] for i in full]) for k in (0, 1))
            drawn = signatures(np.repeat(np.arange(len(full)), sizes), element, weight, len(full), BANDS * BAND_ROWS)
            bands = runs(drawn.ravel(), BAND_ROWS)[::BAND_ROWS].reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
            starts = np.cumsum([0, *sizes[:-1]])
            sums = [np.add.reduceat(((element ^ (element >> np.uint64(31))) * m) * weight.astype(np.uint64), starts)
                    for m in MULTIPLIERS]
            sums[1] ^= np.add.reduceat((element >> np.uint64(17)) * MULTIPLIERS[1] * weight.astype(np.uint64), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(full)), pa.array([row.tobytes() for row in np.stack(sums, axis=1)], pa.binary()),
                 pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))], ["id", "bag", "bands"])
    return sign


def _count(width: int):
    """How many runs of each text fall to each bin."""
    def count(batches):
        for batch in small_batches(batches):
            bins = [np.bincount((shingles(text.as_py(), width) % np.uint64(BINS)).astype(np.int64), minlength=BINS) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([b.astype(np.uint32).tobytes() for b in bins], pa.binary())],
                                             ["id", "counts"])
    return count


def _may_overlap(similarity: float):
    """The pairs from two blocks, or within one, whose bins don't rule out that their bags overlap enough.

    Two bags share at most what their bins share, so no such pair is missed.
    """
    def compare(rows: pa.Table) -> pa.Table:
        ids, labels = rows["id"].combine_chunks(), rows["class_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        own, one, two = (rows[c].to_numpy() for c in ("own", "one", "two"))
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32).reshape(-1, BINS).astype(np.int64)
        sizes, places = counts.sum(axis=1), np.arange(own.size)
        a, b = [], []
        for i in np.flatnonzero(own == one):
            others = np.flatnonzero((own == two) & (labels != labels[i]) & ((one != two) | (places > i)))
            shared = np.minimum(counts[others], counts[i]).sum(axis=1)
            near = others[shared * (1 + similarity) >= similarity * (sizes[others] + sizes[i]) - 1e-6]
            a.append(np.full(near.size, i)), b.append(near)
        return pa.table({"id": ids.take(pa.array(np.concatenate(a or [places[:0]]))), "leader": ids.take(pa.array(np.concatenate(b or [places[:0]])))})
    return compare


def _overlapping(width: int, similarity: float):
    """The pairs whose bags overlap enough."""
    def check(batches):
        last, bag = None, None
        for batch in small_batches(batches):
            a, b, near = [], [], []
            for row in zip(*(batch.column(c) for c in ("a", "b", "text_a", "text_b")), strict=True):
                left, right, text_a, text_b = (x.as_py() for x in row)
                if text_b != last:
                    last, bag = text_b, _bag(text_b, width)
                share = weighted_jaccard(_bag(text_a, width), bag)
                if share >= similarity:
                    a.append(left), b.append(right), near.append(share)
            kind = batch.column("a").type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind), pa.array(near, pa.float64())],
                                             ["a", "b", "similarity"])
    return check


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                similarity: float = 0.8) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if the bags of their runs of ``width`` words have a weighted
    Jaccard similarity of at least ``similarity``; words are split at ASCII white space, A-Z
    lower-cased. Groups are the connected documents. Returns one row per input row: ``id``
    and ``class_id``, the smallest id of the group; a document without links is its own.

    Documents with equal bags are one text from the start. In each bucket of a band, texts are compared with the text
    that leads the bucket: the one that shares most buckets with others, as an original does with its copies. Each text
    first meets the best of its leaders, then those of its leaders that are still in other groups. Last, all pairs that share
    a bucket and are still in different groups are compared. Counts of runs by bins rule out most of these pairs without their
    texts, so a large group of copies costs a few rows per text, not a row per pair. A link can be missed only where its two
    texts share no band.

    Texts without words are no one's duplicates. A text shorter than a run is one run. Rows with a null id get the group
    of texts equal to theirs, or null. Rows with the same id are one document, which is linked by any of its texts.
    """
    spark, folder = docs.sparkSession, f"{scratch_root(docs.sparkSession)}/near-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = as_bytes(whole_text(docs, id_col, text_col))
    kind = rows.schema["id"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_sign(width), f"id {kind}, bag binary, bands array<long>"), "signed")
    same = stored(signed.groupBy("bag").agg(F.min("id").alias("text_id"), F.count(F.lit(1)).alias("n_docs")), "same")
    groups = join_groups(signed.select("id", "bag"), same, "bag", "n_docs", "id").select("id", "text_id")
    first = same.select("bag", F.col("text_id").alias("id"))
    bucketed = stored(signed.join(first, ["id", "bag"]).select("id", F.explode("bands").alias("bucket")), "bucketed")
    sizes = stored(bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "sizes")
    crowded = stored(join_groups(bucketed, sizes, "bucket", "n", "id"), "crowded")
    ranked = stored(crowded.join(crowded.groupBy("id").agg(F.sum("n").alias("score")), "id"), "ranked")
    wanted = ranked.select(F.col("id").alias("wanted")).distinct().hint("shuffle_hash")
    texts = stored(rows.join(wanted, F.col("id") == F.col("wanted")).select("id", "text"), "texts")
    classes = stored(ranked.select("id", F.col("id").alias("class_id")).distinct(), "classes")

    def led() -> DataFrame:
        """Each text with the leader of each of its buckets, the one that shares most buckets with others."""
        rank = F.struct("score", F.xxhash64("id"))
        leaders = ranked.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "id")).alias("best"), F.count(F.lit(1)).alias("n"))
        leaders = stored(leaders.select("bucket", "n", F.col("best.id").alias("leader"), F.col("best.rank").alias("rank")), "leaders")
        return join_groups(ranked.select("id", "bucket"), leaders, "bucket", "n", "id").filter("id != leader")

    def still_apart() -> DataFrame:
        """The pairs of texts that share a bucket but no class and may overlap enough; large buckets are dealt as blocks against blocks."""
        placed = ranked.select("id", "bucket", "n").join(classes, "id")
        mixed = (placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                 .filter("low < high").select("bucket").hint("shuffle_hash"))
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        own = F.pmod(F.xxhash64("id"), blocks).cast("int")
        dealt = (placed.join(mixed, "bucket").select("id", "class_id", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                 .select("id", "class_id", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own"))
        counted = stored(texts.mapInArrow(_count(width), f"id {kind}, counts binary"), "counts")
        met = dealt.join(counted, "id").groupBy("bucket", "one", "two").applyInArrow(_may_overlap(similarity), f"id {kind}, leader {kind}")
        return met.distinct()

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The classes after comparing those pairs of texts that are in different ones."""
        of = lambda side: classes.toDF(side, f"class_{side}")
        pair = F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")
        apart = stored(pairs.select(*pair).distinct().join(of("a"), "a").join(of("b"), "b").filter("class_a != class_b").select("a", "b"), f"apart-{name}")
        if apart.isEmpty():
            return classes
        both = apart.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        near = stored(both.mapInArrow(_overlapping(width, similarity), f"a {kind}, b {kind}, similarity double"), f"near-{name}")
        joined = near.join(of("a"), "a").join(of("b"), "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        moved = connected_groups(joined).toDF("class_id", "joined_id")
        return stored(classes.join(moved, "class_id", "left").select("id", F.coalesce("joined_id", "class_id").alias("class_id")), f"classes-{name}")

    met = stored(led(), "met")
    classes = linked(met.groupBy("id").agg(F.max(F.struct("rank", "leader")).alias("best")).select("id", F.col("best.leader").alias("leader")), "best")
    classes = linked(met, "all")
    classes = linked(still_apart(), "rest")

    groups = groups.join(classes.toDF("linked_id", "class_id"), F.col("text_id") == F.col("linked_id"), "left")
    wordless = rows.filter(F.trim(F.col("text").cast("string"), F.lit(" \t\n\x0b\x0c\r")) == "").select("id", F.col("id").alias("class_id"))
    return groups.select("id", F.coalesce("class_id", "text_id").alias("class_id")).unionByName(wordless)
