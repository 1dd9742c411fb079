"""From raw documents to training data: five stages, each stored and read again by the next.

Toxic documents go first, then exact copies, then all but one of each group of near copies,
then documents that hold benchmark passages. The last stage encodes what is left. Each stage
decides on rows, so documents with null or repeated ids are filtered like others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_benchmark_passages
from tripmart.llm.exact_dedup import exact_groups
from tripmart.llm.jobs import PIECES, TOXIC_SCORE
from tripmart.llm.near_dedup import near_groups
from tripmart.llm.sentencepiece_codec import encode_texts
from tripmart.llm.text import ROW_KEY, one_of_each, with_row_keys, without_rows
from tripmart.llm.toxicity import learn_toxicity, score_toxicity
from tripmart.workspace import read_table, scratch_root


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score is below the limit, learned from all labels.

    Where no label is toxic, or all are, there is nothing to learn, and all documents stay.
    """
    labels = read_table(spark, sf_dir, "labels")
    if labels.agg(F.count_distinct("toxic")).first()[0] < 2:
        return docs
    rows = with_row_keys(docs)
    scored = score_toxicity(rows, learn_toxicity(rows, labels), id_col=ROW_KEY)
    return without_rows(rows, scored.filter(F.col("score") >= TOXIC_SCORE).select("id"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id."""
    rows = with_row_keys(docs)
    return one_of_each(rows, exact_groups(rows, id_col=ROW_KEY).select("id", "keep_id"), "doc_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = with_row_keys(docs)
    return one_of_each(rows, near_groups(rows, id_col=ROW_KEY).select("id", "class_id"), "doc_id")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    rows = with_row_keys(docs)
    found = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW_KEY)
    return without_rows(rows, found.filter("n_hit > 0").select("id"))


def pieces_file() -> str:
    """The SentencePiece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document: ``doc_id``, ``pieces`` and ``n_pieces``."""
    return encode_texts(docs, pieces_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each keeps is stored in the checkpoint folder."""
    pieces_file()  # the last stage needs it; without it, none should start
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
