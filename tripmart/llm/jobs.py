"""Jobs that apply the text operators to a folder of input tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), one Parquet table each. Every
job reads its whole tables, keeps the document's or page's id and adds what the operator finds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_benchmark_passages
from tripmart.llm.exact_dedup import exact_groups
from tripmart.llm.html_text import extract_main_text
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.near_dedup import near_groups
from tripmart.llm.secret_scan import RULES, scan_versions
from tripmart.llm.sentencepiece_codec import decode_pieces, encode_texts
from tripmart.llm.substring_dedup import drop_repeated_passages
from tripmart.llm.toxicity import learn_toxicity, score_toxicity
from tripmart.llm.url_filter import Rule, judge_urls, label_by_rules
from tripmart.llm.warc_archive import read_captures, write_archive
from tripmart.workspace import read_table, scratch_root

PIECES = "piece_bpe_32k.model"
#: Of every three ids one is held out from learning.
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_SCORE = 0.7
URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials; a document is a version of the path that is its id."""
    docs = read_table(spark, folder, "documents")
    found = scan_versions(docs, f"{scratch_root(spark)}/secrets-{uuid.uuid4().hex}", ["doc_id"])
    of_kind = lambda kind: F.flatten(F.transform(F.filter("findings", lambda f: f["kind"] == kind), lambda f: f["spans"]))
    # ``transform`` would fill a second argument of its function with each span's place in the array.
    of_rule = lambda i: lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end"))
    placed = F.array_sort(F.concat(*(F.transform(of_kind(r.kind), of_rule(i)) for i, r in enumerate(RULES))))
    names = F.array(*(F.lit(r.kind) for r in RULES))
    text = F.array_join(F.transform(placed, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counts = [F.size(of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, text.alias("spans")).select(
        "doc_id", *(f"n_{r.kind}" for r in RULES), F.sha2("spans", 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, with a digest of the text that they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES)
    docs = read_table(spark, folder, "documents")
    decoded = decode_pieces(encode_texts(docs, model), model, carried=["pieces", "n_pieces"])
    return decoded.select(F.col("id").alias("doc_id"), "pieces", "n_pieces", F.sha2("text", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = learn_toxicity(docs, labels.filter(~_held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.col("toxic").alias("flagged"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of the rest."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"), window=20)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts: the newest."""
    return exact_groups(read_table(spark, folder, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, carried=["url"])
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are boilerplate that stays elsewhere, and a digest of the rest."""
    left = drop_repeated_lines(read_table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return left.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed; what the rules decide teaches the judge for the rest."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, label_by_rules(pages, URL_RULES), URL_RULES).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What an archive of all pages gives back: each payload's size and digest, and which record it is kept with."""
    archive = f"{scratch_root(spark)}/archive-{uuid.uuid4().hex}"
    pages = read_table(spark, folder, "pages")
    write_archive(pages, archive)
    return read_captures(spark, archive).select(
        F.col("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))
