"""The stages of the corpus pipeline take effect one after another. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

needs_model = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@needs_model
def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(4)
    text = lambda n=60: " ".join(f"w{draw.randint(0, 400)}" for _ in range(n))
    base, item = text(200), text(30)
    texts = [text() for _ in range(150)] + [f"{text(20)} grumblefink snotwort {text(20)} grumblefink" for _ in range(100)]
    texts += [base, base.upper(), base + " end", text() + " " + item, "", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 150)) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert kept == {*range(150), 250, 254}


def test_null_and_repeated_ids(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(100))
    near, item = text + " end", "a passage of the benchmark"
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        docs.write.mode("overwrite").parquet(f"{tmp_path}/stage")
        # Rows are told apart the same way in memory and in files.
        found = [stage(spark, d, str(tmp_path)) for d in (docs, spark.read.parquet(f"{tmp_path}/stage"))]
        assert all(left.columns == docs.columns for left in found)
        first, second = (sorted((str(r["doc_id"]), r["text"]) for r in left.collect()) for left in found)
        assert first == second
        return first

    rows = lambda *pairs: [(i, t, "en") for i, t in pairs]
    # Labels of one kind teach nothing.
    assert kept(corpus_pipeline.without_toxic, rows((1, "a"), (2, "b"), (None, "c"))) == [("1", "a"), ("2", "b"), ("None", "c")]
    copies = rows((None, text), (7, text), (7, text), (7, "other"), (8, text), (None, "null only"), (None, "null only"))
    assert kept(corpus_pipeline.without_exact_copies, copies) == [("7", "other"), ("7", text), ("None", "null only")]
    copies = rows((None, near), (7, text), (7, text), (7, "other"), (8, near))
    assert kept(corpus_pipeline.without_near_copies, copies) == [("7", "other"), ("7", text)]
    leaks = rows((None, item), (3, item), (3, "clean"), (None, "clean"))
    assert kept(corpus_pipeline.without_benchmark_passages, leaks) == [("3", "clean"), ("None", "clean")]


def test_missing_tokenizer_stops_before_the_first_stage(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(KeyError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(tmp_path))
