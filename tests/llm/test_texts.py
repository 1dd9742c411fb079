"""Page texts, piece codes and toxicity scores. All pages and texts are made up."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.llm import toxicity
from tripmart.llm.html_text import extract_main_text, main_text, main_text_tree
from tripmart.llm.labelled_pages import LABELLED_PAGES
from tripmart.llm.sentencepiece_codec import PieceCodec, decode_pieces, encode_texts
from tripmart.llm.toxicity import labelled_shards, learn_toxicity, score_toxicity

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")

PAGES = {
    "<article><h1>A &amp; B</h1><p>x <b>y</b>z<br>1&nbsp;&#50;\n 3<script>var p='<p>no</p>'</script></article><footer>f</footer>": "A & B x yz 1 2 3",
    "<nav><p>menu</nav><article><p>one<p>two<aside>no</aside><form>no <input></form><!-- no --></article><div class='comments'>no</div>": "one two",
    "<body><header>Site</header><main><header><h1>Title</h1></header><p>body</p><div class='cookie-notice'>no</div></main></body>": "Title body",
    "<article><p><a href=/>x</a></p><p>mid</p><p><a href=/>y</a></p></article><div>Plain words outside of the article, as many as a paragraph has.</div>": "x mid y",
    "": "", "<article></article>": "", "<article>a &lt; b <unknown>c</unknown>": "a < b c",
}


def test_main_text(spark):
    rows = [(i, h, "t") for i, h in enumerate([*PAGES, None])]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), carried=["text"])
    assert found.columns == ["id", "text", "text"]
    assert {r[0]: r[1] for r in found.collect()} == dict(enumerate([*PAGES.values(), ""]))


def test_page_without_article_element():
    long = "The mill stood by the river for two hundred years before anyone thought of counting its stones."
    page = f"<div><a href=/>Home</a> <a href=/b>All posts</a></div><h1>The mill</h1><p>{long}</p><p>{long}</p><div><a href=/c>Contact</a></div>"
    assert main_text(page, main_text_tree()) == f"The mill {long} {long}"


def test_link_density_decides_inside_articles():
    text = "<p>The mill stands where the two streams meet, and its wheel still turns.</p>"
    words = "The mill stands where the two streams meet, and its wheel still turns."
    links = "<div><a href=1>More</a></div><div><a href=2>How the wheel was mended in the long winter of the flood</a></div><div><a href=3>Map</a></div>"
    read = lambda inner: main_text(f"<ul><li><a href=0>Home</a></ul><article>{inner}</article>", main_text_tree())
    assert read(text + links) == read(links + text) == words
    assert read(f"<h1><a href=4>Mill</a></h1>{text}<p><a href=5>Map</a></p>{text}") == f"Mill {words} Map {words}"
    assert main_text("<p>Closed today.</p>", main_text_tree()) == "Closed today."


def test_tree_fits_its_labelled_pages():
    assert "Harbour bridge reopens Short." in main_text(LABELLED_PAGES[0], main_text_tree())
    assert "partners" not in main_text(LABELLED_PAGES[0], main_text_tree())


def best_by_hand(pieces, unknown, text):
    """The best score of any segmentation, trying all."""
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            if text[start:end] in pieces:
                best[end] = max(best[end], best[start] + pieces[text[start:end]])
        if best[end] == -np.inf:
            best[end] = best[end - 1] + unknown
    return best[-1]


@needs_model
def test_segmentation_is_the_best(spark):
    codec, draw = PieceCodec(open(MODEL, "rb").read()), random.Random(1)
    score = {piece: s for ending in codec._automaton.endings for piece, _, s in ending}
    pieces = {codec._raw[i].decode(): s for i, s in score.items()}
    spelled = set(codec._bytes.values())
    for _ in range(200):
        text = " " + "".join(draw.choices("aeinrstlo", k=draw.randint(1, 14)))
        ids = codec.encode(text[1:]).tolist()
        assert not spelled & set(ids)
        assert sum(score[i] for i in ids) == pytest.approx(best_by_hand(pieces, codec._unknown, text))


@needs_model
def test_texts_decode_to_themselves(spark):
    texts = ["", " ", "  two  spaces ", "▁mark ▁ é\U0001F600\x00\n\t", "x" * 50_000, "中文 text", "a b " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None])], "doc_id long, text string, pieces int")
    encoded = encode_texts(docs, MODEL)
    assert {r["id"]: r["text"] for r in decode_pieces(encoded, MODEL).collect()} == dict(enumerate([*texts, ""]))
    assert all(r["n_pieces"] == len(r["pieces"]) > 0 for r in encoded.collect())


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(2)
    clean = [f"word{i}" for i in range(300)]

    def text(toxic):
        words = draw.choices(clean, k=draw.randint(5, 200))
        for _ in range(toxic * 3):
            words.insert(draw.randrange(len(words)), draw.choice(["grumblefink", "snotwort", "blatherskite"]))
        return " ".join(words)

    rows = [(i, text(i % 3 == 0), ("en", "de", None)[i % 7 % 3], int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, "en"), (901, "", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:600]], "doc_id long, toxic int")
    scored = {r["id"]: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    held_out = rows[600:]
    assert np.mean([(scored[i]["score"] >= 0.5) == bool(t) for i, _, _, t in held_out]) > 0.95
    assert len(scored) == 902 and all(0 <= r["score"] <= 1 for r in scored.values())


def test_toxicity_learns_from_all_labels(spark):
    """Made-up insults; the second stands only in the 1,600 toxic texts whose ids have the largest hashes."""
    rows = spark.range(16_000).withColumn("toxic", (F.col("id") % 2).cast("int"))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id")))
    insult = F.when(F.col("toxic") == 0, "flower").when(place > 6_400, "snotwort").otherwise("grumblefink")
    words = [F.concat(F.lit("word"), F.pmod(F.hash("id", F.lit(i)), F.lit(50)).cast("string")) for i in range(4)]
    docs = rows.select(F.col("id").alias("doc_id"), F.concat_ws(" ", *words[:2], insult, *words[2:]).alias("text"), F.lit("en").alias("lang"), "toxic")
    new = spark.createDataFrame([(1, "word1 word2 snotwort word3", "en"), (2, "word1 word2 grumblefink word3", "en"), (3, "word1 word2 flower word3", "en")],
                                "doc_id long, text string, lang string")
    scores = {r["id"]: r["score"] for r in score_toxicity(new, learn_toxicity(docs, docs.select("doc_id", "toxic"))).collect()}
    assert min(scores[1], scores[2]) > 0.9 and scores[3] < 0.1


def test_labelled_texts_are_stored_as_shards(spark, monkeypatch):
    """Each labelled text is in one row, so no pass over the shards moves texts again."""
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 100)
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.format_string("text %d here", "id").alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(0, 4_000, 5).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    stored = labelled_shards(docs, labels, "doc_id", "text", "lang", "toxic")
    rows = stored.collect()
    expected = {toxicity.hashed_words(f"text {i} here".encode()).astype(np.uint32).tobytes(): i % 2 for i in range(0, 3_000, 5)}
    found = [pair for r in rows for pair in zip(map(bytes, r["words"]), r["toxic"], strict=True)]
    assert len(found) == 600 and dict(found) == expected
    shards = [r["shard"] for r in rows if not r["aside"]]
    assert 5 <= len(set(shards)) == len(shards) and sum(r["n"] for r in rows if r["aside"]) in range(80, 160)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).count() == 1


def test_odd_markup_of_pages(spark):
    """Made-up pages with markup that browsers forgive."""
    story = "<p>" + "The river rose again last night and the town moved its market to the hill. " * 3
    page = lambda inner: f"<html><body><nav><a href=x>Home</a></nav><article>{inner}</article></body></html>"
    pages = [page(f"{story}<![foo[ x ]]>{story}"), page(f"<p class='notice'>Notice{story}<ul><li class='menu'>One<li>{story}</ul>"),
             page("<div>" * 16_000 + story + "</section>" * 16_000), page("<b>" + "<div>" * 16_000 + story + "</b>" * 16_000)]
    started = time.monotonic()
    texts = [main_text(p, main_text_tree()) for p in pages]
    assert time.monotonic() - started < 5
    assert [t.count("The river rose") for t in texts] == [6, 6, 3, 3] and "Notice" not in texts[1]
