"""Duplicate removal against brute force over small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripmart.llm.exact_dedup import exact_groups
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.near_dedup import near_groups
from tripmart.llm.substring_dedup import drop_repeated_passages

BITS = 1 << 16


def corpus(spark, texts, first=0):
    """A table whose other columns have names that the operators use themselves."""
    rows = [(first + i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, at int, hash string").repartition(3)


def test_exact_groups_keep_one_text(spark):
    texts = ["One", "oNE", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "one "]
    rows = {r["id"]: r for r in exact_groups(corpus(spark, texts), keep="largest").collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in rows.items()} == {
        0: (1, 2, False), 1: (1, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 5: (5, 1, True),
        6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True)}
    assert rows[2]["text_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_colliding_hashes_do_not_join_texts(spark):
    weak = lambda text: F.length(text).cast("string")
    rows = exact_groups(corpus(spark, ["ab", "cd", "ab", "efg"]), content_hash=weak).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in rows} == {0: (0, 2), 1: (1, 1), 2: (0, 2), 3: (3, 1)}


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = sorted((str(r["id"]), str(r["keep_id"]), r["kept"]) for r in exact_groups(docs).collect())
    assert rows == [("1", "1", True), ("1", "1", True), ("None", "1", False), ("None", "None", True)]


@pytest.mark.parametrize("operator", [exact_groups, drop_repeated_lines, drop_repeated_passages, near_groups])
def test_empty_table(spark, operator):
    assert operator(corpus(spark, ["a"]).limit(0)).count() == 0


def lines_by_hand(texts, least, docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines(spark):
    draw = random.Random(3)
    pool = ["é" * 9 + " Ab", "  all rights reserved ", "ALL rights reserved\t", "short", "", "unique \x0b", "a " * 6]
    texts = ["\n".join(draw.choices(pool, k=draw.randint(1, 6))) for _ in range(40)] + [None, "", "\n", "all rights reserved\n" * 3]
    left = drop_repeated_lines(corpus(spark, texts), min_chars=10, min_docs=3, filter_bits=BITS)
    assert {r["id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in left.collect()} == lines_by_hand(texts, 10, 3)


def passages_by_hand(texts, window):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            now = tuple(words[start:start + window])
            if now in seen:
                gone.update(range(start, start + window))
            seen.add(now)
        out[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


@pytest.mark.parametrize("window", [3, 12])
def test_repeated_passages(spark, window):
    draw = random.Random(window)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 2 * window))) for _ in range(12)]
    texts = ["  ".join(draw.choices(pool, k=draw.randint(1, 5))) for _ in range(40)] + [None, "", "a b é\n" * 30, "z " * 50]
    left = drop_repeated_passages(corpus(spark, texts), window=window, filter_bits=BITS)
    rows = left.collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == passages_by_hand(texts, window)
    assert all(r["n_removed"] == sum(s["end"] - s["start"] for s in r["spans"]) for r in rows)


def groups_by_hand(texts, width, similarity):
    def bag(text):
        words = (text or "").encode().lower().split()
        return Counter(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else Counter()

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() >= similarity * (a | b).total():
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def test_near_groups(spark):
    draw = random.Random(11)
    texts = [None, "", " \n", "Too short", "too SHORT", "la " * 300, "la " * 280, "la " * 100]
    for _ in range(25):
        words = [str(draw.randint(0, 10**6)) for _ in range(draw.randint(20, 400))]
        for _ in range(draw.choice([1, 2, 8])):
            changed = list(words)
            for _ in range(draw.choice([0, 1, len(words) // 150, len(words) // 10])):
                changed[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(changed))
    found = {r["id"]: r["class_id"] for r in near_groups(corpus(spark, texts)).collect()}
    assert found == groups_by_hand(texts, 5, 0.8)


def test_copies_that_are_near_their_original_only(spark):
    draw = random.Random(5)
    original = [str(draw.randint(0, 10**6)) for _ in range(400)]
    texts = []
    for _ in range(400):
        copy = list(original)
        for part in range(8):
            copy[50 * part + draw.randint(5, 44)] = str(draw.randint(0, 10**6))
        texts.append(" ".join(copy))
    texts.insert(200, " ".join(original))
    assert {r["class_id"] for r in near_groups(corpus(spark, texts)).collect()} == {0}


def test_pairs_among_many_similar_texts(spark):
    """Pairs of near copies, all made from one text; texts of different pairs overlap too, but by less than 0.8."""
    draw = random.Random(3)
    original = [str(draw.randint(0, 10**6)) for _ in range(1200)]
    texts = []
    for _ in range(200):
        places = draw.sample(range(5, 1200, 10), 32)
        shared = {at: str(draw.randint(0, 10**6)) for at in places[:8]}
        for own in (places[8:20], places[20:]):
            changed = shared | {at: str(draw.randint(0, 10**6)) for at in own}
            texts.append(" ".join(changed.get(at, word) for at, word in enumerate(original)))
    found = {r["id"]: r["class_id"] for r in near_groups(corpus(spark, texts)).collect()}
    assert found == {i: i // 2 * 2 for i in range(400)}


def test_near_groups_of_repeated_ids(spark):
    draw = random.Random(8)
    long = lambda: " ".join(str(draw.randint(0, 10**6)) for _ in range(200))
    a, b = long(), long()
    docs = spark.createDataFrame([(7, a), (7, b), (8, a + " end"), (9, b + " end"), (10, long()), (11, a), (None, a)], "doc_id long, text string")
    rows = Counter((r["id"], r["class_id"]) for r in near_groups(docs).collect())
    # Both texts of document 7 link it, so 8 and 9 meet in its group.
    assert rows == {(7, 7): 2, (8, 7): 1, (9, 7): 1, (10, 10): 1, (11, 7): 1, (None, 7): 1}


def test_passages_of_rows_with_shared_or_no_ids(spark):
    """Made-up words; letters stand for passages of ten."""
    passage = lambda name: " ".join(f"{name}{i}" for i in range(10))
    texts = [(1, "a"), (2, "ba"), (2, "cb"), (2, "cb"), (3, "bc"), (None, "dea"), (None, "fd"), (None, "fd"), (None, "")]
    docs = spark.createDataFrame([(i, " ".join(map(passage, t))) for i, t in texts], "doc_id long, text string")
    rows = [(r["id"], r["n_words"], r["n_removed"]) for r in drop_repeated_passages(docs, window=10, filter_bits=BITS).collect()]
    assert sorted(r for r in rows if r[0]) == [(1, 10, 0), (2, 20, 0), (2, 20, 0), (2, 20, 10), (3, 20, 20)]
    # Either text that holds d may come first; its copies count as one.
    nameless = sorted(r[1:] for r in rows if r[0] is None)
    assert nameless in ([(0, 0), (20, 0), (20, 0), (30, 20)], [(0, 0), (20, 10), (20, 10), (30, 10)])
