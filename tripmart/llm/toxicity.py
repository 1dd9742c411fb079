"""Toxicity of texts by a small convolutional classifier, trained on all labelled texts.

Words are hashed to embeddings. Filters over one, two and three neighbouring words answer
to phrases; the strongest answer of each filter anywhere in the text feeds a logistic unit.

Labelled texts are dealt to shards once and stored so. In each round every shard trains the current
model on its own texts, and the mean of what the shards learned is the next model.
"""

from __future__ import annotations

import re
import uuid
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.text import as_bytes, small_batches, whole_text
from tripmart.workspace import scratch_root

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Embeddings in each of two tables; a word's is the sum of one from either, so few words share both.
BUCKETS = 1 << 16
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: About so many labelled texts, or so many words, make a shard.
SHARD_TEXTS, SHARD_WORDS = 12_000, 1 << 25
#: Passes over the texts; small sets get more, up to so many batches.
EPOCHS, BATCHES, BATCH, RATE = 6, 800, 32, 0.01
#: Passes of each shard before the mean is taken, for which each task sends a whole model.
OWN_PASSES = 2
#: A fifth of the labelled texts sets the thresholds instead.
CALIBRATION_SHARE = 5
#: What shards learned is added up in so many slices.
SLICES = 16
#: Texts without a label are told by so many bits per label, in maps of so many bits, and at most so many bits in all.
LABEL_BITS, MAP_BITS, MOST_BITS = 16, 1 << 15, 1 << 28
#: Words of a text are scored in runs of at most so many.
CHUNK = 1 << 16


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray  # (both tables' buckets, dimensions)
    filters: np.ndarray  # (filter width's words in a row, dimensions, filters)
    bias: np.ndarray  # of each filter
    weights: np.ndarray  # of each filter's strongest answer
    offset: float
    thresholds: dict[str | None, float]  # by language; None for all others


def hashed_words(text: bytes) -> np.ndarray:
    """A 32-bit hash of each word; texts too short for the widest filter are padded with zeros."""
    words = WORD.findall(text.lower())
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    return np.concatenate([hashes, np.zeros(max(0, WIDTHS[-1] - hashes.size), np.int64)])


def _rows(words: np.ndarray) -> np.ndarray:
    """The two embeddings that make up each word's."""
    return np.stack([words % BUCKETS, BUCKETS + words // BUCKETS], axis=-1)


def _strongest(words: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in a text, and where."""
    answers = np.tensordot(model.embeddings[_rows(words)].sum(axis=1), model.filters, (1, 1))  # (words, filter words, filters)
    top, at, row = [], [], 0
    for width in WIDTHS:
        n = words.size - width + 1
        total = sum(answers[i:i + n, row + i] for i in range(width))
        at.append(total.argmax(axis=0))
        top.append(total[at[-1], np.arange(FILTERS)])
        row += width
    return np.concatenate(top) + model.bias, np.concatenate(at)


def score(words: np.ndarray, model: ToxicityModel) -> float:
    """How likely a text of any length is toxic, from 0 to 1."""
    step = CHUNK - WIDTHS[-1] + 1
    parts = [words[i:i + CHUNK] for i in range(0, max(1, words.size - WIDTHS[-1] + 1), step)]
    top = np.max([_strongest(p, model)[0] for p in parts], axis=0)
    return float(1 / (1 + np.exp(-np.clip(np.maximum(top, 0) @ model.weights + model.offset, -30, 30))))


def _start(n: int, toxic: int, seed: int = 7) -> ToxicityModel:
    """An untrained model, whose score is the share of toxic texts."""
    draw = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    share = (toxic + 1) / (n + 2)
    return ToxicityModel(draw.normal(0, 0.02, (2 * BUCKETS, DIMENSIONS)), draw.normal(0, 0.5, (sum(WIDTHS), DIMENSIONS, FILTERS)),
                         np.zeros(n_filters), np.zeros(n_filters), float(np.log(share / (1 - share))), {None: 0.5})


def _parts(model: ToxicityModel) -> list[np.ndarray]:
    """The arrays that training changes."""
    return [model.embeddings, model.filters, model.bias, model.weights, np.array([model.offset])]


def _with_parts(model: ToxicityModel, parts: list[np.ndarray]) -> ToxicityModel:
    return model._replace(embeddings=parts[0], filters=parts[1], bias=parts[2], weights=parts[3], offset=float(parts[4][0]))


def _train(model: ToxicityModel, past: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, passes: int,
           draw: np.random.Generator) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """AdaGrad; only the words under each filter's strongest answer take part in a step.

    ``past`` holds the sums of squared steps so far. Returns the changed parts of the model and of ``past``.
    """
    parts, past = ([np.array(p, np.float64) for p in arrays] for arrays in (_parts(model), past))
    table, filters, bias, weights, offset = parts
    # For each word position of each filter: the filter, its answer, and the position under it.
    column = np.array([w * FILTERS + f for w, width in enumerate(WIDTHS) for _ in range(width) for f in range(FILTERS)])
    shift = np.repeat([i for width in WIDTHS for i in range(width)], FILTERS)
    word_row, filter_no = np.repeat(np.arange(sum(WIDTHS)), FILTERS), np.tile(np.arange(FILTERS), sum(WIDTHS))
    for _ in range(passes):
        for batch in np.array_split(draw.permutation(toxic.size), max(1, toxic.size // BATCH)):
            steps = [np.zeros_like(p) if i else None for i, p in enumerate(parts)]
            touched, pulls = [], []
            now = model._replace(embeddings=table, filters=filters, bias=bias)
            for i in batch:
                top, at = _strongest(texts[i], now)
                heard = np.maximum(top, 0)
                error = 1 / (1 + np.exp(-np.clip(heard @ weights + offset[0], -30, 30))) - toxic[i]
                back = error * weights * (top > 0)
                under = _rows(texts[i][at[column] + shift])
                touched.append(under)
                pulls.append(np.repeat(back[column, None] * filters[word_row, :, filter_no], 2, axis=0))
                np.add.at(steps[1], (word_row, slice(None), filter_no), back[column, None] * table[under].sum(axis=1))
                steps[2] += back
                steps[3] += error * heard
                steps[4] += error
            rows, place = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
            pull = np.zeros((rows.size, DIMENSIONS))
            np.add.at(pull, place, np.concatenate(pulls))
            pull[rows % BUCKETS == 0] = 0  # the padding stays as it is
            past[0][rows] += pull ** 2
            table[rows] -= RATE * 5 * pull / np.sqrt(past[0][rows])
            for p, g, h in zip(parts[1:], steps[1:], past[1:], strict=True):
                h += g ** 2
                p -= RATE * g / np.sqrt(h)
    return parts, past


def _learn(model, past, passes: int, turn: int, exact: bool):
    """Train on each shard of a task; each slice of the sum of what they learned is a row, with how many shards stand behind it.

    Unless ``exact``, embeddings and the roots of their sums of squared steps are sent in half precision.
    """
    def learn(batches):
        total: dict[int, np.ndarray] = {}
        for shard in small_batches(batches, 1):
            texts = [np.frombuffer(w, np.uint32).astype(np.int64) for w in shard.column("words")[0].as_py()]
            draw = np.random.default_rng([turn, shard.column("shard")[0].as_py()])
            before = past.value
            parts, sums = _train(model.value, before, texts, np.array(shard.column("toxic")[0].as_py()), passes, draw)
            moved = (sums[0] != before[0]).any(axis=1)
            # An embedding that no text of the shard moved has no say in the mean.
            table = np.concatenate([parts[0], np.sqrt(sums[0]), np.ones((moved.size, 1))], axis=1) * moved[:, None]
            rest = np.concatenate([a.ravel() for a in (*parts[1:], *sums[1:], np.ones(1))])
            for at, learned in enumerate([*np.split(table.astype(np.float32), SLICES), rest.astype(np.float32)]):
                total[at] = total.get(at, 0) + learned
        sent = [x.astype(np.float32 if exact or at == SLICES else np.float16).tobytes() for at, x in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(sent, pa.binary())], ["slice", "learned"])
    return learn


def _add_up(exact: bool):
    """The sums of equal slices."""
    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in small_batches(batches, 16):
            for at, learned in zip(batch.column("slice").to_pylist(), batch.column("learned"), strict=True):
                kind = np.float32 if exact or at == SLICES else np.float16
                total[at] = total.get(at, 0) + np.frombuffer(learned.as_py(), kind).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())],
                                         ["slice", "learned"])
    return add


def _fit(shards: DataFrame, n_shards: int, n: int, toxic: int) -> ToxicityModel:
    """Train on ``shards`` (rows of ``shard``, ``words`` and ``toxic``), which hold ``n`` texts in all."""
    context, model = shards.sparkSession.sparkContext, _start(n, toxic)
    draw, n_filters = np.random.default_rng(8), FILTERS * len(WIDTHS)
    model = model._replace(weights=draw.normal(0.5, 0.1, n_filters) * np.tile([1, -1], n_filters // 2))
    past = [np.full(p.shape, 1e-2) for p in _parts(model)]
    passes = max(EPOCHS, BATCHES * BATCH // n)
    # A single shard needn't wait for others between its passes.
    exact = n_shards == 1
    turns = 1 if exact else -(-passes // OWN_PASSES)
    for turn in range(turns):
        shared = context.broadcast(model), context.broadcast(past)
        learned = shards.mapInArrow(_learn(*shared, passes if exact else OWN_PASSES, turn, exact), "slice int, learned binary")
        sums = {r["slice"]: np.frombuffer(r["learned"], np.float32)
                for r in learned.repartition(SLICES, "slice").mapInArrow(_add_up(exact), "slice int, learned binary").collect()}
        table = np.concatenate([sums[i] for i in range(SLICES)]).reshape(2 * BUCKETS, 2 * DIMENSIONS + 1)
        moved = table[:, -1] > 0
        means = table[moved, :-1] / table[moved, -1:]
        parts, past = [model.embeddings.astype(np.float32), *(p.copy() for p in _parts(model)[1:])], [p.copy() for p in past]
        parts[0][moved], past[0][moved] = means[:, :DIMENSIONS], means[:, DIMENSIONS:] ** 2
        rest, at = sums[SLICES][:-1].astype(np.float64) / sums[SLICES][-1], 0
        for arrays in (parts, past):
            for i in range(1, len(arrays)):
                arrays[i] = rest[at:at + arrays[i].size].reshape(arrays[i].shape)
                at += arrays[i].size
        model = _with_parts(model, parts)
        for value in shared:
            value.destroy()
    return model._replace(filters=model.filters.astype(np.float32))


def _thresholds(scored: DataFrame) -> dict[str | None, float]:
    """For each language with enough texts of both kinds, the score from which flags are most often right."""
    tried = np.linspace(0.05, 0.95, 19)
    flagged = [F.count_if((F.col("score") >= float(t)) & (F.col("toxic") == kind)) for kind in (1, 0) for t in tried]
    counts = {r[0]: np.array(r[1:], int) for r in scored.groupBy("lang").agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0), *flagged).collect()}

    def best(own: np.ndarray) -> float:
        right, wrong = own[2:2 + tried.size], own[2 + tried.size:]
        f1 = 2 * right / np.maximum(1, own[0] + right + wrong)
        return float(np.median(tried[np.flatnonzero(f1 == f1.max())]))

    every = sum(counts.values(), np.zeros(2 + 2 * tried.size, int))
    return {None: best(every) if every[0] else 0.5} | {
        language: best(own) for language, own in counts.items() if language is not None and min(own[:2]) >= 10}


def _likely_labelled(rows: DataFrame, known: DataFrame, n_labels: int) -> DataFrame:
    """The rows without most of those whose ``id`` is no ``label_id``, so that few texts without a label are moved."""
    if rows.schema["id"].dataType != known.schema["label_id"].dataType:
        return rows
    maps = min(MOST_BITS, LABEL_BITS * n_labels) // MAP_BITS + 1
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(maps * MAP_BITS))
    held = (known.select((place("label_id") / MAP_BITS).cast("int").alias("map"), (place("label_id") % MAP_BITS).alias("bit"))
            .groupBy("map").agg(F.bitmap_construct_agg("bit").alias("held")))
    bit = (place("id") % MAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("held", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(held), (place("id") / MAP_BITS).cast("int") == F.col("map"))
    return found.filter(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1).select(rows.columns)


def _pack(n_tasks: int):
    """The labelled texts of a task as few rows: shards to learn from, and texts set aside."""
    schema = pa.schema({"shard": pa.int32(), "aside": pa.bool_(), "n": pa.int64(), "n_toxic": pa.int64(), "words": pa.list_(pa.binary()),
                        "lang": pa.list_(pa.string()), "toxic": pa.list_(pa.int32())})

    def pack(batches):
        held: dict[bool, list] = {False: [], True: []}
        size, shard = {False: 0, True: 0}, TaskContext.get().partitionId()

        def packed(aside: bool) -> pa.RecordBatch:
            nonlocal shard
            texts = sorted(held[aside], key=lambda t: t[:2])
            row = {"shard": shard, "aside": aside, "n": len(texts), "n_toxic": sum(t[1] for t in texts), "words": [t[2] for t in texts],
                   "lang": [t[3] for t in texts], "toxic": [t[1] for t in texts]}
            held[aside], size[aside], shard = [], 0, shard + (not aside) * n_tasks
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in small_batches(batches):
            for text in zip(*(batch.column(c).to_pylist() for c in ("id_hash", "toxic", "words", "lang")), strict=True):
                aside = text[0] % CALIBRATION_SHARE == 0
                held[aside].append(text)
                size[aside] += len(text[2]) // 4
                if size[aside] >= SHARD_WORDS or len(held[aside]) >= 2 * SHARD_TEXTS:
                    yield packed(aside)
        yield from (packed(aside) for aside in held if held[aside])
    return pack


def labelled_shards(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, lang_col: str, label_col: str) -> DataFrame:
    """The hashed words of all labelled texts, dealt by their ids to stored shards of one row each.

    A fifth of the texts, by a hash of the id, is set ``aside``. Texts are moved once, whatever number of passes follows.
    """
    known = labels.select(labels[id_col].alias("label_id"), labels[label_col].cast("int").alias("toxic")).filter("toxic in (0, 1)")
    n_labels = known.count()
    rows = _likely_labelled(as_bytes(whole_text(docs, id_col, text_col, {lang_col: "lang"})), known, n_labels)

    def read(batches):
        for batch in small_batches(batches):
            words = [hashed_words(t.as_py()).astype(np.uint32).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.binary()), batch.column("lang")], ["id", "words", "lang"])

    n_tasks = 1 + n_labels * (CALIBRATION_SHARE - 1) // CALIBRATION_SHARE // SHARD_TEXTS
    words = rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, words binary, lang string")
    dealt = words.repartition(n_tasks, "id").join(known.repartition(n_tasks, "label_id"), F.col("id") == F.col("label_id"))
    path = f"{scratch_root(docs.sparkSession)}/toxicity-{uuid.uuid4().hex}"
    (dealt.select(F.xxhash64("id").alias("id_hash"), "toxic", "words", "lang")
     .mapInArrow(_pack(n_tasks), "shard int, aside boolean, n long, n_toxic long, words array<binary>, lang array<string>, toxic array<int>")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit the classifier on all labelled documents; a fifth of them, by a hash of the id, sets the thresholds.

    Without texts of both kinds, the score is the share of toxic ones.
    """
    stored = labelled_shards(docs, labels, id_col, text_col, lang_col, label_col)
    fitting = stored.filter("not aside")
    n_shards, n, toxic = fitting.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_toxic"), F.lit(0))).first()
    if toxic in (0, n):
        return _start(n, toxic)
    model = _fit(fitting.select("shard", "words", "toxic"), n_shards, n, toxic)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in small_batches(batches, 1):
            scores = [score(np.frombuffer(w, np.uint32).astype(np.int64), shared.value) for w in batch.column("words")[0].as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), batch.column("lang").flatten(), batch.column("toxic").flatten()],
                                             ["score", "lang", "toxic"])

    aside = stored.filter("aside").select("words", "lang", "toxic")
    return model._replace(thresholds=_thresholds(aside.mapInArrow(judge, "score double, lang string, toxic int")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``toxic`` (the score reaches its language's threshold) of every document.

    The score comes from the whole text alone. Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        model = shared.value
        for batch in small_batches(batches):
            scores = [score(hashed_words(t.as_py()), model) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64()), batch.column("lang")],
                                             ["id", "score", "lang"])

    rows = as_bytes(whole_text(docs, id_col, text_col, {lang_col: "lang"}))
    kind = rows.schema["id"].dataType.simpleString()
    limit = F.lit(model.thresholds[None])
    for language, threshold in model.thresholds.items():
        if language is not None:
            limit = F.when(F.col("lang") == language, threshold).otherwise(limit)
    return (rows.mapInArrow(judge, f"id {kind}, score double, lang string")
            .select("id", "score", (F.col("score") >= limit).alias("toxic")))
