"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme values.

Each word scores the log-odds that a text holding it is toxic, less a constant that makes ordinary
text score below zero. Counts are shrunk by Dirichlet priors along the word's beginning: an unseen
form of a toxic stem inherits the stem's score. One pass over a text's scores finds all passages
whose score no shorter or longer passage around them exceeds. How unusual a passage is for a text
of that length follows the extreme-value law of maximal segments. The sum of this surprise over
all passages and the best passage's own score, turned into a probability on labelled texts, give
the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.words import find_words, hash_spans, lower_case, text_slices

STEMS = (3, 4, 5, 6, 7, 8, 10)  # bytes of a word's beginning that form its stems, from general to specific


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return w


def _logit(p):
    return np.log(p / (1 - p))


def _levels(texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Identities of the stems of each distinct word and of the word itself, the place of every
    word of the texts among them, and the words per text."""
    words, data = find_words(texts), lower_case(texts.data)
    ids, first, place = np.unique(hash_spans(data, words.starts, words.ends), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    levels = [hash_spans(data, starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in STEMS]
    return [*levels, ids], place, words.counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts that hold each stem or word."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for texts in text_slices(batch.column("text")):
            levels, place, counts = _levels(texts)
            text = np.repeat(np.arange(len(counts)), counts)
            levels = [ids[place] for ids in levels]
            parents = [np.zeros(len(text), np.uint64), *levels[:-1]]
            for depth, (ids, parent) in enumerate(zip(levels, parents)):
                order = np.lexsort((text, ids))
                i, t = ids[order], text[order]
                first = np.append(True, (i[1:] != i[:-1]) | (t[1:] != t[:-1])) if len(i) else np.zeros(0, bool)
                i, t, up = i[first], t[first], parent[order][first]
                start = np.flatnonzero(np.append(True, i[1:] != i[:-1])) if len(i) else np.zeros(0, int)
                if len(start):
                    yield pa.record_batch({
                        "depth": pa.array(np.full(len(start), depth), pa.int32()), "id": i[start].view(np.int64),
                        "parent": up[start].view(np.int64), "toxic": np.add.reduceat(toxic[texts.first + t], start),
                        "texts": np.diff(np.append(start, len(i)))})


@dataclass
class Model:
    """Scores by identity for each depth, the score of unknown words, and the calibration."""

    ids: list[np.ndarray]
    scores: list[np.ndarray]
    unknown: float
    scale: float = 1.0
    density: float = 0.1
    weights: tuple[float, ...] = (1.0, 1.0, -2.0)

    def score_words(self, levels: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(levels[0]), self.unknown)
        for ids, known, scores in zip(levels, self.ids, self.scores):
            if len(known):
                at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                out = np.where(known[at] == ids, scores[at], out)
        return out

    def surprise(self, score: float, words: int) -> float:
        """Minus the log of the expected number of such passages in ordinary text."""
        return max(0.0, self.scale * score - np.log(self.density * max(words, 1)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass.

    Only positive scores can begin or end one, so the pass steps from positive to positive.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        now = (i, i + 1, sums[i], sums[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= now[2]:
                j -= 1
            if j < 0 or found[j][3] >= now[3]:
                break
            now = (found[j][0], now[1], found[j][2], now[3])
            del found[j:]
        found.append(now)
    return [(a, b, after - before) for a, b, before, after in found]


def _passages(model: Model, texts) -> Iterator[tuple[tuple[float, float], list[tuple[int, int, float]]]]:
    """For each text, the log of its total surprise with its best score, and its passages."""
    levels, place, counts = _levels(texts)
    scores = model.score_words(levels)[place]
    borders, drop = np.concatenate([[0], np.cumsum(counts)]), 10.0
    for a, b in zip(borders[:-1], borders[1:]):
        own = scores[a:b]
        segments = maximal_segments(own) if b > a and own.max() > 0 else []
        found = [(s, e, v) for s, e, value in segments if (v := model.surprise(value, b - a)) > 0]
        best = max((value for _, _, value in segments), default=min(own.max(initial=-drop), 0.0))
        yield (np.log1p(sum(v for _, _, v in found)), best / 10), found


def fit(docs: DataFrame, prior: float = 5.0, drift: float = 1.5) -> Model:
    """Learn from ``text`` and the boolean ``toxic`` of ``docs``, whose size the caller bounds."""
    rows = (docs.mapInArrow(_count, "depth int, id long, parent long, toxic long, texts long")
            .groupBy("depth", "id").agg(F.max("parent").alias("parent"), F.sum("toxic").alias("toxic"),
                                        F.sum("texts").alias("texts")).where("texts > 1").toArrow())
    columns = {name: rows.column(name).to_numpy() for name in rows.column_names}
    total, toxic = docs.agg(F.count("*"), F.count_if("toxic")).first()
    base = (toxic + 0.5) / (total + 1)
    ids, scores, rates = [], [], []
    for depth in range(len(STEMS) + 1):
        here = columns["depth"] == depth
        own = columns["id"][here].view(np.uint64)
        order = np.argsort(own)
        parent = columns["parent"][here].view(np.uint64)[order]
        above = np.full(len(own), base)
        if depth and len(ids[-1]):
            at = np.minimum(np.searchsorted(ids[-1], parent), len(ids[-1]) - 1)
            above = np.where(ids[-1][at] == parent, rates[-1][at], base)
        rate = (columns["toxic"][here][order] + prior * above) / (columns["texts"][here][order] + prior)
        ids.append(own[order])
        rates.append(rate)
        scores.append(_logit(np.clip(rate, 1e-6, 1 - 1e-6)) - _logit(base) - drift)
    model = Model(ids, scores, -drift)

    # Scale of the extreme-value law: ordinary words, weighted by use, balance at e^(scale * score).
    words = columns["depth"] == len(STEMS)
    clean = (columns["texts"] - columns["toxic"])[words][np.argsort(columns["id"][words].view(np.uint64))]
    if clean.sum():
        low, high = 0.05, 1.0
        for _ in range(30):
            middle = (low + high) / 2
            grows = np.average(np.exp(np.clip(middle * scores[-1], -50, 50)), weights=clean) > 1
            low, high = (low, middle) if grows else (middle, high)
        model.scale = low

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for texts in text_slices(batch.column("text")) for x, _ in _passages(model, texts)]
            yield pa.record_batch({"surprise": pa.array([x for x, _ in found], pa.float64()),
                                   "best": pa.array([x for _, x in found], pa.float64()), "toxic": batch.column("toxic")})

    sample = docs.mapInArrow(totals, "surprise double, best double, toxic boolean").toArrow()
    y = sample.column("toxic").to_numpy().astype(float)
    if len(y):
        model.weights = fit_logistic(np.column_stack([sample.column(n).to_numpy() for n in ("surprise", "best")]), y)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, max_training_rows: int = 20_000,
                    threshold: float = 0.3) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by its toxic passages.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) teach the model, except of documents where
    ``held_out`` is true; at most ``max_training_rows`` labelled documents, chosen by a hash of
    their id, are used. Returns doc_id, held_out, score (0 to 1), predicted (1 from ``threshold``)
    and passages (word positions start and end, surprise). Null and empty texts have no passages and
    the lowest score. Null labels teach nothing; of repeated labels the larger counts. Without
    labels, no word is toxic.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg((F.max("toxic") > 0).alias("toxic")).where(~F.coalesce(held_out, F.lit(False)))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    training = rows.where(~F.col("held_out")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    shared = spark.sparkContext.broadcast(fit(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = list(_passages(model, texts))
                x = np.array([x for x, _ in found]).reshape(-1, 2)
                part = batch.slice(texts.first, len(texts))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "score": 1 / (1 + np.exp(-(x @ np.array(model.weights[:2]) + model.weights[2]))),
                    "passages": pa.array([[{"start": a, "end": b, "surprise": v} for a, b, v in p] for _, p in found],
                                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                             ("surprise", pa.float64())])))})

    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, "
                           "passages array<struct<start: int, end: int, surprise: double>>").select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
