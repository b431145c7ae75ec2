"""Brown class-based bigram model: how likely each text is, learnt from the corpus itself.

Every word belongs to one class. A text's probability is the product, over its words and one end
token, of the transition from the previous token's class and of the word within its class. The
classes come from exchange clustering, which moves one word at a time to the class that raises the
likelihood of the class bigrams most.

All word counts come from all training texts. The exchange itself works on a bounded number of
units: the ``clustered`` most frequent words each, and all others through their last three bytes. With
the classes settled, every other word moves to the class in which its own neighbours are likeliest; a
word's best class doesn't hang on those of other rare words then, so Spark counts and places them by word.

Each word keeps a little less than its count. What is left over is the probability of unseen words, which
belong to the class of their ending.

Model tables have bounded size (``lexicon`` words with count and class, ``ENDINGS`` endings, ``classes``
squared transitions) and are broadcast. Words beyond the lexicon, rarer than all in it, also take the class
of their ending, and their counts are joined in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.tables import discard, written
from pomona.llm.words import find_words, hash_spans, lists, lower_case, text_slices

ENDINGS = 4096
SEED_WORDS = 1024  # most frequent words, clustered by exact exchange before all others
WORDS_IN_GROUP = 4096  # rare words that are placed together
HELD_IN_TASK = 4_000_000  # distinct words a task counts before it hands them on


def word_ids(texts) -> tuple[np.ndarray, np.ndarray]:
    """Identity of each lower-cased word, its ending in the last 12 bits, and words per text."""
    words = find_words(texts)
    data = lower_case(texts.data)
    tails = hash_spans(data, np.maximum(words.starts, words.ends - 3), words.ends)
    ids = hash_spans(data, words.starts, words.ends)
    return (ids & ~np.uint64(ENDINGS - 1)) | (tails >> np.uint64(52)), words.counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, counts, held = [], [], 0

    def merged() -> pa.RecordBatch:
        order = np.argsort(np.concatenate(ids), kind="stable")
        values = np.concatenate(ids)[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        total = np.add.reduceat(np.concatenate(counts)[order], first)
        return pa.record_batch({"word": values[first].view(np.int64), "n": total})

    for batch in batches:
        for texts in text_slices(batch.column(0)):
            values, n = np.unique(word_ids(texts)[0], return_counts=True)
            ids.append(values)
            counts.append(n)
            held += len(values)
            if held > HELD_IN_TASK:
                yield merged()
                ids, counts, held = [], [], 0
    if held:
        yield merged()


@dataclass
class Lexicon:
    """Frequent words in order of identity, with count and unit; and for each ending, how many words have it
    and the counts of those beyond the lexicon."""

    words: np.ndarray
    n: np.ndarray
    unit: np.ndarray
    types: np.ndarray
    beyond: np.ndarray
    units: int
    discount: float

    def lookup(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is in the lexicon, its place there and its unit."""
        ending = self.units - ENDINGS + (ids & np.uint64(ENDINGS - 1)).astype(np.int64)
        if not len(self.words):
            return np.zeros(len(ids), bool), np.zeros(len(ids), np.int64), ending
        at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        hit = self.words[at] == ids
        return hit, at, np.where(hit, self.unit[at], ending)


def _read_lexicon(vocabulary: DataFrame, size: int, clustered: int) -> Lexicon:
    """The lexicon: all words at or above the lowest count that leaves at most ``size`` of them."""
    step = F.floor(F.log2("n") * 16).cast("int")
    steps = sorted(((r["step"], r["words"]) for r in vocabulary.groupBy(step.alias("step"))
                    .agg(F.count("*").alias("words")).collect()), reverse=True)
    total, low = 0, 0
    for value, words in steps:
        total += words
        if total > size:
            low = value + 1
            break
    rows = vocabulary.where(step >= low).toArrow()
    ids = rows.column("word").to_numpy().view(np.uint64)
    order = np.argsort(ids)
    ids, n = ids[order], rows.column("n").to_numpy()[order]
    top = np.lexsort((ids, -n))[:clustered]
    unit = 1 + len(top) + (ids & np.uint64(ENDINGS - 1)).astype(np.int64)
    unit[top] = 1 + np.arange(len(top))

    # Kept counts: each word's less the discount.
    once, twice = (vocabulary.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    discount = min(once / (once + 2 * twice) if once else 0.5, 0.9)
    types, beyond = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in (vocabulary.groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending"))
              .agg(F.count("*").alias("types"), F.sum("n").alias("n")).collect()):
        types[r["ending"]], beyond[r["ending"]] = r["types"], r["n"] - discount * r["types"]
    np.subtract.at(beyond, (ids & np.uint64(ENDINGS - 1)).astype(np.int64), n - discount)
    return Lexicon(ids, n, unit, types, np.maximum(beyond, 0), 1 + len(top) + ENDINGS, discount)


def _with_ends(values: np.ndarray, counts: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts with a 0, the end token, after each text; and the place of each value."""
    tokens, place = np.zeros(len(values) + len(counts), kind), np.arange(len(values)) + np.repeat(np.arange(len(counts)), counts)
    tokens[place] = values
    return tokens, place


def _binaries(tokens: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow column with the tokens of each text, its end included."""
    borders = np.concatenate([[0], np.cumsum(counts + 1)]) * tokens.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(tokens)])


def _unit_encoder(lexicon):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, counts = word_ids(texts)
                tokens, _ = _with_ends(lexicon.value.lookup(ids)[2], counts, np.uint16)
                yield pa.record_batch({"tokens": _binaries(tokens, counts)})
    return encode


def _neighbour_counter(shared, k: int):
    """How often each class stands before and after the words that were not clustered themselves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, class_of = shared.value
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, counts = word_ids(texts)
                hit, at, unit = lexicon.lookup(ids)
                classes, place = _with_ends(class_of[unit], counts, np.int64)
                rare = np.flatnonzero(hit & (unit >= lexicon.units - ENDINGS))
                word, here = at[rare] * 2 * k, place[rare]
                cells, n = np.unique(np.append(word + classes[here - 1], word + k + classes[here + 1]), return_counts=True)
                yield pa.record_batch({"cell": cells, "n": n})
    return count


def word_classes(training: DataFrame, lexicon: Lexicon, class_of: np.ndarray, moves: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Class of each word of the lexicon: those clustered keep theirs, others go where their neighbours are likeliest.

    ``moves`` are log probabilities from class to class, ``mass`` the tokens of each class.
    """
    found, k = class_of[lexicon.unit].astype(np.uint8), len(mass)
    shared = training.sparkSession.sparkContext.broadcast((lexicon, class_of))
    share = np.log10(np.maximum(mass, 1)) / 2  # of a word in its class: half counts with each neighbour
    before, after = moves - share, moves.T - share

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, first = np.zeros(WORDS_IN_GROUP * 2 * k), 0
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            if len(cells):
                first = cells[0] // len(counts) * len(counts)
                counts[cells - first] = batch.column("n").to_numpy()
        counts = counts.reshape(WORDS_IN_GROUP, 2, k)
        seen = np.flatnonzero(counts.any(axis=(1, 2)))
        fit = counts[seen, 0] @ before + counts[seen, 1] @ after
        fit[:, 0] = -np.inf  # the end token's own class
        yield pa.record_batch({"word": first // (2 * k) + seen, "class": np.argmax(fit, axis=1)})

    counts = training.select("text").mapInArrow(_neighbour_counter(shared, k), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    placed = counts.groupBy(F.floor(F.col("cell") / (WORDS_IN_GROUP * 2 * k)).alias("some")).applyInArrow(
        place, "word long, class long").toArrow()
    found[placed.column("word").to_numpy()] = placed.column("class").to_numpy()
    shared.destroy()
    return found


def _token_stream(column: pa.Array, kind: type = np.uint16) -> np.ndarray:
    """The tokens of all texts of a batch in one array; each text ends in token 0."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].view(kind)


def _pair_counts(encoded: DataFrame, rows: int, columns: int, column_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per unit below ``rows``, how often each column's units stand before and after it.

    Each task sums into one array of fixed size; the arrays are added in groups, then here.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(column_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * rows * columns, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            stream = _token_stream(batch.column(0)).astype(np.int64)
            column = shared.value[stream]
            before, after = np.append(column[-1], column[:-1]), np.append(column[1:], column[0])
            for side, other in ((0, before), (1, after)):
                keep = (stream < rows) & (other >= 0)
                total[side * rows * columns:(side + 1) * rows * columns] += np.bincount(
                    stream[keep] * columns + other[keep], minlength=rows * columns)
        blocks = np.array_split(total, 8)
        yield pa.record_batch({"block": pa.array(range(8), pa.int32()),
                               "counts": pa.array([b.tobytes() for b in blocks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = 0, None
        for batch in batches:
            for value in batch.column("counts"):
                total = total + np.frombuffer(value.as_buffer(), np.int64)
            block = batch.column("block")[0].as_py() if batch.num_rows else block
        yield pa.record_batch({"block": pa.array([block], pa.int32()),
                               "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    found = (encoded.select("tokens").mapInArrow(count, schema).groupBy("block")
             .applyInArrow(add, schema).collect())
    shared.unpersist()
    both = np.zeros(2 * rows * columns, np.int64)
    if found:
        both = np.concatenate([np.frombuffer(r["counts"], np.int64)
                               for r in sorted(found, key=lambda r: r["block"])])
    return both[:rows * columns].reshape(rows, columns), both[rows * columns:].reshape(rows, columns)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-9))


def exchange(before: np.ndarray, after: np.ndarray, classes: np.ndarray, k: int, order: np.ndarray,
             column_of: np.ndarray | None = None) -> np.ndarray:
    """One sweep: each unit of ``order`` moves to the class with the highest likelihood.

    ``before[u, c]`` and ``after[u, c]`` count neighbours of class ``c``; with ``column_of`` None
    the columns are units themselves, whose classes then change during the sweep. Unit 0, the end
    token, keeps class 0 for itself.
    """
    classes = classes.copy()
    exact = column_of is None
    table = np.zeros((k, k))
    placed = np.flatnonzero(classes >= 0)
    if exact:
        np.add.at(table, (classes[:, None], classes[None, :]), after)
    else:
        np.add.at(table, classes[placed], after[placed].astype(float))
    for unit in order:
        if exact:
            out = np.bincount(classes, after[unit], k)
            into = np.bincount(classes, before[unit], k)
            own = after[unit, unit]
            out[classes[unit]] -= own
            into[classes[unit]] -= own
        else:
            out, into, own = after[unit].astype(float), before[unit].astype(float), 0.0
        if (now := classes[unit]) >= 0:
            table[now] -= out
            table[:, now] -= into
            table[now, now] -= own
        np.maximum(table, 0, out=table)
        value = _xlogx(table)
        cell = table.diagonal()
        gain = ((_xlogx(table + out) - value).sum(1) + (_xlogx(table.T + into) - value.T).sum(1)
                - _xlogx(cell + out) - _xlogx(cell + into) + _xlogx(cell) + _xlogx(cell + out + into + own)
                - _xlogx(table.sum(1) + out.sum() + own) + _xlogx(table.sum(1))
                - _xlogx(table.sum(0) + into.sum() + own) + _xlogx(table.sum(0)))
        gain[0] = -np.inf
        classes[unit] = new = int(np.argmax(gain))
        table[new] += out
        table[:, new] += into
        table[new, new] += own
    return classes


def cluster(encoded: DataFrame, units: int, k: int, sweeps: int) -> np.ndarray:
    """Class of each unit: exact exchange over the most frequent words, then of all units by the
    classes of their neighbours, ``sweeps`` times over the corpus."""
    seeds = min(SEED_WORDS, units)
    column = np.full(units, -1)
    column[:seeds] = np.arange(seeds)
    before, after = _pair_counts(encoded, seeds, seeds, column)
    start = np.where(np.arange(seeds) > 0, 1 + np.arange(seeds) % (k - 1), 0)
    for _ in range(12):
        moved = exchange(before, after, start, k, np.arange(1, seeds))
        if (moved == start).all():
            break
        start = moved
    classes = np.full(units, -1)
    classes[:seeds] = start
    for _ in range(sweeps):
        before, after = _pair_counts(encoded, units, k, classes)
        frequent = np.argsort(-before.sum(1), kind="stable")
        classes = exchange(before, after, classes, k, frequent[frequent > 0], classes)
    return classes


def _class_encoder(shared):
    """Each text as a row of classes, with what its words hold of their classes' tokens."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes, class_of, mass = shared.value
        size = np.log10(mass)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, counts = word_ids(texts)
                hit, at, unit = lexicon.lookup(ids)
                n = np.where(hit, lexicon.n[at], 0) if len(lexicon.n) else np.zeros(len(ids), np.int64)
                own = np.where(hit, classes[at], class_of[unit]) if len(classes) else class_of[unit]
                text = np.repeat(np.arange(len(counts)), counts)
                sums = {name: np.bincount(text, value, len(counts)).astype(float) for name, value in (
                    ("known", hit), ("base", np.log10(n + 1.0)),
                    ("inside", np.where(hit, np.log10(np.maximum(n - lexicon.discount, 0.1)), 0) - size[own]))}
                rows = batch.slice(texts.first, len(texts))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
                    "n_tokens": pa.array(counts + 1, pa.int64()),
                    "known": pa.array(sums["known"].astype(np.int64)),
                    "base": sums["base"], "inside": sums["inside"],
                    "tokens": _binaries(_with_ends(own, counts, np.uint8)[0], counts),
                    "rest": lists(ids[~hit].view(np.int64), np.bincount(text[~hit], minlength=len(counts)),
                                  pa.int64())})
    return encode


def _transitions(moves: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each other, smoothed by the classes' shares."""
    share = (mass + 1) / (mass + 1).sum()
    return np.log10((moves + 2 * share) / (moves.sum(1, keepdims=True) + 2))


def _count_moves(k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * k, np.int64)
        for batch in batches:
            kind = _token_stream(batch.column("tokens"), np.uint8).astype(np.int64)
            total += np.bincount(np.append(0, kind[:-1])[:len(kind)] * k + kind, minlength=k * k)
        yield pa.record_batch({"cell": np.arange(k * k), "n": total})
    return count


def class_bigram_scores(docs: DataFrame, held_out: Column, classes: int = 24, clustered: int = 8192,
                        lexicon: int = 1 << 20, sweeps: int = 2) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``); rows where ``held_out`` is true teach
    the model nothing.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one word frequencies), score (log10
    probability under the class model) and perplexity. A null or empty text is an end token only.
    Repeated rows and null ids are scored row by row; other columns are ignored. With nothing to
    learn from, every token counts as unseen. Texts may have any length.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    vocabulary = written(training.select("text").mapInArrow(_count, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    ends = training.count()
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, types = words + ends, distinct + (ends > 0)
    model, k = _read_lexicon(vocabulary, lexicon, clustered), classes + 1

    shared = spark.sparkContext.broadcast(model)
    learnt = written(training.select("text").mapInArrow(_unit_encoder(shared), "tokens binary"), "units")
    class_of = cluster(learnt, model.units, k, sweeps)
    before, _after = _pair_counts(learnt, model.units, k, class_of)
    discard(learnt)
    moves, mass = np.zeros((k, k)), np.bincount(class_of, before.sum(1), k)
    np.add.at(moves.T, class_of, before.astype(float))
    class_of_word = word_classes(training, model, class_of, _transitions(moves, mass), mass)

    # Tokens of each class: what its words keep of their counts, and what is left for unseen ones.
    left = model.beyond + model.discount * model.types + 1
    mass = np.bincount(class_of_word, model.n - model.discount, k) + np.bincount(class_of[-ENDINGS:], left, k)
    tables = spark.sparkContext.broadcast((model, class_of_word, class_of, np.maximum(mass, 1)))
    encoded = written(
        rows.mapInArrow(_class_encoder(tables), "doc_id long, held_out boolean, n_tokens long, known long, "
                        "base double, inside double, tokens binary, rest array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "encoded")
    moves = np.zeros(k * k)
    for cell, n in (encoded.where(~F.col("held_out")).select("tokens").mapInArrow(_count_moves(k), "cell long, n long")
                    .groupBy("cell").agg(F.sum("n")).collect()):
        moves[cell] = n
    moves = moves.reshape(k, k)
    moves = _transitions(moves, moves.sum(0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = _token_stream(batch.column("tokens"), np.uint8)
            each = moves[np.append(0, kind[:-1]), kind]
            starts = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())[:-1]])
            columns = {name: batch.column(name) for name in ("row", "doc_id", "held_out", "n_tokens", "known", "base")}
            yield pa.record_batch(columns | {
                "score": np.add.reduceat(each, starts) + batch.column("inside").to_numpy()})

    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "known", "base", "inside", "tokens").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double")

    # Words beyond the lexicon: their own counts, or the mass left for unseen words.
    mass = spark.createDataFrame([(i, math.log10(model.discount * float(n) + 1)) for i, n in enumerate(model.types)],
                                 "ending int, mass double")
    least = int(model.n.min()) if len(model.n) else 0
    rare = vocabulary.where(F.col("n") <= max(least, 1) * 2)
    rest = encoded.where(F.size("rest") > 0).select("row", F.explode("rest").alias("word"))
    rest = (rest.join(rare, "word", "left")
            .withColumn("ending", F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).cast("int"))
            .join(F.broadcast(mass), "ending")
            .groupBy("row").agg(
                F.count("n").alias("more_known"),
                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
                F.sum(F.coalesce(F.log10(F.col("n") - F.lit(model.discount)), "mass")).alias("more_score")))
    more = {c: F.coalesce(c, F.lit(0)) for c in ("more_known", "more_base", "more_score")}
    result = scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + more["more_known"] + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more["more_base"] + F.lit(math.log10(ends + 1))
         - F.col("n_tokens") * F.lit(math.log10(total + types + 1))).alias("base_score"),
        (F.col("score") + more["more_score"]).alias("score"))
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
