"""Phrases whose words stand together more often than apart, with exact counts.

Counting every word sequence of a large corpus moves mostly sequences that occur once. Following
Toivonen, a sample of the documents proposes the frequent words and pairs. One pass over all
documents then counts the proposed ones and their border, the sequences whose parts are all proposed:
every word, pairs of proposed words, triples of proposed pairs. If a border sequence turns out frequent,
another pass counts what it can be part of, and so on until nothing new is frequent. A phrase can't be
more frequent than its parts, so all frequent phrases are found whatever the sample says.

Proposed words and pairs are marked in filters of fixed size. A mark set by another sequence only lets
a sequence be counted that need not be. Phrases are told apart by 62-bit hashes, so among a trillion phrases
one in five million shares its count with another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.tables import written
from pomona.llm.words import Texts, hash_spans, lower_case, mix, runs, text_slices

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches over these
CHUNK = 32768  # marks in a row of Spark's bitmap functions
SLICE = 1 << 20  # bytes of text counted at once

_BREAK = np.zeros(256, np.int64)
_BREAK[list(BREAKS)] = 1
_WORD = _BREAK == 0
_WORD[list(b" \t")] = False


class Marks:
    """A set of phrase keys as one bit each; two keys may share a bit."""

    def __init__(self, bits: int, marks: np.ndarray | None = None):
        self.bits = bits
        self.marks = np.zeros(max(1 << bits, CHUNK) // 8, np.uint8) if marks is None else marks

    @classmethod
    def of(cls, keys: DataFrame, bits: int) -> Marks:
        """Marks of a column ``key``, set by the executors."""
        found = cls(bits)
        place = F.shiftrightunsigned("key", 64 - bits)
        chunks = keys.groupBy(F.floor(place / CHUNK).alias("chunk")).agg(
            F.bitmap_construct_agg(F.pmod(place, F.lit(CHUNK))).alias("marks"))
        for chunk, marks in chunks.collect():
            found.marks[chunk * CHUNK // 8:(chunk + 1) * CHUNK // 8] = np.frombuffer(marks, np.uint8)
        return found

    def __or__(self, other: Marks) -> Marks:
        return Marks(self.bits, self.marks | other.marks)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Marks) and np.array_equal(self.marks, other.marks)

    def __reduce__(self):  # few marks make a small broadcast
        return _unpacked, (self.bits, zlib.compress(self.marks.tobytes(), 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.bits)
        return self.marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _unpacked(bits: int, packed: bytes) -> Marks:
    return Marks(bits, np.frombuffer(zlib.decompress(packed), np.uint8))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of what ``left`` and ``right`` make up: a language and a word's hash the word, two words a pair,
    two pairs a triple. Keys carry their number of words in the last two bits; 3 there, on the
    left, stands for the language itself."""
    size = (left & np.uint64(3)) + np.uint64(1)
    return np.where(size > 3, left, mix(left * np.uint64(3) + right)) & ~np.uint64(3) | size & np.uint64(3)


class Phrases:
    """The words, pairs and triples of a run of texts, by the word that they start with."""

    def __init__(self, texts: Texts, langs: np.ndarray):
        self.data = lower_case(texts.data)
        self.starts, self.ends = runs(_WORD[texts.data], texts.offsets)
        self.text = np.searchsorted(texts.offsets, self.starts, "right") - 1
        self.lang = (mix(langs.view(np.uint64)) & ~np.uint64(3))[self.text]
        breaks = np.concatenate([[0], np.cumsum(_BREAK[texts.data])])
        near = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (self.text[1:] == self.text[:-1])
        self.hash = hash_spans(self.data, self.starts, self.ends)
        self.word = _joined(self.lang, self.hash)
        self.first = np.flatnonzero(near)  # first word of each pair
        self.pair = _joined(self.word[self.first], self.word[self.first + 1])
        self.second = np.flatnonzero(self.first[1:] == self.first[:-1] + 1)  # first pair of each triple
        self.triple = _joined(self.pair[self.second], self.pair[self.second + 1])


def _both(marks: Marks | None, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a key and the next one are marked, for each place in ``first``; without marks all are."""
    if marks is None:
        return np.ones(len(first), bool)
    held = marks.holds(keys)
    return held[first] & held[first + 1]


def _counter(shared):
    """Count what the marks propose and earlier ones did not: words, pairs of marked words, triples of
    marked pairs. Without marks to go by, count words and pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = shared.value
        for batch in batches:
            langs = batch.column("lang").to_numpy()
            for texts in text_slices(batch.column("text"), SLICE):
                p = Phrases(texts, langs[texts.first:texts.first + len(texts)])
                pairs = _both(now and now[0], p.word, p.first)
                triples = _both(now[1], p.pair, p.second) if now else np.zeros(len(p.second), bool)
                if before:
                    pairs &= ~_both(before[0], p.word, p.first)
                    triples &= ~_both(before[1], p.pair, p.second)
                first, second = p.first[pairs], p.second[triples]
                found = [(p.pair[pairs], p.word[first], p.word[first + 1]), (p.triple[triples], p.pair[second], p.pair[second + 1])]
                if not before:
                    found += [(p.word, p.lang, p.hash), (p.lang, p.lang | np.uint64(3), np.zeros_like(p.lang))]
                for keys, left, right in found:
                    _, at, n = np.unique(keys, return_index=True, return_counts=True)
                    yield pa.record_batch({"left": left[at].view(np.int64), "right": right[at].view(np.int64), "n": n})
    return count


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.record_batch({"key": _joined(left, right).view(np.int64)} | {c: batch.column(c) for c in ("left", "right", "n")})


def _speller(shared):
    """Language and words of each marked pair and triple, with single spaces between the words."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            langs = batch.column("lang").to_numpy()
            for texts in text_slices(batch.column("text"), SLICE):
                p = Phrases(texts, langs[texts.first:texts.first + len(texts)])
                for size, keys, first in ((2, p.pair, p.first), (3, p.triple, p.first[p.second])):
                    held = np.flatnonzero(marks.holds(keys))
                    found, at = np.unique(keys[held], return_index=True)
                    spans = [[p.data[p.starts[w]:p.ends[w]].tobytes() for w in range(i, i + size)]
                             for i in first[held[at]].tolist()]
                    yield pa.record_batch({
                        "key": found.view(np.int64),
                        "language": batch.column("name").take(pa.array(texts.first + p.text[first[held[at]]])),
                        "phrase": pa.array([b" ".join(words) for words in spans], pa.binary()).cast(pa.string())})
    return spell


def frequent_phrases(docs: DataFrame, min_count: int, sample_percent: int, bits: int) -> DataFrame:
    """``key, left, right, n`` of every word, pair and triple that occurs ``min_count`` times, and of every
    language, which counts once for each of its words. ``left`` and ``right`` are what :func:`_joined` joins.

    ``docs`` holds ``text`` and ``lang``, a 64-bit hash of its language.
    """
    spark = docs.sparkSession

    def counted(rows: DataFrame, before, now, least: int, name: str) -> DataFrame:
        shared = spark.sparkContext.broadcast((before, now))
        counts = rows.mapInArrow(_counter(shared), "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
        frequent = counts.where((F.col("n") >= least) | (F.col("left").bitwiseAND(3) == 3))
        found = written(frequent.mapInArrow(_with_keys, "key long, left long, right long, n long"), name)
        shared.destroy()
        return found

    def marked(found: DataFrame) -> tuple[Marks, Marks]:
        return tuple(Marks.of(found.where(_size() == size), bits) for size in (1, 2))

    sample = docs.where(F.pmod(F.xxhash64("text", "lang"), F.lit(100)) < sample_percent)
    before, now = None, marked(counted(sample, None, None, 2, "proposed-phrases"))
    frequent = None
    while before != now:
        found = counted(docs, before, now, min_count, "frequent-phrases")
        frequent = found if frequent is None else frequent.unionByName(found)
        before, now = now, tuple(a | b for a, b in zip(now, marked(found)))
    return frequent


def _size() -> Column:
    return F.col("key").bitwiseAND(3)


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down, in whole numbers of up to 38 digits."""
    a, left, right = (F.col(c).cast("decimal(18,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, absorb_percent: int = 50,
                 sample_percent: int = 20, bits: int = 26) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how tightly their words hang together.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und``, a null text is empty, and other
    columns are ignored. Words are lower-cased (A-Z) and separated by spaces and tabs; punctuation marks
    and line breaks end a phrase. Repeated rows all count.

    A phrase must occur ``min_count`` times. Cut in two, its score is a * a / (l * r), in millionths
    rounded down, with a its count and l and r those of its parts; the cut with the lowest score counts,
    of equal ones the first. A pair is left out if a triple around it, itself frequent, has
    ``absorb_percent`` of its count. Returns lang, rank, phrase, a, l, r, n (words of the language) and
    score, best first, ties by higher count, then by phrase.

    ``sample_percent`` of the documents guide the search and change no result. The marks of proposed words
    and pairs take two to the power of ``bits`` bits each, whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    named = docs.select("text", F.coalesce("lang", F.lit("und")).alias("name")).withColumn("lang", F.xxhash64("name"))
    frequent = frequent_phrases(named.select("text", "lang"), min_count, sample_percent, bits)
    of_size = [frequent.where(_size() == size) for size in range(4)]

    words = of_size[1].select(F.col("key").alias("word"), F.col("left").alias("lang"), F.col("n").alias("count"))
    first = words.select(F.col("word").alias("left"), "lang", F.col("count").alias("l"))
    second = words.select(F.col("word").alias("right"), F.col("count").alias("r"))
    pairs = written(of_size[2].join(first, "left").join(second, "right")
                    .select("key", "lang", F.col("n").alias("a"), "l", "r"), "frequent-pairs")
    start = pairs.select(F.col("key").alias("left"), "lang", F.col("l").alias("l1"), F.col("a").alias("l2"))
    rest = pairs.select(F.col("key").alias("right"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = of_size[3].withColumnRenamed("n", "a").join(start, "left").join(rest, "right")
    triples = written(triples.withColumns({"s1": _score("a", "l1", "r1"), "s2": _score("a", "l2", "r2")}), "frequent-triples")
    later = F.col("s2") < F.col("s1")
    around = triples.select(F.explode(F.array("left", "right")).alias("key"), F.col("a").alias("around"))
    around = written(around.groupBy("key").agg(F.max("around").alias("around")), "pairs-in-triples")
    alone = pairs.join(around, "key", "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * absorb_percent))
    candidates = alone.select("key", "lang", "a", "l", "r", _score("a", "l", "r").alias("score")).unionByName(triples.select(
        "key", "lang", "a", F.when(later, F.col("l2")).otherwise(F.col("l1")).alias("l"),
        F.when(later, F.col("r2")).otherwise(F.col("r1")).alias("r"), F.least("s1", "s2").alias("score")))

    # Phrases are spelt out only for the best, and for all that tie with the last of them.
    order = [F.desc("score"), F.desc("a")]
    best = written(candidates.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                   .where(F.col("place") <= top).drop("place"), "best-phrases")
    spelt = named.mapInArrow(_speller(spark.sparkContext.broadcast(Marks.of(best, bits))),
                             "key long, language string, phrase string")
    spelt = spelt.groupBy("key").agg(F.first("language").alias("language"), F.first("phrase").alias("phrase"))
    total = of_size[0].select(F.col("key").alias("lang"), "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (best.join(spelt, "key").join(total, "lang").withColumn("rank", rank).where(F.col("rank") <= top)
            .select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
