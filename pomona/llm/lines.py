"""Repeated lines and passages: exact ones by digest, and near ones by the template they follow.

``remove_repeated_passages`` and ``remove_repeated_lines`` keep the earliest of equal passages or lines.
``drop_template_lines`` finds lines that are alike up to variable fields in many otherwise different
documents, and drops them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.jaccard import jaccard_components
from pomona.llm.tables import discard, written
from pomona.llm.words import SEPARATORS, find_words, hash_spans, lists, lower_case, mix, text_slices

PARTS = 16  # positions at which two lines are compared
FEW = 4  # words from which on a line of numbers only can follow a template
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SPACE = re.compile(r"[\x20\x09-\x0D]*")
_STOP = np.isin(np.arange(256), list(b".!?"))
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_FIELD = np.uint64(0x5851F42D4C957F2D)  # stands for any word that holds a digit


def _lines(texts, words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of each line that holds a word, its text, its first word and its words."""
    breaks = np.flatnonzero(texts.data == 10)
    number = np.searchsorted(breaks, words.starts) + words.text  # no two texts share a line
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1])) if len(number) else np.zeros(0, int)
    text = words.text[first]
    line = np.searchsorted(breaks, words.starts[first]) - np.searchsorted(breaks, texts.offsets[text])
    return line, text, first, np.diff(np.append(first, len(number)))


def _digests(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """Digest of each line's sequence of words."""
    place = (np.arange(len(hashes)) - np.repeat(first, counts)).astype(np.uint64)
    each = mix(hashes + (place + np.uint64(1)) * np.uint64(0xD1342543DE82EF95 + 2 * seed))
    return mix(np.add.reduceat(each, first) + counts.astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)


def _unit_digests(sentences: bool):
    """Place, size and digest of each unit of a text: a line with a word, or a sentence in it."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes, owner = hash_spans(lower_case(texts.data), words.starts, words.ends), words.text
                breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
                new = (owner[1:] != owner[:-1]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
                if sentences:
                    new |= _STOP[texts.data[words.ends[:-1] - 1]]
                first = np.flatnonzero(np.append(True, new)[:len(owner)])
                counts, text = np.diff(np.append(first, len(owner))), owner[first]
                characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                before = characters[texts.offsets[text]]
                rows = pa.array(texts.first + text)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(rows), "copy": batch.column("copy").take(rows),
                    "unit": pa.array(np.arange(len(text)) - np.searchsorted(text, text), pa.int32()),
                    "start": pa.array(characters[words.starts[first]] - before, pa.int32()),
                    "end": pa.array(characters[words.ends[first + counts - 1]] - before, pa.int32()),
                    "words": pa.array(counts, pa.int32()),
                    "a": _digests(hashes, first, counts, 0).view(np.int64),
                    "b": _digests(hashes, first, counts, 1).view(np.int64)})
    return digests


def without_runs(text: str, units: list[dict], min_words: int) -> tuple[str, list[dict]]:
    """``text`` less the runs of consecutive ``units`` that have ``min_words`` words, and these runs."""
    runs, last = [], None
    for unit in sorted(units, key=lambda u: u["unit"]):
        if last is None or unit["unit"] > last + 1:
            runs.append({"start": unit["start"], "words": 0})
        last = unit["unit"]
        runs[-1] |= {"end": unit["end"], "words": runs[-1]["words"] + unit["words"]}
    runs = [{"start": r["start"], "end": r["end"]} for r in runs if r["words"] >= min_words]
    kept, at = [], 0
    for run in runs:
        kept.append(text[at:run["start"]])
        at = _SPACE.match(text, run["end"]).end()
    rest = text[at:]
    return ("".join(kept).rstrip(SEPARATORS.decode()) if runs and not rest else "".join(kept) + rest), runs


def without_lines(text: str, numbers: list[int]) -> tuple[str, list[dict]]:
    """``text`` less the lines with these numbers, from 0, and their spans."""
    gone, kept, spans, at = set(numbers), [], [], 0
    for number, line in enumerate(text.split("\n")):
        if number in gone:
            spans.append({"start": at, "end": at + len(line)})
        else:
            kept.append(line)
        at += len(line) + 1
    return "\n".join(kept), spans


def _edited(docs: DataFrame, found: DataFrame, name: str, edit) -> DataFrame:
    """``docs`` with the ``text`` that ``edit`` makes of a text and its rows of ``found`` (``doc_id``, ``copy``,
    ``item``), and in ``name`` the spans that it took out of the text as given."""
    spans = "array<struct<start: int, end: int>>"

    def each(texts: pa.Array, items: pa.Array) -> pa.Array:
        done = [edit(t, i) if i is not None else (None, None) for t, i in zip(texts.to_pylist(), items.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([s for _, s in done], pa.list_(SPAN))], ["text", "spans"])

    per_text = found.groupBy("doc_id", "copy").agg(F.collect_set("item").alias("__items")).select(
        F.col("doc_id").alias("__id"), F.col("copy").alias("__copy"), "__items")
    joined = docs.withColumn("__own", F.xxhash64("text")).join(
        per_text, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__copy")), "left")
    some = F.col("__items").isNotNull()  # other texts don't travel to Python
    changed = joined.withColumn("__new", F.arrow_udf(each, f"text string, spans {spans}")(F.when(some, F.col("text")), "__items"))
    return (changed.withColumn(name, F.coalesce("__new.spans", F.array().cast(spans)))
            .withColumn("text", F.when(some, F.col("__new.text")).otherwise(F.col("text")))
            .drop("__own", "__id", "__copy", "__items", "__new"))


def _without_repeats(docs: DataFrame, sentences: bool, min_words: int) -> DataFrame:
    units = written(docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(
        _unit_digests(sentences), "doc_id long, copy long, unit int, start int, end int, words int, a long, b long"), "unit-digests")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "copy", "unit")
    # Written first, so that Spark can split the join where one unit is in very many documents.
    repeated = written(units.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "repeated-units")
    later = units.join(repeated, ["a", "b"]).where(place > F.col("first"))
    return _edited(docs, later.select("doc_id", "copy", F.struct("unit", "start", "end", "words").alias("item")), "removed",
                   lambda text, items: without_runs(text, items, min_words))


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Every passage that documents share stays only where it stands first.

    A passage is a run of sentences that all stand somewhere earlier too, with ``min_words`` words
    together; shorter runs are phrases that unrelated texts have in common, and stay. A sentence ends at
    a line break or after one of ``.!?``, so a copied passage can lose a cut sentence at either end.
    Sentences are equal when their words are, whatever their case (A-Z) and spacing. First is the
    smallest ``doc_id``, then the first place in a text.

    Returns all columns of ``docs`` (``doc_id``, ``text``) with the remaining ``text``, and ``removed``, the
    start and end of each removed passage in the original text; a column of that name is replaced. Null and
    empty texts stay as they are. Repeated rows are one document, so they keep the same passages; a
    null doc_id comes last. Very long texts take time in proportion to their length.
    """
    return _without_repeats(docs, True, min_words)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word stays only where it stands first, however short it is.

    Otherwise like :func:`remove_repeated_passages`; lines that follow each other share a span of ``removed``.
    """
    return _without_repeats(docs, False, 1)


def _line_shapes(depth: int):
    """Leaf of the parse tree and words by position of each line."""
    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes = hash_spans(lower_case(texts.data), words.starts, words.ends)
                digits = np.concatenate([[0], np.cumsum(_DIGIT[texts.data])])
                field = digits[words.ends] > digits[words.starts]
                line, text, first, counts = _lines(texts, words)
                fields = np.diff(np.concatenate([[0], np.cumsum(field)])[np.append(first, len(field))])
                # A few numbers alone are no template, so such a line is compared as it stands.
                hashes[field & np.repeat((fields < counts) | (counts >= FEW), counts)] = _FIELD
                place = (np.arange(len(hashes)) - np.repeat(first, counts)).astype(np.uint64)
                leaf = counts.astype(np.uint64)
                for k in range(depth):
                    leaf = mix(leaf * np.uint64(31) + np.where(k < counts, hashes[np.minimum(first + k, len(hashes) - 1)], 0))
                # A short line has a part per word; a longer one is cut into PARTS runs of words.
                parts = np.minimum(counts, PARTS)
                owner = np.repeat(np.arange(len(counts)), parts)
                step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                start = first[owner] + step * counts[owner] // parts[owner]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place))])
                stop = first[owner] + (step + 1) * counts[owner] // parts[owner]
                values = (mix(sums[stop] - sums[start]) >> np.uint64(33)).astype(np.int32)
                rows = pa.array(texts.first + text)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(rows), "copy": batch.column("copy").take(rows),
                    "line": pa.array(line, pa.int32()), "leaf": leaf.view(np.int64),
                    "parts": lists(values, parts, pa.int32())})
    return shape


def drop_template_lines(docs: DataFrame, min_documents: int = 10, depth: int = 3,
                        constant_percent: int = 70) -> DataFrame:
    """Drop the lines that follow a template recurring in at least ``min_documents`` documents.

    A fixed-depth tree sorts lines by their number of words and their first ``depth`` words, where
    words with digits count as one variable field, except in lines of one to three such words only. In a leaf, words that ``min_documents`` documents
    have at the same position are constant and the others are variable; a template needs
    ``constant_percent`` of its positions constant. Lines of more than 16 words are compared in 16
    runs of words. Copies of one document are no recurrence: a group of near duplicates counts as one
    document, however many there are.

    Returns all columns of ``docs`` (``doc_id``, ``text``) with the remaining ``text``, and
    ``dropped``, the start and end of each dropped line in the original text. Lines without a word, null
    and empty texts stay as they are. Repeated rows are one document. A ``dropped`` column that ``docs`` has
    already is replaced. Very long texts take time in proportion to their length.
    """
    lines = written(docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(
        _line_shapes(depth),
        "doc_id long, copy long, line int, leaf long, parts array<int>"), "line-shapes")
    # Written first, so that Spark can split the join where very many lines share a leaf.
    leaves = written(lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
                     .select("leaf"), "leaves")
    shapes = lines.join(leaves, "leaf").groupBy("leaf", "parts").agg(F.count("*").alias("n"))
    shapes = written(shapes.withColumn("shape", F.xxhash64("leaf", "parts")), "shapes")
    words = shapes.select("shape", "leaf", "n", F.posexplode("parts").alias("at", "word"))
    constant = words.groupBy("leaf", "at", "word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_documents).drop("n")
    fixed = words.drop("n").join(constant, ["leaf", "at", "word"]).groupBy("shape").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("fixed"))
    templates = written(shapes.join(fixed, "shape")
                        .where(F.size("fixed") * 100 >= F.size("parts") * constant_percent)
                        .select("shape", F.xxhash64("leaf", "fixed").alias("template")), "templates")
    found = written(lines.withColumn("shape", F.xxhash64("leaf", "parts")).join(templates, "shape")
                    .select("doc_id", "copy", "line", "template"), "template-lines")
    discard(lines, leaves, shapes, templates)
    # Only a template in enough different texts can be in enough groups of them.
    texts = found.select("template", "copy").distinct()
    frequent = texts.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("template")
    texts = written(texts.join(frequent, "template"), "template-texts")
    groups = jaccard_components(docs.select(F.xxhash64("text").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("copy"), F.col("component_id").alias("group")).distinct()
    recurring = written(texts.join(groups, "copy").select("template", "group").distinct()
                        .groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
                        .select("template"), "recurring")
    discard(texts)
    return _edited(docs, found.join(recurring, "template").select("doc_id", "copy", F.col("line").alias("item")), "dropped",
                   without_lines)
