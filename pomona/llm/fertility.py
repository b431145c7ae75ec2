"""Tokeniser fertility: reject texts that a public tokeniser cuts up unusually for their language.

Natural text has a steady number of characters per token, few tokens that fall back to single
bytes, and a steady spread over the vocabulary. Each measure has a band per language, set from all
its documents; a text outside any band is rejected. Plain repetition and length rules run beside it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.tables import written
from pomona.llm.words import find_words, hash_spans, runs, text_slices, windows

# Each measure with the distance from its language's median that is always allowed.
MEASURES = {"chars_per_token": 0.08, "byte_share": 0.01, "token_entropy": 0.15}
SYMBOLS = b"#*$%&|<>"
CACHED_WORDS = 400_000
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WHOLE = np.arange(256) & 0xC0 != 0x80  # the first byte of each character


def _repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its text holds an equal one, and whether an earlier one is equal."""
    order = np.lexsort((values, text))
    same = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    again, any_other = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:]] = same  # the sort is stable, so the first of equals stands first
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return any_other, again


class PieceCounter:
    """Token ids of words under a sentencepiece model, remembered between texts."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.forget()

    def forget(self) -> None:
        self.ids, self.at, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray):
        """Tokens of all words in order, and their number per word."""
        values, first, inverse = np.unique(ids, return_index=True, return_inverse=True)
        new = ~np.isin(values, self.ids, assume_unique=True)
        if len(self.ids) + new.sum() > CACHED_WORDS:
            self.forget()
            new[:] = True
        spans = first[new]
        words = [data[a:b].tobytes().decode() for a, b in zip(starts[spans], ends[spans])]
        pieces = self.model.encode(words, num_threads=1)
        length = np.array([len(p) for p in pieces], np.int64)
        flat = np.fromiter((t for p in pieces for t in p), np.int32, int(length.sum()))
        all_ids = np.concatenate([self.ids, values[new]])
        order = np.argsort(all_ids)
        self.at = np.concatenate([self.at, len(self.tokens) + np.cumsum(length) - length])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids, self.tokens = all_ids[order], np.concatenate([self.tokens, flat])
        place = np.searchsorted(self.ids, values)[inverse]
        many = self.length[place]
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return self.tokens[np.repeat(self.at[place], many) + step], many


def _entropy(tokens: np.ndarray, text: np.ndarray, n: int, vocabulary: int) -> np.ndarray:
    """Entropy in bits of the tokens of each text."""
    keys = np.sort(text * vocabulary + tokens)
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    many = np.diff(np.append(start, len(keys)))
    owner = keys[start] // vocabulary
    total = np.bincount(owner, many, n)
    return np.where(total > 0, np.log2(np.maximum(total, 1)) - np.bincount(
        owner, many * np.log2(np.maximum(many, 1)), n) / np.maximum(total, 1), 0.0)


def _measures(model):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(model.value)
        for batch in batches:
            for texts in text_slices(batch.column("text"), 1 << 20):
                data, n = texts.data, len(texts)
                words = find_words(texts)
                ids = hash_spans(data, words.starts, words.ends)
                text = words.text
                whole = np.concatenate([[0], np.cumsum(_WHOLE[data])])
                chars = np.bincount(text, whole[words.ends] - whole[words.starts], n)

                symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
                lines = runs(data != 10, texts.offsets)
                line_text = np.searchsorted(texts.offsets, lines[0], "right") - 1
                filled = np.searchsorted(words.starts, lines[1]) > np.searchsorted(words.starts, lines[0])
                _, again = _repeats(hash_spans(data, *lines)[filled], line_text[filled])

                wide = words.counts >= 3
                grams, many = windows(ids, words.counts, 3)
                owner = np.repeat(np.arange(n), many)
                repeated = _repeats(grams, owner)[0] & wide[owner]
                first = np.flatnonzero(repeated) - (np.cumsum(many) - many)[owner[repeated]]
                first += words.borders[:-1][owner[repeated]]
                covered = np.zeros(len(ids) + 2, bool)
                for k in range(3):
                    covered[first + k] = True

                tokens, length = pieces.count(data, words.starts, words.ends, ids)
                per_text = np.bincount(text, length, n)
                token_text = np.repeat(text, length)
                fallback = np.bincount(token_text, pieces.bytes[tokens], n)
                rows = batch.slice(texts.first, n)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "lang": rows.column("lang"),
                    "n_words": pa.array(words.counts, pa.int64()), "word_chars": chars.astype(np.int64),
                    "n_symbols": symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]],
                    "n_dup_lines": np.bincount(line_text[filled][again], minlength=n),
                    "n_repeat_words": np.bincount(text[covered[:-2]], minlength=n),
                    "chars_per_token": chars / np.maximum(per_text, 1),
                    "byte_share": fallback / np.maximum(per_text, 1),
                    "token_entropy": _entropy(tokens, token_text, n, len(pieces.bytes))
                    / np.log2(np.maximum(per_text, 2))})
    return measure


def fertility_rules(docs: DataFrame, model: str | None = None, min_words: int = 50,
                    max_repeat_percent: int = 50, reach: float = 6.0) -> DataFrame:
    """Measures and verdict for every text of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``model`` is a sentencepiece model file that the driver reads and sends to all workers; by default
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names. A measure's band lies around the
    median of the language and reaches ``reach`` times the median distance from it; distances count
    by the square root of the number of words, since short texts vary more. token_entropy is divided
    by its largest possible value for the text's length. The bands come from the texts that pass the
    plain rules: at least ``min_words`` words, and at most ``max_repeat_percent`` per cent of them in
    repeated three-word windows.

    Null texts have no words and fail the plain rules. A null language is a group of its own.
    """
    if model is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass a sentencepiece model file, or name its folder in TOKENIZER_DIR")
        model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    measured = written(
        docs.select("doc_id", "text", "lang").mapInArrow(_measures(shared), ", ".join(
            ["doc_id long, lang string"]
            + [f"{c} long" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
            + [f"{c} double" for c in MEASURES]))
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)), "fertility")
    good = measured.where(~F.col("base_failed"))
    typical = good.groupBy("lang").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"{c}_mid") for c in MEASURES])
    typical = typical.withColumnRenamed("lang", "band_lang")
    same_lang = F.col("lang").eqNullSafe(F.col("band_lang"))
    off = {c: F.abs(F.col(c) - F.col(f"{c}_mid")) * F.sqrt("n_words") for c in MEASURES}
    spread = good.join(typical, same_lang).groupBy("lang").agg(
        *[F.percentile_approx(off[c], 0.5, 10_000).alias(f"{c}_off") for c in MEASURES])
    bands = typical.join(spread.withColumnRenamed("lang", "spread_lang"),
                         F.col("band_lang").eqNullSafe(F.col("spread_lang")))
    outside = F.lit(False)
    for c, least in MEASURES.items():
        outside |= off[c] > F.greatest(F.col(f"{c}_off") * reach, F.sqrt("n_words") * least)
    return (measured.join(bands, same_lang, "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", *MEASURES))
