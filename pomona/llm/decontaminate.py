"""Find benchmark items in training texts: BM25 search with block-max WAND, then overlap checks.

The items form a small inverted index, long ones in pieces that fit into half a passage. Every passage of
every text is a query, and all pieces above a threshold are retrieved. Scores are divided by what a piece
scores for itself, so one threshold suits short and long ones. A passage is searched only if it can reach
the threshold: for each piece the weakest words together stay below it, so the passage must hold some of
its strong words. The search walks the postings with block-max WAND, which skips blocks of pieces whose
best scores cannot add up to the threshold. An item found by any piece counts as a leak when both its
whole question and its whole answer are in the text near the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.words import find_words, hash_spans, lower_case, text_slices, windows

BLOCK = 16  # postings under one block maximum
POSTINGS = 4_000_000  # of strong words that are looked at together
GRAM = 3  # words per n-gram in the overlap checks
LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?])\s+(\S.*)$")


def hashed(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the lower-cased words of each text."""
    out = []
    for part in text_slices(pa.array(texts, pa.string())):
        words = find_words(part)
        out += np.split(hash_spans(lower_case(part.data), words.starts, words.ends), words.borders[1:-1])
    return out


def grams(words: np.ndarray) -> np.ndarray:
    return np.unique(windows(words, np.array([len(words)]), min(GRAM, max(len(words), 1)))[0])


@dataclass
class Index:
    """Postings of the pieces' words. ``impact`` is a word's share of the piece's own score.

    ``strong`` holds the starts, pieces and impacts of the strong words' postings alone, and ``needed`` what these
    must add up to. ``owner`` is the item that a piece belongs to.
    """

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    impact: np.ndarray
    block_max: list[np.ndarray]
    top: np.ndarray
    strong: tuple[np.ndarray, np.ndarray, np.ndarray]
    needed: np.ndarray
    owner: np.ndarray
    parts: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    ids: list[int]
    longest: int

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All pieces that score at least ``threshold`` for a set of terms, by block-max WAND."""
        at = self.starts[terms].tolist()
        lists = [[a, a, int(self.starts[t + 1]), float(self.top[t]), t] for a, t in zip(at, terms.tolist())]
        found, items, impact = [], self.items, self.impact
        while lists:
            lists.sort(key=lambda c: items[c[0]])
            bound, pivot = 0.0, -1
            for i, c in enumerate(lists):
                bound += c[3]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = items[lists[pivot][0]]
            while pivot + 1 < len(lists) and items[lists[pivot + 1][0]] == item:
                pivot += 1
            # Best scores of the blocks in which the item can stand, and the last item of those blocks.
            best, last = 0.0, None
            for c in lists[:pivot + 1]:
                place = c[0] + int(np.searchsorted(items[c[0]:c[2]], item))
                if place < c[2]:
                    block = (place - c[1]) // BLOCK
                    best += self.block_max[c[4]][block]
                    end = items[min(c[1] + (block + 1) * BLOCK, c[2]) - 1]
                    last = end if last is None else min(last, end)
            if best >= threshold:
                score = 0.0
                for c in lists[:pivot + 1]:
                    c[0] += int(np.searchsorted(items[c[0]:c[2]], item))
                    if c[0] < c[2] and items[c[0]] == item:
                        score += impact[c[0]]
                        c[0] += 1
                if score >= threshold:
                    found.append((int(item), float(score)))
            else:
                after = (item if last is None else last) + 1
                if pivot + 1 < len(lists):
                    after = max(min(after, items[lists[pivot + 1][0]]), item + 1)
                for c in lists[:pivot + 1]:
                    c[0] += int(np.searchsorted(items[c[0]:c[2]], after))
            lists = [c for c in lists if c[0] < c[2]]
        return found


def build_index(ids: list[int], questions: list[str], answers: list[str], threshold: float, piece: int = 64,
                k1: float = 1.2, b: float = 0.75) -> Index:
    """BM25 index of the items' questions and answers together, in even pieces of up to ``piece`` words."""
    asked, told = hashed(questions), hashed(answers)
    whole = [np.concatenate(p) for p in zip(asked, told)]
    pieces = [np.array_split(w, max(1, -(-len(w) // piece))) for w in whole]
    owner, words = np.repeat(np.arange(len(ids)), [len(p) for p in pieces]), [w for p in pieces for w in p]
    many = len(words)
    item = np.repeat(np.arange(many), [len(w) for w in words])
    terms, term = np.unique(np.concatenate(words), return_inverse=True)
    pairs, count = np.unique(term * many + item, return_counts=True)
    term, item = pairs // many, pairs % many
    length = np.array([len(w) for w in words], float)
    df = np.bincount(term, minlength=len(terms))
    idf = np.log(1 + (many - df + 0.5) / (df + 0.5))
    impact = idf[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * length[item] / max(length.mean(), 1)))
    impact /= np.bincount(item, impact, many)[item]
    # Words that matter least come first until they sum to half the threshold; the rest are strong.
    order = np.lexsort((impact, item))
    sums = np.cumsum(impact[order])
    first = np.searchsorted(item[order], np.arange(many))
    weak = sums - np.concatenate([[0], sums])[first][item[order]] <= threshold / 2
    strong = np.ones(len(impact), bool)
    strong[order] = ~weak
    needed = threshold - np.bincount(item[~strong], impact[~strong], many)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    blocks = [np.array([impact[i:min(i + BLOCK, e)].max() for i in range(s, e, BLOCK)])
              for s, e in zip(starts[:-1], starts[1:])]
    parts = [tuple((min(GRAM, max(len(p), 1)), grams(p)) for p in pair) for pair in zip(asked, told)]
    strong = np.searchsorted(term[strong], np.arange(len(terms) + 1)), item[strong], impact[strong]
    return Index(terms, starts, item, impact, blocks, np.array([m.max() for m in blocks]), strong, needed - 1e-9,
                 owner, parts, ids, max(len(w) for w in whole))


def promising_halves(index: Index, term: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Half passages that, with the next one, hold enough strong words of some piece to reach the threshold.

    ``term`` is each word's place in the index or -1, and ``half`` the number of its half passage, in rising
    order. The postings of at most ``POSTINGS`` words and pieces are looked at together, more only for one half.
    """
    (starts, pieces, impact), many = index.strong, len(index.owner)
    term, half = term[term >= 0], half[term >= 0]
    count = starts[term + 1] - starts[term]
    sums, found, at = np.concatenate([[0], np.cumsum(count)]), [], 0
    while at < len(term):
        end = max(int(np.searchsorted(sums, sums[at] + POSTINGS, "right")) - 1, at + 1)
        stop = np.searchsorted(half, half[end - 1] + (half[end - 1] == half[at]))  # whole halves, one at least
        until = np.searchsorted(half, half[stop - 1] + 1, "right")  # the next half completes the last passage
        n = count[at:until]
        posting = np.repeat(starts[term[at:until]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell, place = np.unique(np.repeat(half[at:until], n) * many + pieces[posting], return_inverse=True)
        total = np.bincount(place, impact[posting], len(cell))
        both, needed = total.copy(), index.needed[cell % many]
        following = np.minimum(np.searchsorted(cell, cell + many), max(len(cell) - 1, 0))
        joined = cell[following] == cell + many if len(cell) else np.zeros(0, bool)
        both[joined] += total[following[joined]]
        # Strong words of the second half can do alone, next to weak ones in the first.
        found += [cell[both >= needed] // many, cell[total >= needed] // many - 1]
        at = stop
    found = np.unique(np.concatenate(found)) if found else np.zeros(0, int)
    return found[found >= 0]


def _text_leaks(index: Index, hashes: np.ndarray, term: np.ndarray, passages: set[int], size: int,
                threshold: float, overlap: float) -> list[dict]:
    found = {}
    for p in sorted(passages):
        start = p * (size // 2)
        terms = np.unique(term[start:start + size])
        best = {}
        for piece, score in index.search(terms[terms >= 0], threshold):
            item = int(index.owner[piece])
            best[item] = max(score, best.get(item, 0.0))
        for item, score in best.items():
            near = hashes[max(0, start - index.longest):start + size + index.longest]
            shares = []
            for length, wanted in index.parts[item]:
                here = windows(near, np.array([len(near)]), length)[0]
                shares.append(float(np.isin(wanted, here).mean()) if len(wanted) else 1.0)
            if min(shares) >= overlap and (item not in found or score > found[item]["score"]):
                found[item] = {"item_id": index.ids[item], "score": score, "question_overlap": shares[0],
                               "answer_overlap": shares[1], "start": start, "end": min(start + size, len(hashes))}
    return list(found.values())


LEAK = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, start: int, end: int>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                             ("answer_overlap", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def _finder(shared, size: int, threshold: float, overlap: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        step = size // 2
        for batch in batches:
            leaks = []
            for texts in text_slices(batch.column("text")):
                words = find_words(texts)
                hashes = hash_spans(lower_case(texts.data), words.starts, words.ends)
                at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
                term = np.where(index.terms[at] == hashes, at, -1)
                halves = -(-words.counts // step)
                base = np.cumsum(halves + 1) - halves - 1
                owner = words.text
                half = base[owner] + (np.arange(len(hashes)) - words.borders[:-1][owner]) // step
                hit = promising_halves(index, term, half)
                passages = [set() for _ in range(len(texts))]
                for h in hit.tolist():
                    text = int(np.searchsorted(base, h, "right")) - 1
                    if h - base[text] < halves[text]:
                        passages[text].add(h - int(base[text]))
                for i, (a, b) in enumerate(zip(words.borders[:-1], words.borders[1:])):
                    leaks.append(_text_leaks(index, hashes[a:b], term[a:b], passages[i], size, threshold, overlap)
                                 if passages[i] else [])
            yield pa.record_batch({"row": batch.column("row"), "text": batch.column("text"),
                                   "found": pa.array(leaks, _LEAKS)})
    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, passage_words: int = 128, threshold: float = 0.5,
               overlap: float = 0.5, items_at_once: int = 20_000, words_at_once: int = 2_000_000) -> DataFrame:
    """``docs`` (``text`` and any other columns) with ``leaks``, the benchmark items each text holds.

    ``benchmark`` has item_id and text, or question and answer; of a text, the last sentence is the
    answer. Passages of ``passage_words`` words overlap by half. A leak names the item, its score as
    a share of the item's own, the shares of the question's and the answer's word trigrams found near
    the passage (each at least ``overlap``) and the passage's word positions. Items and texts may have any
    length. Larger benchmarks are searched ``items_at_once``, or about ``words_at_once``, at a time, so the
    broadcast index stays small. Items without words and null texts match nothing. Every row of ``docs`` is returned; repeated items are
    separate items. A ``leaks`` column that ``docs`` has already is replaced.
    """
    spark = docs.sparkSession
    if "question" in benchmark.columns:
        items = benchmark.select("item_id", "question", "answer")
    else:
        items = benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    items = items.where(F.concat_ws("", "question", "answer").rlike(r"[^\x20\x09-\x0D]"))
    others = [c for c in docs.columns if c != "text"]
    result = docs.select(F.struct(*others).alias("row"), "text", F.array().cast(f"array<{LEAK}>").alias("leaks"))
    words = F.regexp_count(F.concat_ws(" ", "question", "answer"), F.lit(r"[^\x20\x09-\x0D]+"))
    count, length = items.agg(F.count("*"), F.sum(words)).first()
    parts = max(-(-count // items_at_once), -(-(length or 0) // words_at_once))
    for part in range(parts):
        chunk = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        ids, questions, answers = [], [], []
        for item_id, question, answer in sorted(chunk, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
            if answer is None and (cut := LAST_SENTENCE.match(question.strip())):
                question, answer = cut.groups()
            ids.append(item_id)
            questions.append(question or "")
            answers.append(answer or "")
        if not ids:
            continue
        shared = spark.sparkContext.broadcast(build_index(ids, questions, answers, threshold, max(1, passage_words // 2)))
        kind = result.schema["row"].dataType.simpleString()
        packed = result.select(F.struct("row", "leaks").alias("row"), "text")
        result = packed.mapInArrow(_finder(shared, passage_words, threshold, overlap),
                                   f"row struct<row: {kind}, leaks: array<{LEAK}>>, text string, found array<{LEAK}>").select(
            "row.row", "text", F.concat("row.leaks", "found").alias("leaks"))
    return result.select(*[F.col("row")[c].alias(c) if c != "text" else F.col("text") for c in docs.columns if c != "leaks"],
                         "leaks")
