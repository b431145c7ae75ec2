from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pomona.llm import decontaminate
from pomona.llm.decontaminate import _finder, build_index, find_leaks, hashed

CHANCE = random.Random(7)
WORDS = [f"w{i}" for i in range(300)]


def sentence(n: int) -> str:
    return " ".join(CHANCE.choice(WORDS) for _ in range(n)) + "."


def test_search_returns_all_items_above_the_threshold():
    items = [sentence(20) for _ in range(200)]
    index = build_index(list(range(200)), items, [""] * 200, 0.3)
    for _ in range(30):
        terms = np.unique(np.array([CHANCE.randrange(len(index.terms)) for _ in range(60)]))
        scores = np.zeros(200)
        for t in terms:
            part = slice(index.starts[t], index.starts[t + 1])
            scores[index.items[part]] += index.impact[part]
        for threshold in (0.1, 0.3):
            assert {i for i, _ in index.search(terms, threshold)} == set(np.flatnonzero(scores >= threshold).tolist())


def test_leaks_are_found_anywhere_and_clean_texts_are_not(spark):
    items = [(i, f"{sentence(25)} {sentence(6)}") for i in range(40)] + [(98, None), (99, " ")]
    docs = [(i, f"{sentence(i * 9 + 1)} {items[i][1].upper() if i % 2 else items[i][1]} {sentence(30)}") for i in range(40)]
    docs += [(100 + i, sentence(300)) for i in range(20)] + [(200, items[3][1].rsplit(". ", 1)[0])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (20_000, 15):
        rows = find_leaks(df, benchmark, items_at_once=at_once).collect()
        assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == {(i, i) for i in range(40)}


def test_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "same words here now"), (1, "same words here now")], "item_id long, text string")
    rows = find_leaks(odd_docs, benchmark).collect()
    assert len(rows) == odd_docs.count() and set(odd_docs.columns) < set(rows[0].asDict())
    assert {r.doc_id for r in rows if r.leaks} == {4, 5}
    assert find_leaks(no_docs, benchmark).collect() == []
    assert all(r.leaks == [] for r in find_leaks(odd_docs, benchmark.limit(0)).collect())


def test_items_of_any_length_are_found(spark):
    """Whole copies of items of up to a thousand words, inside longer texts and at their ends."""
    sizes = [60, 129, 250, 300, 400, 700, 1000]
    items = [(i, f"{sentence(n - 8)} {sentence(8)}") for i, n in enumerate(sizes)]
    docs = [(i, f"{sentence(37 * i + 1)} {text} {sentence(90)}") for i, text in items] + [(100 + i, text) for i, text in items]
    docs += [(200 + i, sentence(1500)) for i in range(10)]
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == {(i + j, i) for i in range(len(sizes)) for j in (0, 100)}


@pytest.mark.parametrize("postings", [1, 3000, 4_000_000])
def test_every_passage_above_the_threshold_is_searched(monkeypatch, postings):
    """Texts made of parts of items, cut at random places, against a search of all passages."""
    monkeypatch.setattr(decontaminate, "POSTINGS", postings)
    items = [sentence(40) for _ in range(60)]
    index = build_index(list(range(60)), items, [""] * 60, 0.5)
    texts = []
    for _ in range(80):
        words = sentence(CHANCE.randrange(400)).split()
        for item in CHANCE.sample(items, 3):
            at = CHANCE.randrange(len(words) + 1)
            words[at:at] = item.split()[CHANCE.randrange(15):]
        texts.append(" ".join(words))
    batch = pa.record_batch({"row": pa.array(range(80)), "text": pa.array(texts)})
    found = next(_finder(SimpleNamespace(value=index), 128, 0.5, 0.0)(iter([batch]))).column("found").to_pylist()
    for text, leaks in zip(texts, found):
        hashes = hashed([text])[0]
        at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
        term = np.where(index.terms[at] == hashes, at, -1)
        wanted = set()
        for start in range(0, len(term), 64):
            terms = np.unique(term[start:start + 128])
            wanted |= {i for i, _ in index.search(terms[terms >= 0], 0.5)}
        assert {leak["item_id"] for leak in leaks} == wanted
