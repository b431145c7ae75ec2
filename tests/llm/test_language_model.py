from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from pomona.llm.language_model import class_bigram_scores
from tests.llm import plain


def check_base(docs, scored, held):
    """Known tokens and the base score against plain counting."""
    counts = Counter()
    for i, text in docs:
        if not held(i):
            counts.update([*plain.words(plain.lower(text)), "\n"])
    total = sum(counts.values())
    expected = []
    for i, text in docs:
        tokens = [*plain.words(plain.lower(text)), "\n"]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        expected.append((str(i), len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    got = [(str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored]
    assert sorted(got) == sorted(expected)


def test_scores_and_held_out_likelihood(spark):
    """Two made-up languages that never mix: classes must predict held-out texts better."""
    chance = random.Random(3)
    vocabularies = [[f"{c}{i}" for i in range(60)] for c in "pq"]
    docs = [(i, " ".join(chance.choice(vocabularies[i % 2]) for _ in range(60))) for i in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    scored = class_bigram_scores(df, F.col("doc_id") % 5 == 0, classes=4).collect()
    check_base(docs, scored, lambda i: i % 5 == 0)
    held = [r for r in scored if r.held_out]
    assert len(held) == 40
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_rare_words_take_the_class_of_their_neighbours(spark):
    """Two made-up languages whose words all end alike; only the frequent ones are clustered themselves."""
    chance = random.Random(4)
    frequent, rare = ([[f"{c}{n}{i}same" for i in range(count)] for c in "pq"] for n, count in (("a", 4), ("b", 300)))
    docs = [(i, " ".join(chance.choice(chance.choice([frequent, rare])[i % 2]) for _ in range(80))) for i in range(300)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    held = class_bigram_scores(df, F.col("doc_id") % 5 == 0, classes=4, clustered=8).where("held_out").collect()
    one_language_less = math.log10(2) * sum(r.n_tokens for r in held)
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.6 * one_language_less


def test_small_lexicon_changes_no_count(spark, odd_docs):
    scored = class_bigram_scores(odd_docs, F.lit(False), lexicon=4, clustered=2).collect()
    check_base([(r.doc_id, r.text) for r in odd_docs.collect()], scored, lambda i: False)


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert class_bigram_scores(no_docs, F.lit(False)).collect() == []
    scored = class_bigram_scores(odd_docs, F.lit(True)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in scored} == {(0, 0, 0.0)}
