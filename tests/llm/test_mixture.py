from __future__ import annotations

import pytest

from pomona.llm.mixture import mix_sources, source_targets
from pyspark.sql import functions as F


def level(sizes: list[int], cap: int) -> list[float]:
    """Targets by repeated resharing of what exceeds the caps."""
    weights, targets = [i % 3 + 1 for i in range(len(sizes))], [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if rate * weights[i] > cap * sizes[i]}
        for i in full or open_:
            targets[i] = cap * sizes[i] if full else rate * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 100, 2, 50, 0], [5], [1, 1, 1000]])
def test_targets_equal_repeated_resharing(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n, 1) for i, n in enumerate(sizes)], "source string, source_size long, documents long")
    got = {r.source: r.target for r in source_targets(df, F.col("place") % 3 + 1, 3).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(level(sizes, 3))


def test_taken_words_meet_the_targets(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least("id", F.lit(4000)) % 4).alias("source"),
                                  F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"))
    rows = mix_sources(df).collect()
    assert len(rows) == 5000 and all(r.taken == r.copies * r.size <= 3 * r.size for r in rows)
    source = {r.doc_id: r.source for r in df.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(rows) == sorted(mix_sources(df.repartition(7)).collect())


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.target is not None for r in rows)
    assert mix_sources(no_docs).collect() == []
