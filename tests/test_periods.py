"""Far positions found by counting, and label counts of any period from daily summaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pomona.operators import catalog as C
from pomona.operators import features as FT


@pytest.mark.parametrize("index", [0, 3, 40, 400, 2999, 3000])
def test_positions_found_by_counting_equal_ranked_ones(spark, index):
    """One category holds most rows, one has too few, and one is null."""
    rows = [("big" if i % 10 else "small", f"p{i * 7919 % 10_007:05d}") for i in range(3300)] + [("one", "x"), (None, "y")]
    df = spark.createDataFrame(rows, "label string, path string").repartition(7)
    expected = {label: sorted(p for l, p in rows if l == label)[index:index + 1] for label in {l for l, _ in rows}}
    found = C.nth_per_group(df, index, ranked=0).collect()
    assert sorted((repr(r.label), r.path) for r in found) == sorted((repr(l), p[0]) for l, p in expected.items() if p)


def test_daily_summaries_add_up_within_their_bound(spark):
    rng, tracked = random.Random(8), 64
    rows = [(day, f"l{min(int(rng.paretovariate(0.7)), 3000)}") for day in range(12) for _ in range(1500)] + [(3, None)]
    df = spark.createDataFrame(rows, "day int, label string")
    exact = FT.label_sketches(df, "day").where(F.col("day").between(2, 5))
    want = Counter(label for day, label in rows if 2 <= day <= 5 and label)
    top = sorted(want.items(), key=lambda item: (-item[1], item[0]))[:10]
    assert [tuple(r) for r in FT.top_sketched_labels(exact, 10).collect()] == [(i, *item) for i, item in enumerate(top, 1)]
    assert exact.agg(F.sum("row_count")).first()[0] == sum(want.values())
    rough = FT.top_sketched_labels(FT.label_sketches(df, "day", tracked), 10, tracked).collect()
    whole = Counter(label for _, label in rows)
    assert all(abs(r.row_count - whole[r.label]) <= 3.5 / tracked * len(rows) for r in rough)
    assert {r.label for r in rough} >= {label for label, n in whole.items() if n > 2 * 3.5 / tracked * len(rows)}
    assert FT.top_sketched_labels(exact.limit(0), 10).collect() == []
