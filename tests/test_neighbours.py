"""Nearest-neighbour search, vote and approximate search against brute-force NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pomona.operators import neighbours as N

DIM = 6


def _brute(probes: dict, refs: list, k: int) -> dict:
    """probe_id -> [(path, label, distance)] by distance (rounded to 12 places), then path."""
    out = {}
    for pid, p in probes.items():
        scored = []
        for path, label, v in refs:
            d = 1 - float(np.dot(p, v) / (np.linalg.norm(p) * np.linalg.norm(v)))
            scored.append((round(d, 12), path.encode(), path, label, d))
        scored.sort()
        out[pid] = [(s[2], s[3], s[4]) for s in scored[:k]]
    return out


def _frames(spark, rng, n_probes=15, n_refs=40):
    refs = []
    for i in range(n_refs):
        v = rng.normal(size=DIM).round(2)
        refs.append((f"r/{i:03d}", f"L{i % 4}", v))
    # exact copies under other paths, so distance ties occur
    refs.append(("r/dup-a", "L1", refs[3][2].copy()))
    refs.append(("r/dup-b", "L2", refs[3][2].copy()))
    probes = {i: rng.normal(size=DIM).round(2) for i in range(n_probes)}
    probes[100] = refs[3][2] * 2.0  # same direction as three references
    ref_df = spark.createDataFrame([(p, l, [float(x) for x in v]) for p, l, v in refs],
                                   "path string, label string, vec array<double>")
    probe_df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in probes.items()],
                                     "probe_id bigint, vec array<double>")
    return probes, refs, probe_df, ref_df


def _as_dict(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["probe_id"], r["rank"])):
        out.setdefault(r["probe_id"], []).append((r["path"], r["label"], r["distance"]))
    return out


def test_fewer_references_than_k(spark):
    refs = spark.createDataFrame([("a", "x", [1.0, 0.0]), ("b", "y", [0.0, 1.0])],
                                 "path string, label string, vec array<double>")
    probes = spark.createDataFrame([(1, [1.0, 1.0])], "probe_id bigint, vec array<double>")
    rows = N.knn(probes, refs, k=5, dim=2).orderBy("rank").collect()
    assert [(r["rank"], r["path"]) for r in rows] == [(1, "a"), (2, "b")]


def test_exclusion_drops_self_match(spark):
    refs = spark.createDataFrame([("a", "x", [1.0, 0.0]), ("b", "y", [1.0, 0.1])],
                                 "path string, label string, vec array<double>")
    probes = spark.createDataFrame([(1, [1.0, 0.0], "a")],
                                   "probe_id bigint, vec array<double>, own string")
    rows = N.knn(probes, refs, k=5, dim=2, exclude="own").collect()
    assert [r["path"] for r in rows] == ["b"]


def test_vote_ties_go_to_best_rank(spark):
    nb = spark.createDataFrame(
        [(1, 1, "A", 0.1), (1, 2, "B", 0.2), (1, 3, "B", 0.3), (1, 4, "A", 0.4), (1, 5, "C", 0.5),
         (2, 1, "C", 0.1), (2, 2, "B", 0.2), (2, 3, "B", 0.3)],
        "probe_id bigint, rank int, label string, distance double")
    got = {r["probe_id"]: (r["prediction"], r["confidence"]) for r in N.vote(nb).collect()}
    assert got[1] == ("A", pytest.approx(0.4))
    assert got[2] == ("B", pytest.approx(2 / 3))


def test_classify_reports_invalid_and_missing(spark):
    # made-up vectors: one valid, one all-zero, one null, one of the wrong length
    probes = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0])],
        "probe_id bigint, pca_features array<double>")
    refs = spark.createDataFrame([("a", "x", [1.0, 0.0])],
                                 "path string, label string, vec array<double>")
    got = {r["probe_id"]: r for r in N.classify(probes, refs, k=5, dim=2).collect()}
    assert got[1]["prediction"] == "x" and got[1]["error"] is None
    assert len(got[1]["top5"]) == 1
    for pid in (2, 3, 4):
        assert got[pid]["error"] == "invalid_vector" and got[pid]["top5"] == []
    none = N.classify(probes, refs.where("false"), k=5, dim=2).collect()
    assert {r["probe_id"]: r["error"] for r in none}[1] == "no_references"


def _clusters(spark, n_refs=1200, n_probes=60, dim=8):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, dim))
    refs = [(f"q{i:04d}", "L", [float(x) for x in centres[i % 12] + 0.05 * rng.normal(size=dim)]) for i in range(n_refs)]
    probes = [(j, [float(x) for x in centres[j % 12] + 0.05 * rng.normal(size=dim)]) for j in range(n_probes)]
    return (spark.createDataFrame(probes, "probe_id bigint, vec array<double>"),
            spark.createDataFrame(refs, "path string, label string, vec array<double>"))


def test_thousands_of_probes_are_searched_without_moving_references(spark, monkeypatch):
    monkeypatch.setattr(N, "exact_knn", None)  # the search by cells, which shuffles references
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(9000, 100))
    refs = spark.createDataFrame([(f"r/{i}", "L", v.tolist()) for i, v in enumerate(vectors[:60])],
                                 "path string, label string, vec array<double>").repartition(40)
    probes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "probe_id bigint, vec array<double>")
    found = N.knn(probes, refs, k=1).orderBy("probe_id").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [r["path"] for r in found] == [f"r/{i}" for i in (unit @ unit[:60].T).argmax(axis=1)]
    # each task returns k rows for every probe
    partial = N._broadcast_search(probes.limit(5), refs, 1, 100, None)
    assert partial.count() <= 5 * spark.sparkContext.defaultParallelism


def test_a_task_scores_small_batches_together():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(s, s + 3))}) for s in range(0, 30, 3)]
    chunks = list(N._chunks(iter(batches), rows=12))
    assert [len(c) for c in chunks] == [12, 12, 6] and [n for c in chunks for n in c["n"].to_pylist()] == list(range(30))


def _reduced(rng, n: int, dim: int = 100) -> np.ndarray:
    """Made-up vectors whose values shrink from first to last, as those of principal components do."""
    return rng.normal(size=(n, dim)) * 0.9 ** np.arange(dim)
