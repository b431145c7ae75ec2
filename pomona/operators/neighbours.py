"""Exact cosine k-nearest-neighbour search and the voting classifier on top of it.

Probes are broadcast and every reference is scored where it is read, without a shuffle of
the references, by one task for each core. More probes than fit a broadcast are searched by cells of similar references, most of which a bound
on each probe's k-th distance rules out (:mod:`pomona.operators.cells`). The number of probes is
counted first; both ways give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions import vectors as V
from pomona.operators.cells import exact_knn
from pomona.operators.topk import (PARTIAL_ARROW, PARTIAL_SCHEMA, REF_CHUNK, Apart, ChunkedTopK, apart, merge, score_block,
                                   unit_rows)


def reference_set(dense: DataFrame, dim: int = 100, col: str = "pca_features") -> DataFrame:
    """Distinct labelled ``(path, label, vector)`` rows whose vector is usable."""
    return (dense.where(F.col("label").isNotNull() & V.is_usable(col, dim))
            .select("path", "label", F.col(col).alias("vec")).distinct())


def _matrix(arr: pa.ChunkedArray, dim: int) -> np.ndarray:
    if len(arr) == 0:
        return np.zeros((0, dim))
    flat = arr.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(-1, dim)


def _chunks(batches: Iterable[pa.RecordBatch], rows: int = REF_CHUNK) -> Iterator[pa.Table]:
    """The batches joined up to at least ``rows`` rows, since each scoring also costs work for every probe."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.num_rows for b in some) >= rows:
            yield pa.Table.from_batches(some)
            some = []
    if sum(b.num_rows for b in some):
        yield pa.Table.from_batches(some)


def _broadcast_search(probes: DataFrame, refs: DataFrame, k: int, dim: int,
                      exclude: str | Apart | None) -> DataFrame:
    rule = apart(exclude)
    local = probes.select("probe_id", "vec", *rule.columns).toArrow()
    ids, mat = local["probe_id"].to_numpy(), unit_rows(_matrix(local["vec"], dim))
    own = [local[c].to_numpy().astype(str) for c in rule.columns]
    context = refs.sparkSession.sparkContext
    bc = context.broadcast((ids, mat, own))

    def score(batches):
        p_ids, p_mat, p_own = bc.value
        tk = ChunkedTopK(len(p_ids), k, decimals=rule.decimals)
        for some in _chunks(batches):
            score_block(tk, p_mat, p_own, rule, unit_rows(_matrix(some["vec"], dim)),
                        some["path"].to_numpy().astype(str), some["label"].to_numpy())
        out = tk.rows(p_ids)
        if len(out):
            yield pa.RecordBatch.from_pandas(out, schema=PARTIAL_ARROW, preserve_index=False)

    # Every task returns k rows for each probe, so there are no more tasks than run at once.
    return refs.select("path", "label", "vec").coalesce(context.defaultParallelism).mapInArrow(score, PARTIAL_SCHEMA)


def knn(probes: DataFrame, refs: DataFrame, k: int = 5, dim: int = 100,
        exclude: str | Apart | None = None, max_broadcast_bytes: int = 128 << 20,
        strategy: str | None = None) -> DataFrame:
    """k nearest references per probe.

    ``probes``: ``probe_id bigint, vec array<double>`` (usable vectors only), plus
    ``exclude`` (a column compared with reference ``path``: equal pairs never match; or a rule of
    :class:`pomona.operators.topk.Apart` over the probes' columns).
    ``refs``: ``path, label, vec``. Returns ``probe_id, rank, path, label, distance``.

    Up to ``max_broadcast_bytes`` of probes are broadcast; what is then shuffled is k rows of every probe for
    each core. ``strategy`` (``broadcast`` or ``cells``)
    overrides the choice by size.
    """
    if strategy is None:
        strategy = "broadcast" if probes.count() * (dim * 8 + 64) <= max_broadcast_bytes else "cells"
    if strategy == "cells":
        return exact_knn(probes, refs, k, exclude)
    return merge(_broadcast_search(probes, refs, k, dim, exclude), k)


def vote(neighbours: DataFrame, key: str = "probe_id") -> DataFrame:
    """Majority vote over each probe's neighbours.

    A tied vote goes to the tied label holding the best (lowest) rank; confidence is the
    prediction's votes over the neighbours found. Each probe holds at most k neighbours,
    so collecting them per probe is bounded by k.
    """
    top = (neighbours.groupBy(key)
           .agg(F.array_sort(F.collect_list(F.struct("rank", "label", "distance"))).alias("top5")))
    scored = F.transform("top5", lambda e: F.struct(
        F.size(F.filter("top5", lambda x: x["label"] == e["label"])).alias("votes"),
        (-e["rank"]).alias("neg_rank"), e["label"].alias("label")))
    best = F.array_max(scored)
    return top.select(key, best["label"].alias("prediction"),
                      (best["votes"] / F.size("top5")).alias("confidence"), "top5")


def classify(probes: DataFrame, refs: DataFrame, k: int = 5, dim: int = 100,
             col: str = "pca_features", **search) -> DataFrame:
    """Prediction, confidence, top-k and error for every probe row.

    Probes with a null, zero or wrongly sized vector get ``invalid_vector``; when no
    reference exists every valid probe gets ``no_references``.
    """
    usable = V.is_usable(col, dim)
    valid = probes.where(usable).select("probe_id", F.col(col).alias("vec"))
    found = vote(knn(valid, refs, k, dim, **search))
    empty_top = F.array().cast(found.schema["top5"].dataType)
    out = probes.select("probe_id", usable.alias("_ok")).join(found, "probe_id", "left")
    return out.select(
        "probe_id", "prediction", "confidence",
        F.coalesce(F.col("top5"), empty_top).alias("top5"),
        F.when(~F.col("_ok"), F.lit("invalid_vector"))
         .when(F.col("prediction").isNull(), F.lit("no_references")).alias("error"))


def nearest_rule(neighbours: DataFrame) -> DataFrame:
    """Prediction from the rank-1 neighbour, confidence = cosine similarity."""
    return neighbours.where(F.col("rank") == 1).select(
        "probe_id", F.col("label").alias("prediction"), (1 - F.col("distance")).alias("confidence"))
