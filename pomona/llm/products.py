"""Exact search for the largest inner products, with the threshold algorithm.

Every task holds its vectors in blocks and sorts each block once per dimension. A query walks these
lists from the end that its component favours, all at the same depth. What it has not met by then
scores at most the sum of its components times the values at that depth. Once this bound is below
the query's k-th best score, the rest of the block is left unread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.operators.layout import spread

BLOCK = 4096  # vectors sorted together
NONE = np.iinfo(np.int64).min  # score of a rank that is still free


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and integer matrix of the usable vectors of an Arrow column, by number of components."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    bad = np.concatenate([[0], np.cumsum(~(np.abs(values) < 2.0 ** 63))])  # not a number fails too
    usable = (lengths > 0) & (bad[starts[1:]] == bad[starts[:-1]])
    for size in np.unique(lengths[usable]).tolist():
        rows = np.flatnonzero(usable & (lengths == size))
        yield rows, values[starts[rows][:, None] + np.arange(size)].astype(np.int64)


@dataclass
class Queries:
    """Queries of one length, and the best vectors each has met so far."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    scores: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)

    def __post_init__(self):
        self.scores = np.full((len(self.ids), self.k), NONE)
        self.found = np.zeros((len(self.ids), self.k), np.int64)

    def meet(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray, small: bool) -> None:
        """Score ``vectors``, in ascending order of ``ids``, for the queries ``who``."""
        own, place = self.ids[who][:, None] == ids, np.arange(len(ids))
        k = min(self.k, len(ids))
        # Of equal scores the smaller id is better, which stands first.
        if small:
            score = self.vectors[who].astype(float) @ vectors.T.astype(float)
            order = np.where(own, np.inf, place - score * len(ids))
            best = np.argpartition(order, k - 1, axis=1)[:, :k]
            score = score.astype(np.int64)
        else:
            score = self.vectors[who] @ vectors.T
            best = np.lexsort((np.broadcast_to(place, score.shape), ~score, own), axis=1)[:, :k]
        score, own = np.take_along_axis(score, best, 1), np.take_along_axis(own, best, 1)
        score = np.concatenate([self.scores[who], np.where(own, NONE, score)], axis=1)
        found = np.concatenate([self.found[who], ids[best]], axis=1)
        order = np.lexsort((found, ~score), axis=1)[:, :self.k]
        self.scores[who], self.found[who] = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Meet all vectors of a block that can be among a query's best."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        m, size = vectors.shape
        everyone = np.arange(len(self.ids))
        largest = float(np.abs(self.vectors.astype(float)).max()) * float(np.abs(vectors.astype(float)).max())
        if largest * size * m >= 2.0 ** 52:  # sums may be inexact in floating point, and so would be the bounds
            return self.meet(everyone, ids, vectors, small=False)
        by_value = np.argsort(vectors, axis=0)
        lists = np.take_along_axis(vectors, by_value, 0).astype(float)
        # Depths double. Where the lists walked would hold as many entries as the block, it is read whole.
        depths = np.append(0, 2 ** np.arange((m // size).bit_length()))
        depths = depths[depths < m]
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        bound = up @ lists[m - 1 - depths].T + down @ lists[depths].T
        reach = np.count_nonzero(bound >= self.scores[:, -1:], axis=1)  # bounds fall with the depth
        self.meet(everyone[reach == len(depths)], ids, vectors, small=True)
        for q in np.flatnonzero((reach > 0) & (reach < len(depths))).tolist():
            depth, rising = depths[reach[q]], self.vectors[q] > 0
            met = np.unique(np.append(by_value[m - depth:, rising], by_value[:depth, ~rising]))
            self.meet(everyone[q:q + 1], ids[met], vectors[met], small=True)


def _searcher(shared, k: int, scale: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {size: Queries(ids, vectors, k) for size, (_, ids, vectors) in shared.value.items()}
        held = {size: [] for size in queries}

        def flush(size: int) -> None:
            ids, vectors = (np.concatenate(part) for part in zip(*held[size]))
            for at in range(0, len(ids), BLOCK):
                queries[size].search(ids[at:at + BLOCK], vectors[at:at + BLOCK])
            held[size] = []

        for batch in batches:
            ids = batch.column("id").to_numpy()
            for rows, vectors in whole_vectors(batch.column("vector"), scale):
                size = vectors.shape[1]
                if size in queries:
                    held[size].append((ids[rows], vectors))
                    if sum(len(part) for part, _ in held[size]) >= BLOCK:
                        flush(size)
        for size, q in queries.items():
            if held[size]:
                flush(size)
            row, place = np.nonzero(q.scores != NONE)
            yield pa.record_batch({"query": shared.value[size][0][row], "query_id": q.ids[row],
                                   "vec_id": q.found[row, place], "score": q.scores[row, place]})
    return search


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024,
                 components_at_once: int = 4_000_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each of ``queries``.

    Both hold ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored. Products
    are taken of whole numbers, ``floor(scale * component)``. Returns query_id, rank (from 1), vec_id
    and score, equal scores by ascending vec_id. A row never finds rows of its own id. A vector without
    an id or components, or with one that is null, not finite or beyond 64 bits once scaled, takes no part;
    vectors of different lengths don't meet. Scores must fit 64 bits. A repeated query is answered once, and
    repeated vectors each take a rank.

    Queries are sent to all tasks in parts of about ``components_at_once`` numbers, one pass over
    ``vectors`` each, so a broadcast stays small however many there are.
    """
    spark = vectors.sparkSession
    asked = queries.where("vec_id is not null").select("vec_id", "embedding").distinct()
    parts = 1 + (asked.agg(F.sum(F.greatest(F.size("embedding"), F.lit(0)))).first()[0] or 0) // components_at_once
    rows = spread(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"),
                                                             F.col("embedding").alias("vector")), "id")
    found = None
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, by_size = own.column("vec_id").to_numpy().astype(np.int64), {}
        column = own.column("embedding").combine_chunks()
        for at, whole in whole_vectors(column, scale):
            by_size[whole.shape[1]] = at, ids[at], whole
        met = rows.mapInArrow(_searcher(spark.sparkContext.broadcast(by_size), k, scale),
                              "query long, query_id long, vec_id long, score long").withColumn("part", F.lit(part))
        found = met if found is None else found.unionByName(met)
    rank = F.row_number().over(Window.partitionBy("part", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
