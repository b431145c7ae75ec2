"""Operators over the stored feature table: dense view, label counts, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions import vectors as V


def union_shards(*shards: DataFrame) -> DataFrame:
    """Bag union by column name: copies stay, columns missing from a shard read as null."""
    if not shards:
        raise ValueError("no shards to union")
    out = shards[0]
    for other in shards[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def dense_features(shards: DataFrame, col: str = "pca_features") -> DataFrame:
    """Every row kept (bag union of shards), the vector column turned into a dense array."""
    return V.as_dense_array(shards, col)


def table_shape(df: DataFrame, data_columns: int) -> DataFrame:
    """Row count of ``df`` and its number of data columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(data_columns).cast("int").alias("column_count"))


def label_distribution(df: DataFrame) -> DataFrame:
    """Rows per non-null label, every row counted."""
    return (df.where(F.col("label").isNotNull()).groupBy("label")
            .agg(F.count(F.lit(1)).alias("row_count")))


def top_labels(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent labels, count descending then label ascending, ranked 1..n."""
    top = label_distribution(df).orderBy(F.desc("row_count"), "label").limit(n)
    w = Window.orderBy(F.desc("row_count"), "label")
    return top.select(F.row_number().over(w).alias("rank"), "label", "row_count")


def label_sketches(df: DataFrame, period: str, tracked: int = 4096) -> DataFrame:
    """A small summary of the ``label`` counts of each ``period``: ``period, sketch, row_count``.

    Summaries of any periods add up, so counts of a longer time don't need the rows again. While up to
    three quarters of ``tracked`` labels occur, rounded up to a power of two, counts are exact; beyond that,
    each is off by at most 3.5 / ``tracked`` of all rows.
    """
    return df.where("label IS NOT NULL").groupBy(period).agg(
        F.call_function("approx_top_k_accumulate", F.col("label"), F.lit(tracked)).alias("sketch"),
        F.count(F.lit(1)).alias("row_count"))


def top_sketched_labels(sketches: DataFrame, n: int = 20, tracked: int = 4096) -> DataFrame:
    """The ``n`` most frequent labels of all ``sketches`` together: ``rank, label, row_count``."""
    # Grouped, since no sketches at all can't be combined.
    counted = sketches.groupBy(F.lit(1)).agg(F.call_function("approx_top_k_combine", F.col("sketch")).alias("all"))
    items = counted.select(F.inline(F.call_function("approx_top_k_estimate", F.col("all"), F.lit(tracked))))
    top = items.orderBy(F.desc("count"), "item").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "item"))
    return top.select(rank.alias("rank"), F.col("item").alias("label"), F.col("count").alias("row_count"))


def keep_top_labels(df: DataFrame, n: int = 15, counted: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose label is among the ``n`` most frequent labels of ``counted``.

    The top-label table has at most ``n`` rows, so broadcasting it is bounded by ``n``.
    """
    top = top_labels(df if counted is None else counted, n).select("label")
    return df.join(F.broadcast(top), "label", "left_semi")


def preview(df: DataFrame, n: int = 20, order=("path", "shard")) -> DataFrame:
    """First ``n`` rows in ``order``, numbered from 1 (a top-n per task, then n rows meet)."""
    first = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.withColumn("position", F.row_number().over(w))


def check_vectors(shards: DataFrame, dim: int = 100, col: str = "pca_features") -> DataFrame:
    """One row per distinct stored row with its copy count and a status.

    status (first match): null_vector, wrong_dimension, zero_vector, else ok.
    """
    grouped = (shards.groupBy("path", "label", col, "shard")
               .agg(F.count(F.lit(1)).alias("copies")))
    v = F.col(col)
    status = (F.when(v.isNull(), "null_vector")
              .when(V.stored_dimension(v) != dim, "wrong_dimension")
              .when(V.is_all_zero(v), "zero_vector")
              .otherwise("ok"))
    return grouped.select("path", "label", col, "shard", status.alias("status"),
                          F.col("label").isNull().alias("label_missing"), "copies")
