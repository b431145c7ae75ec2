"""Spreading small inputs over the cluster before CPU-heavy Python passes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over the default parallelism when it arrives in
    fewer partitions than that.

    A small table stored as one file reads as one partition, which would run a per-image or
    per-vector Python pass on a single core. Large inputs already have at least as many
    partitions and are returned unchanged, so no shuffle is added where data is big.
    Call it on a table as it is read: behind a shuffle, counting partitions would run that
    shuffle first. Hashing on a key (not round-robin) keeps the placement identical when a task is retried.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)
