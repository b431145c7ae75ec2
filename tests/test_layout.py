"""Spreading small inputs before Python passes, and leaving large ones alone."""

from __future__ import annotations

from pomona.operators.layout import spread


def test_small_input_is_spread_by_key(spark):
    df = spark.range(100).coalesce(1)
    out = spread(df, "id")
    assert out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r["id"] for r in out.collect()) == list(range(100))
    placed = {r["id"]: r["p"] for r in out.selectExpr("id", "spark_partition_id() AS p").collect()}
    again = {r["id"]: r["p"] for r in spread(df, "id").selectExpr(
        "id", "spark_partition_id() AS p").collect()}
    assert placed == again


def test_input_with_enough_partitions_is_unchanged(spark):
    n = spark.sparkContext.defaultParallelism
    df = spark.range(1000).repartition(n * 2)
    assert spread(df, "id") is df
