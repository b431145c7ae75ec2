"""Writers: feature tables, keyed appends and per-row file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.session import cut


def write_features(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with the feature columns as Parquet, optionally partitioned."""
    writer = df.select("path", "label", "pca_features").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def merge_by_key(spark: SparkSession, rows: DataFrame, table: str, key: str) -> int:
    """Append to the Parquet table at ``table`` the rows whose ``key`` it does not hold yet.

    Existing rows are never rewritten. The append is one committed write: a stopped job
    leaves no partial files, and a rerun finds the keys present and appends nothing.
    Returns the number of rows appended.
    """
    existing = spark.read.parquet(table).select(key).distinct()
    new = rows.join(existing, key, "left_anti").select(*spark.read.parquet(table).columns)
    new = cut(new)
    count = new.count()
    if count:
        new.write.mode("append").parquet(table)
    return count
