"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from pomona.session import scratch_path

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the cluster's shared checkpoint folder and
    read back, so that later passes and tasks rerun after a lost executor read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned, once all that was made of them is written too."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
