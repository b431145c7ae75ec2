"""Output tables in versions, so that no run touches files that an earlier result still reads.

Every store has its own folder of outputs under the tables folder, and every run writes a new
version there. A finished version becomes current by one small file named after it, created in
a single step; readers take the newest such name. Older versions stay until they are cleaned up.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pomona.session import tables_dir


def _hadoop(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def output_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where the versions of output ``name`` of the store at ``root`` lie."""
    store = hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:32]
    return f"{tables_dir(spark)}/{store}/{name}"


def new_version(spark: SparkSession, root: str, name: str) -> str:
    """An unused folder for the next version of output ``name`` of the store at ``root``."""
    made = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_folder(spark, root, name)}/{made}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> str:
    """Make a finished version the current one."""
    folder, name = version.rsplit("/", 1)
    fs, marker = _hadoop(spark, f"{folder}/_published/{name}")
    fs.create(marker).close()
    return version


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest published version of an output, None if there is none."""
    return newest_published(spark, output_folder(spark, root, name))


def newest_published(spark: SparkSession, folder: str) -> str | None:
    """The published version in ``folder`` whose name comes last, None if there is none."""
    fs, markers = _hadoop(spark, f"{folder}/_published")
    if not fs.exists(markers):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(markers)]
    return f"{folder}/{max(names)}" if names else None


def stored(df: DataFrame, root: str, name: str, partition_by: str | None = None,
           spark: SparkSession | None = None) -> DataFrame:
    """``df`` written as the next version of output ``name``, published and read back (in session ``spark`` if given)."""
    spark = spark or df.sparkSession
    version = new_version(spark, root, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(version)
    return spark.read.schema(df.schema).parquet(publish(spark, version)).select(df.columns)
