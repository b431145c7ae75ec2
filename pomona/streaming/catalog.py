"""Keep a current-catalog table up to date from a stream of listed object versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pomona.sources.versions import newest_published, publish
from pomona.streaming.sinks import latest_by_key, write_batch


def upsert_catalog(versions: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None, compact_every: int = 100) -> StreamingQuery:
    """Start the upsert: per path, the version with the latest modification_time (ties
    to the larger object_id) and the number of versions seen.

    The current version of every key lives in the streaming state store, so a version
    that arrives after a newer one never replaces it. Each micro-batch adds the keys it changed,
    with their current values, to ``table`` as one change set. Every ``compact_every`` batches the
    whole catalog is written anew, and readers skip the change sets before it. Read the catalog with
    :func:`read_catalog`.
    """
    latest = F.max_by(F.struct("length", "modification_time", "etag", "object_id"),
                      F.struct("modification_time", "object_id"))
    current = (versions.groupBy("path")
               .agg(latest.alias("cur"), F.count(F.lit(1)).alias("versions"))
               .select("path", "cur.length", "cur.modification_time", "cur.etag", "versions"))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{table}/changes", batch_id)
        whole = f"{table}/whole/{batch_id:019d}"
        if (batch_id + 1) % compact_every == 0 and newest_published(df.sparkSession, f"{table}/whole") != whole:
            read_catalog(df.sparkSession, table).write.mode("overwrite").parquet(whole)
            publish(df.sparkSession, whole)

    writer = (current.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The catalog as it stands: the newest change of every path."""
    changes = spark.read.parquet(f"{table}/changes")
    whole = newest_published(spark, f"{table}/whole")
    if whole:
        last = int(whole.rsplit("/", 1)[1])
        changes = changes.where(F.col("batch_id") > last).unionByName(
            spark.read.parquet(whole).withColumn("batch_id", F.lit(last).cast("bigint")))
    return latest_by_key(changes, "path").select("path", "length", "modification_time", "etag", "versions")
