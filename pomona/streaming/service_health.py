"""Hourly service health from the call log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pomona.functions import paths as P
from pomona.functions.responses import parsed_fields

HOURLY_COLUMNS = ["hour_start", "calls", "ok_calls", "failed_calls", "mean_latency_ms"]


def hourly_health(calls: DataFrame, table: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the hourly table: calls, ok and failed calls and mean latency per sent_at hour.

    Every batch stores its distinct calls by the hour they were sent, next to ``table``, and
    counts the hours it touched again from all their stored calls. So a record counts once
    however often and however late it is logged, other hours are not rewritten, and the stream
    keeps no state in memory. Read the result with :func:`read_hourly`.
    """
    stored = f"{table.rstrip('/')}_calls"

    def write(df: DataFrame, batch_id: int) -> None:
        start = P.utc_hour_start("sent_at")
        own = (df.dropDuplicates(["call_id"])
               .select("call_id", start.alias("hour_start"),
                       (parsed_fields("response")["status"] == "ok").alias("ok"), "latency_ms",
                       F.coalesce(F.date_format(start, "yyyy-MM-dd-HH"), F.lit("none")).alias("hour"),
                       F.lit(batch_id).cast("bigint").alias("batch_id")))
        _replace(own, stored, "hour", "batch_id")
        stored_calls = df.sparkSession.read.option("basePath", stored).schema(own.schema).parquet(stored)
        touched = [r["hour"] for r in stored_calls.where(F.col("batch_id") == batch_id)
                   .select("hour").distinct().collect()]
        hourly = (stored_calls.where(F.col("hour").isin(touched)).dropDuplicates(["call_id"])
                  .groupBy("hour", "hour_start")
                  .agg(F.count(F.lit(1)).alias("calls"), F.count_if("ok").alias("ok_calls"),
                       F.avg("latency_ms").alias("mean_latency_ms"))
                  .withColumn("failed_calls", F.col("calls") - F.col("ok_calls")))
        _replace(hourly.select(*HOURLY_COLUMNS, "hour"), table, "hour")

    writer = calls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _replace(df: DataFrame, table: str, *partitions: str) -> None:
    """Write ``df``, replacing only the partitions it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(table))


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The hourly table that :func:`hourly_health` keeps at ``table``."""
    return spark.read.parquet(table).select(*HOURLY_COLUMNS)


HOURLY_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM inference_calls),
o AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM d),
i AS (SELECT *, CASE
        WHEN j IS NULL THEN NULL
        WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.body') = 'VARCHAR'
          THEN CASE WHEN json_valid(j ->> '$.body') THEN (j ->> '$.body')::JSON END
        ELSE j END AS v FROM o),
s AS (SELECT *, CASE
        WHEN response IS NULL THEN 'missing'
        WHEN v IS NULL THEN 'malformed'
        WHEN json_type(v) = 'OBJECT' AND json_exists(v, '$.error') THEN 'error'
        WHEN json_type(v) = 'OBJECT' AND json_exists(v, '$.prediction') THEN 'ok'
        ELSE 'malformed' END AS status FROM i)
SELECT date_trunc('hour', timezone('UTC', sent_at)) AS hour_start, count(*) AS calls,
       count(*) FILTER (WHERE status = 'ok') AS ok_calls,
       count(*) FILTER (WHERE status <> 'ok') AS failed_calls, avg(latency_ms) AS mean_latency_ms
FROM s GROUP BY 1
"""
