"""Follow how much each area of the store holds, day by day, from a stream of object versions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from pomona.functions.paths import utc_day
from pomona.sources.versions import newest_published, publish

CHANGES = "area string, day date, files long, bytes long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def day_changes(versions: dict) -> dict:
    """Files and bytes that one key adds on each day, from its last version of every day.

    A later version takes back the size of the one before it.
    """
    changes, before = {}, None
    for day in sorted(versions):
        length = versions[day][2]
        changes[day] = (1, length) if before is None else (0, length - before)
        before = length
    return changes


class KeyVersions(StatefulProcessor):
    """Keeps each key's last version of every day, and hands on what new versions change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day date", "at long, object_id long, length long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known = {day[0]: tuple(version) for day, version in self.days.iterator()}
        versions = dict(known)
        for row in rows:
            version = (row.at, row.object_id, row.length)
            if row.day not in versions or version > versions[row.day]:
                versions[row.day] = version
        for day, version in versions.items():
            if known.get(day) != version:
                self.days.updateValue((day,), version)
        before, area = day_changes(known), key[0].split("/", 1)[0] if "/" in key[0] else ""
        for day, (files, size) in day_changes(versions).items():
            old_files, old_size = before.get(day, (0, 0))
            if day not in before or (files, size) != (old_files, old_size):
                yield Row(area=area, day=day, files=files - old_files, bytes=size - old_size)


def storage_growth(versions: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start following ``versions`` (``path, length, modification_time, object_id``), in any order.

    The area is the first folder of a path, empty without one. After every batch, the daily table in
    ``table`` is written anew; it has a row for each area and UTC day, whatever the number of files.
    A late version corrects its own day and later ones. A batch repeated after a stop counts once: it
    starts from the state and the daily table before it. Read the table with :func:`read_growth`.
    """
    spark = versions.sparkSession
    dated = versions.select("path", "object_id", "length", utc_day("modification_time").alias("day"),
                            F.unix_micros("modification_time").alias("at"))
    changes = dated.groupBy("path").transformWithState(
        KeyVersions(), CHANGES, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, f"{table}/{batch_id:019d}"
        newest = newest_published(session, table)
        if newest == version:
            return
        if newest:
            batch = batch.unionByName(session.read.parquet(newest).select("area", "day", "files", "bytes"))
        days = batch.groupBy("area", "day").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
        until = Window.partitionBy("area").orderBy("day")
        days.withColumns({"file_count": F.sum("files").over(until), "total_bytes": F.sum("bytes").over(until)}).write.mode(
            "overwrite").parquet(version)
        publish(session, version)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    # State of many values per key needs this store; a query keeps the setting that it starts with.
    setting = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, setting)


def read_growth(spark: SparkSession, table: str) -> DataFrame:
    """``area, day, file_count, total_bytes`` at the end of each day, as of the newest batch."""
    return spark.read.parquet(newest_published(spark, table)).select("area", "day", "file_count", "total_bytes")


STORAGE_GROWTH_SQL = """
WITH versions AS (
  SELECT path, CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS area,
    modification_time::TIMESTAMP::DATE AS day,
    arg_max(length, modification_time::VARCHAR || lpad(object_id::VARCHAR, 20, '0')) AS length
  FROM bucket_objects GROUP BY ALL),
changes AS (
  SELECT area, day, count(*) FILTER (before IS NULL) AS files, sum(length - coalesce(before, 0)) AS bytes
  FROM (SELECT *, lag(length) OVER (PARTITION BY path ORDER BY day) AS before FROM versions) GROUP BY ALL)
SELECT area, day, (sum(files) OVER until_day)::BIGINT AS file_count, (sum(bytes) OVER until_day)::BIGINT AS total_bytes
FROM changes WINDOW until_day AS (PARTITION BY area ORDER BY day)
"""
