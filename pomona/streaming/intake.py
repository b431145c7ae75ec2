"""Take uploads as they arrive: validate, store good files, quarantine bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pomona.operators import uploads as U
from pomona.session import cut
from pomona.sources.files import name_problem, write_files
from pomona.streaming.sinks import latest_by_key, write_batch


def intake(uploads: DataFrame, files_dir: str, status_table: str, quarantine_table: str,
           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the intake. Per batch: decide each upload's status, write accepted files
    (latest upload per file name), record quarantined rows and every status. A file that
    does not decode is quarantined with its sniffed format as reason. An accepted one whose
    name no file can have is kept in the quarantine table too, with that as its reason.

    Uploads may arrive in any order: a file stays as it is if an earlier batch wrote a later upload of
    its name, so the files are those of a one-off export.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        checked = cut(U.inspected(batch))
        reason = F.when(~F.col("is_valid"), F.col("format"))
        latest = U.latest_per_name(checked.where("is_valid"))
        if batch_id > 0:
            known = batch.sparkSession.read.parquet(status_table).where((F.col("batch_id") < batch_id) & (F.col("status") == "accepted"))
            known = known.select(F.col("file_name").alias("name"), F.struct("uploaded_at", "upload_id").alias("version"))
            newer = (F.col("name") == F.col("file_name")) & (F.col("version") > F.struct("uploaded_at", "upload_id"))
            latest = latest.join(known, newer, "left_anti")
        write_files(latest, files_dir)
        aside = checked.withColumn("reason", F.coalesce(reason, name_problem(files_dir)))
        write_batch(aside.where("reason IS NOT NULL").select(
            "upload_id", "file_name", "content_type", "uploaded_at", "content", "reason"),
            quarantine_table, batch_id)
        write_batch(checked.select(
            "upload_id", "file_name", "uploaded_at", F.when(F.col("is_valid"), "accepted").otherwise("quarantined").alias("status"),
            reason.alias("reason")), status_table, batch_id)

    writer = uploads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The intake status of every upload seen so far."""
    return latest_by_key(spark.read.parquet(table), "upload_id").select(
        "upload_id", "file_name", "status", "reason")
