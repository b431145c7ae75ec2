"""Identify probe vectors continuously against a static stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pomona.operators import neighbours as N
from pomona.streaming.sinks import latest_by_key, write_batch


def identify_stream(probes: DataFrame, refs: DataFrame, table: str, checkpoint: str,
                    k: int = 5, dim: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Start classifying each micro-batch of probes by a vote of their k nearest references.

    ``refs`` is computed once and persisted for the life of the stream. Results go to
    ``table`` in one partition per batch; a replayed batch replaces its partition, so
    no probe is emitted twice.
    """
    refs = refs.persist()

    def run(batch: DataFrame, batch_id: int) -> None:
        result = N.classify(batch.select("probe_id", "pca_features"), refs, k, dim)
        write_batch(result, table, batch_id)

    writer = probes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_identified(spark: SparkSession, table: str) -> DataFrame:
    """The identification of every probe seen so far (the latest batch's answer per probe)."""
    return latest_by_key(spark.read.parquet(table), "probe_id").select(
        "probe_id", "prediction", "confidence", "top5", "error")
