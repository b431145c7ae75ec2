"""Continuous jobs: results after a stop and restart equal the one-off batch job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pomona.operators import catalog as C
from pomona.streaming import catalog as SC

SCHEMA = ("object_id bigint, path string, length bigint, modification_time timestamp, "
          "etag string")


def _versions(spark):
    rows = [(i, f"k{i % 7}", i * 10, f"2026-01-{5 + i % 20:02d} 10:00:00", f"e{i}") for i in range(40)]
    return spark.createDataFrame(rows, "object_id bigint, path string, length bigint, t string, "
                                       "etag string").selectExpr(
        "object_id", "path", "length", "CAST(t AS timestamp) AS modification_time", "etag")


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_catalog_upsert_across_restart_equals_batch(spark, tmp_path, compact_every):
    versions = _versions(spark)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "catalog", "checkpoint"))
    halves = [versions.where(F.col("object_id") < 20), versions.where(F.col("object_id") >= 20)]
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{landing}/slice-{i}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*/*.parquet")
        SC.upsert_catalog(stream, table, checkpoint, compact_every=compact_every).awaitTermination()
    got = sorted(map(tuple, SC.read_catalog(spark, table).collect()))
    want = sorted(map(tuple, C.current_objects(versions).collect()))
    assert got == want


CALLS = ("call_id bigint, sent_at timestamp, logged_at timestamp, source_key string, "
         "request string, response string, latency_ms double")


def _call(cid, sent, logged, response, latency):
    return (cid, sent, logged, "k", None, response, latency)


def test_hourly_health_counts_retries_once_and_late_records_in_their_hour(spark, tmp_path):
    import datetime as dt

    from pomona.streaming import service_health as SH

    t0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    ok = '{"prediction": "Apple", "confidence": 1.0, "top5": []}'
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    first = [_call(1, t0, t0 + m, ok, 10.0), _call(1, t0, t0 + m, ok, 10.0),  # logged twice
             _call(2, t0 + 2 * m, t0 + 3 * m, '{"error": "x"}', None),
             _call(3, t0 + h, t0 + h + m, ok, 30.0)]
    second = [_call(4, t0 + 5 * m, t0 + 3 * h, ok, 20.0),  # reaches the log three hours late
              _call(3, t0 + h, t0 + h + m, ok, 30.0),  # retry of a record already counted
              _call(5, t0 + 40 * h, t0 + 40 * h, ok, 5.0)]
    third = [_call(6, t0 + h, t0 + 2 * h, ok, 50.0),  # 38 hours behind the newest record
             _call(1, t0, t0 + m, ok, 10.0)]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "hourly", "ckpt"))
    for i, rows in enumerate((first, second, third)):
        spark.createDataFrame(rows, CALLS).coalesce(1).write.parquet(f"{landing}/slice-{i}")
        stream = spark.readStream.schema(CALLS).parquet(f"{landing}/*/*.parquet")
        SH.hourly_health(stream, table, checkpoint).awaitTermination()
    got = {r["hour_start"].replace(tzinfo=None): (r["calls"], r["ok_calls"], r["failed_calls"],
                                                  r["mean_latency_ms"])
           for r in SH.read_hourly(spark, table).collect()}
    assert got == {dt.datetime(2026, 1, 5, 10): (3, 2, 1, 15.0),
                   dt.datetime(2026, 1, 5, 11): (2, 2, 0, 40.0),
                   dt.datetime(2026, 1, 7, 2): (1, 1, 0, 5.0)}


def test_identify_stream_across_restart_equals_batch(spark, tmp_path):
    import numpy as np

    from pomona.operators import neighbours as N
    from pomona.streaming import identify as SI

    rng = np.random.default_rng(0)
    refs = spark.createDataFrame(
        [(f"r{i}", f"L{i % 3}", [float(x) for x in rng.normal(size=4)]) for i in range(30)],
        "path string, label string, vec array<double>")
    schema = "probe_id bigint, pca_features array<double>"
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(12)] + [(99, None)]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for i, part in enumerate((rows[:6], rows[6:])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/slice-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*/*.parquet")
        SI.identify_stream(stream, refs, table, checkpoint, k=5, dim=4).awaitTermination()
    got = sorted(map(tuple, SI.read_identified(spark, table).collect()), key=lambda t: t[0])
    want = sorted(map(tuple, N.classify(spark.createDataFrame(rows, schema), refs, 5, 4).collect()),
                  key=lambda t: t[0])
    assert got == want
