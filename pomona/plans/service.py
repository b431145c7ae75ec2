"""Jobs over the identification service's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import service_log as S
from pomona.sources.tables import read_table


def _calls(spark, root):
    return read_table(spark, root, "inference_calls")


def parse_inference_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged call (copies once): status, prediction, confidence, neighbours or
    error.
    """
    return S.parse_responses(_calls(spark, root))


def flatten_served_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """One row per neighbour reported in the service's answers."""
    return S.flatten_neighbours(S.parse_responses(_calls(spark, root)))


def served_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per true category of the photo sent (from its key), answered calls and how many predicted
    it.
    """
    return S.served_accuracy(S.parse_responses(_calls(spark, root), "source_key"))


def prediction_counts_by_label(spark: SparkSession, root: str) -> DataFrame:
    """How often the service predicted each category, with mean confidence."""
    return S.prediction_counts(S.parse_responses(_calls(spark, root)))


def inference_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of sending: calls, answered and failed calls, exact nearest-rank p50 / p95
    latency and the maximum.
    """
    return S.daily_health(S.parse_responses(_calls(spark, root), "sent_at", "latency_ms"))


def latency_by_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Per predicted category: answered calls (copies once), calls with a latency, and the
    exact nearest-rank p50 / p95 and largest latency, to see whether some categories are
    answered more slowly. A category holding many calls never ranks in one task (see
    :func:`pomona.operators.service_log.nearest_rank_percentiles`)."""
    answered = (S.parse_responses(_calls(spark, root), "latency_ms")
                .where(F.col("status") == "ok"))
    counts = answered.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("calls"), F.count("latency_ms").alias("timed_calls"),
        F.max("latency_ms").alias("max_ms"))
    pct = S.nearest_rank_percentiles(answered, "prediction", "latency_ms",
                                     {"p50_ms": 50, "p95_ms": 95})
    return counts.join(pct, "prediction", "left").select(
        "prediction", "calls", "timed_calls", "p50_ms", "p95_ms", "max_ms")


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: approximate p50 / p95 / p99 latency from a mergeable sketch, for very large
    logs.
    """
    return S.approx_daily_quantiles(S.distinct_calls(_calls(spark, root), "sent_at", "latency_ms"))


_PARSED = """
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
        ELSE 'malformed' END AS status FROM i),
p AS (SELECT call_id, sent_at, latency_ms, source_key, status,
        CASE WHEN status = 'ok' THEN v ->> '$.prediction' END AS prediction,
        CASE WHEN status = 'ok' THEN (v ->> '$.confidence')::DOUBLE END AS confidence,
        CASE WHEN status = 'ok' THEN from_json(v -> '$.top5',
             '[{"rank": "INTEGER", "label": "VARCHAR", "distance": "DOUBLE"}]') END AS top5,
        CASE WHEN status = 'error' THEN v ->> '$.error' END AS error
      FROM s)
"""

PARSE_INFERENCE_RESPONSES_SQL = _PARSED + """
SELECT call_id, status, prediction, confidence, top5, error FROM p
"""

FLATTEN_SERVED_NEIGHBOURS_SQL = _PARSED + """
SELECT call_id, t.rank, t.label, t.distance, 1 - t.distance AS similarity
FROM (SELECT call_id, unnest(top5) AS t FROM p WHERE status = 'ok')
"""

SERVED_PREDICTION_ACCURACY_SQL = _PARSED + """
, k AS (SELECT *, split_part(substr(source_key, 23), '/', 1) AS label FROM p
        WHERE status = 'ok' AND starts_with(source_key, 'input/images/Training/')
          AND strpos(substr(source_key, 23), '/') > 0)
SELECT label, count(*) AS calls, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM k GROUP BY label
"""

PREDICTION_COUNTS_BY_LABEL_SQL = _PARSED + """
SELECT prediction, count(*) AS calls, avg(confidence) AS mean_confidence
FROM p WHERE status = 'ok' GROUP BY prediction
"""

INFERENCE_LATENCY_DAILY_SQL = _PARSED + """
, dd AS (SELECT *, (timezone('UTC', sent_at))::DATE AS day FROM p),
r AS (SELECT day, latency_ms,
        row_number() OVER (PARTITION BY day ORDER BY latency_ms) AS rn,
        count(*) OVER (PARTITION BY day) AS n
      FROM dd WHERE latency_ms IS NOT NULL),
q AS (SELECT day, min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
             min(latency_ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95_ms FROM r GROUP BY day)
SELECT dd.day, count(*) AS calls, count(*) FILTER (WHERE status = 'ok') AS ok_calls,
       count(*) FILTER (WHERE status <> 'ok') AS failed_calls,
       any_value(q.p50_ms) AS p50_ms, any_value(q.p95_ms) AS p95_ms, max(latency_ms) AS max_ms
FROM dd LEFT JOIN q USING (day) GROUP BY dd.day
"""

LATENCY_BY_PREDICTION_SQL = _PARSED + """
, ok AS (SELECT * FROM p WHERE status = 'ok'),
r AS (SELECT prediction, latency_ms,
        row_number() OVER (PARTITION BY prediction ORDER BY latency_ms) AS rn,
        count(*) OVER (PARTITION BY prediction) AS n
      FROM ok WHERE latency_ms IS NOT NULL),
q AS (SELECT prediction, min(latency_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
             min(latency_ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95_ms FROM r GROUP BY prediction)
SELECT ok.prediction, count(*) AS calls, count(latency_ms) AS timed_calls,
       any_value(q.p50_ms) AS p50_ms, any_value(q.p95_ms) AS p95_ms, max(latency_ms) AS max_ms
FROM ok LEFT JOIN q USING (prediction) GROUP BY ok.prediction
"""
