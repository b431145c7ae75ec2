"""Operators over the identification service's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.functions.responses import one_json_value, parsed_fields


def distinct_calls(calls: DataFrame, *cols: str) -> DataFrame:
    """One row per call_id: a retry repeats a whole record, so any copy represents it.

    Only the needed columns travel through the de-duplicating shuffle.
    """
    keep = ["call_id", *cols]
    return calls.select(*dict.fromkeys(keep)).dropDuplicates(["call_id"])


def parse_responses(calls: DataFrame, *carry: str) -> DataFrame:
    """Parsed status, prediction, confidence, top5 and error per call."""
    parsed = distinct_calls(calls, "response", *carry).withColumn("_p", parsed_fields("response"))
    return parsed.select("call_id", *carry, "_p.*")


def requested_pictures(calls: DataFrame) -> DataFrame:
    """``call_id, problem, content``: the picture file that each call sent as base64 text.

    Without one, ``content`` is null and ``problem`` is missing (no request), malformed (the text
    is not one JSON object) or no_image (no string ``image``). Text that is not base64 gives
    neither a problem nor a content.
    """
    request = one_json_value(F.col("request"))
    image = F.try_variant_get(request, "$.image", "variant")
    is_object = F.coalesce(F.schema_of_variant(request).startswith("OBJECT"), F.lit(False))
    is_text = F.coalesce(F.schema_of_variant(image) == "STRING", F.lit(False))
    problem = (F.when(F.col("request").isNull(), "missing").when(~is_object, "malformed")
               .when(~is_text, "no_image"))
    content = F.try_to_binary(F.try_variant_get(request, "$.image", "string"), F.lit("base64"))
    return distinct_calls(calls, "request").select(
        "call_id", problem.alias("problem"), F.when(problem.isNull(), content).alias("content"))


def flatten_neighbours(parsed: DataFrame) -> DataFrame:
    """One row per neighbour of each answered call: rank, label, distance and similarity = 1 -
    distance.
    """
    ok = parsed.where(F.col("status") == "ok")
    return ok.select("call_id", F.inline("top5")).select(
        "call_id", "rank", "label", "distance", (1 - F.col("distance")).alias("similarity"))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str,
                             percents: dict[str, int], accuracy: int = 10_000) -> DataFrame:
    """Exact nearest-rank percentiles: smallest value with at least p% of values at or below.

    A group (one day, say) may hold a large share of all rows, so its values are never
    ranked in one task. For each percentile, ``percentile_approx`` (rank error at most
    n / ``accuracy``) gives bracket values at p -+ 2 / ``accuracy``, which must enclose
    the exact answer. Values below the bracket are only counted (partial aggregation);
    the few inside it (about 4 / ``accuracy`` of the group) are counted per distinct
    value and ranked, and the exact nearest-rank value is read off that short list.
    Only rows with a non-null ``value`` take part; one row per group with any.
    """
    v = values.select(group, value).where(F.col(value).isNotNull())
    margin = 2.0 / accuracy
    names = list(percents)
    qs = []
    for name in names:
        q = percents[name] / 100.0
        qs += [max(0.0, q - margin), min(1.0, q + margin)]
    bounds = v.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_b"))
    tagged = v.join(bounds, group)
    below = tagged.groupBy(group).agg(*[
        F.count_if(F.col(value) < F.col("_b")[2 * i]).alias(f"_below{i}")
        for i in range(len(names))])
    inside = None
    for i in range(len(names)):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        part = tagged.where((F.col(value) >= lo) & (F.col(value) <= hi)).select(
            group, F.lit(i).alias("_p"), value, "_n")
        inside = part if inside is None else inside.unionByName(part)
    counted = inside.groupBy(group, "_p", value, "_n").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    below_at = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(names))]),
                            F.col("_p") + 1)
    reached = (counted.join(below, group)
               .withColumn("_cum", F.sum("_c").over(run) + below_at)
               .withColumn("_pct", F.element_at(F.array(*[F.lit(percents[n]) for n in names]),
                                                F.col("_p") + 1))
               .where(F.col("_cum") * 100 >= F.col("_pct") * F.col("_n")))
    picked = reached.groupBy(group, "_p").agg(F.min(value).alias("_v"))
    return (bounds.select(group).join(picked, group, "left").groupBy(group)
            .agg(*[F.max(F.when(F.col("_p") == i, F.col("_v"))).alias(name)
                   for i, name in enumerate(names)]))


def daily_health(parsed: DataFrame) -> DataFrame:
    """Calls, ok and failed calls, p50/p95 nearest-rank and max latency per UTC day."""
    day = parsed.withColumn("day", P.utc_day("sent_at"))
    counts = day.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "ok").alias("ok_calls"),
        F.max("latency_ms").alias("max_ms"))
    pct = nearest_rank_percentiles(day.where(F.col("latency_ms").isNotNull()), "day", "latency_ms",
                                   {"p50_ms": 50, "p95_ms": 95})
    return counts.join(pct, "day", "left").select(
        "day", "calls", "ok_calls", (F.col("calls") - F.col("ok_calls")).alias("failed_calls"),
        "p50_ms", "p95_ms", "max_ms")


def approx_daily_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 per UTC day from a mergeable quantile sketch (bounded memory per day)."""
    lat = calls.where(F.col("latency_ms").isNotNull()).withColumn("day", P.utc_day("sent_at"))
    q = F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return (lat.groupBy("day").agg(q.alias("q"))
            .select("day", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def prediction_counts(parsed: DataFrame) -> DataFrame:
    """Answered calls and mean confidence per predicted category."""
    return (parsed.where(F.col("status") == "ok").groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("confidence").alias("mean_confidence")))


def served_accuracy(parsed: DataFrame) -> DataFrame:
    """Accuracy per true category, the category read from the request's source key."""
    known = (parsed.where(F.col("status") == "ok")
             .withColumn("label", P.label_under("source_key")).where(F.col("label").isNotNull()))
    return (known.groupBy("label")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("calls")))
