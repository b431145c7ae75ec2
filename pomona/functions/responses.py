"""Parsing identification-service responses with Spark's VARIANT type.

A response is JSON text: an answer ``{"prediction", "confidence", "top5"}``, an error
``{"error": ...}``, or either wrapped as ``{"statusCode": ..., "body": "<JSON text>"}``.
``try_parse_json`` turns malformed text into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEIGHBOURS_DDL = "array<struct<rank:int,label:string,distance:double>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_json_value(text: Column) -> Column:
    """The JSON value that makes up the whole text as VARIANT, null if anything follows it.

    ``try_parse_json`` stops after the first value. So the text is made the first element of a list
    whose second is the text's own digest: no text can close the list early and name its digest too.
    """
    digest = F.sha1(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == digest, F.try_variant_get(listed, "$[0]", "variant"))


def unwrapped(response) -> Column:
    """The answer as VARIANT: the parsed text, or the parsed ``body`` string if present."""
    outer = one_json_value(_col(response))
    body = F.try_variant_get(outer, "$.body", "variant")
    body_is_text = F.schema_of_variant(body) == F.lit("STRING")
    inner = one_json_value(F.try_variant_get(outer, "$.body", "string"))
    return F.when(body.isNotNull() & body_is_text, inner).otherwise(outer)


def parsed_fields(response) -> Column:
    """Struct of status, prediction, confidence, top5 and error of one response.

    status: missing (null text), malformed (unparsable, or neither error nor
    prediction), error (has an 'error' key) or ok. Fields that do not apply are null.
    """
    r = _col(response)
    v = unwrapped(r)
    has_error = F.try_variant_get(v, "$.error", "variant").isNotNull()
    has_pred = F.try_variant_get(v, "$.prediction", "variant").isNotNull()
    status = (F.when(r.isNull(), "missing")
              .when(v.isNull(), "malformed")
              .when(has_error, "error")
              .when(has_pred, "ok")
              .otherwise("malformed"))
    ok = status == "ok"
    return F.struct(
        status.alias("status"),
        F.when(ok, F.try_variant_get(v, "$.prediction", "string")).alias("prediction"),
        F.when(ok, F.try_variant_get(v, "$.confidence", "double")).alias("confidence"),
        F.when(ok, F.try_variant_get(v, "$.top5", NEIGHBOURS_DDL)).alias("top5"),
        F.when(status == "error", F.try_variant_get(v, "$.error", "string")).alias("error"),
    )
