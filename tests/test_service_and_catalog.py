"""Service-log parsing and object-key parsing on small built rows with awkward values."""

from __future__ import annotations

import json

import pytest

from pomona.functions import paths as P
from pomona.operators import catalog as C
from pomona.operators import service_log as S

PLAIN = ('{"prediction": "Apple", "confidence": 0.6, "top5": [{"rank": 1, "label": "Apple", '
         '"distance": 0.1}, {"rank": 2, "label": "Pear 1", "distance": 0.2}]}')


def test_responses_of_every_shape(spark):
    wrapped = '{"statusCode": 200, "body": ' + '"' + PLAIN.replace('"', '\\"') + '"}'
    # made-up service answers: plain, wrapped, error, truncated, null, empty list
    rows = [(1, PLAIN), (2, wrapped), (3, '{"error": "timeout"}'), (4, PLAIN[:30]), (5, None),
            (6, '{"prediction": "Kiwi", "confidence": 1.0, "top5": []}')]
    df = spark.createDataFrame(rows, "call_id bigint, response string")
    got = {r["call_id"]: r for r in S.parse_responses(df).collect()}
    assert got[1]["status"] == "ok" and got[1]["prediction"] == "Apple"
    assert got[1]["confidence"] == 0.6 and [t["label"] for t in got[1]["top5"]] == ["Apple", "Pear 1"]
    assert got[2]["status"] == "ok" and got[2]["top5"] == got[1]["top5"]
    assert (got[3]["status"], got[3]["error"], got[3]["prediction"]) == ("error", "timeout", None)
    assert got[4]["status"] == "malformed" and got[5]["status"] == "missing"
    assert got[6]["status"] == "ok" and got[6]["top5"] == []
    flat = S.flatten_neighbours(S.parse_responses(df)).where("call_id = 1").orderBy("rank").collect()
    assert [(r["rank"], r["similarity"]) for r in flat] == [(1, pytest.approx(0.9)),
                                                            (2, pytest.approx(0.8))]


def test_logged_twice_counts_once(spark):
    df = spark.createDataFrame([(1, PLAIN), (1, PLAIN), (2, PLAIN)], "call_id bigint, response string")
    assert S.parse_responses(df).count() == 2


def test_key_parts_and_filters(spark):
    keys = ["input/images/Training/Apple/a.JPG", "input/images/Training/Apple Red/b.png",
            "input/images/Training/Kiwi  Gold/sub/c.jpeg", "input/images/Training/root.jpg",
            "input/images/Training/Melon+Honey/_d.txt", "output/x/part-0.parquet",
            "output/x/part-1.PARQUET", "readme.txt"]
    df = spark.createDataFrame([(k, 1) for k in keys], "path string, length bigint")
    got = {r["path"]: r for r in C.with_path_parts(df).collect()}
    assert got[keys[0]]["label"] == "Apple" and got[keys[0]]["is_image"]
    assert got[keys[1]]["label"] == "Apple Red"
    assert got[keys[2]]["label"] == "Kiwi  Gold" and got[keys[2]]["file_name"] == "c.jpeg"
    assert got[keys[3]]["label"] is None
    assert got[keys[4]]["label"] == "Melon+Honey" and not got[keys[4]]["is_image"]
    assert got[keys[5]]["is_parquet"] and not got[keys[6]]["is_parquet"]
    apple = df.where(P.in_category("path", "Apple")).collect()
    assert [r["path"] for r in apple] == [keys[0]]


def test_uri_parts_keep_plus_signs(spark):
    df = spark.createDataFrame(
        [("s3a://bucket/input/images/Training/Melon+Honey/a%20b.jpg",),
         ("s3a://bucket/input/images/Training/Grape%20%232/x.png",),
         ("s3a://bucket/uploads/y.png",)], "u string")
    got = [(r["label"], r["key"]) for r in df.select(
        P.label_in_uri("u").alias("label"), P.key_of_uri("u").alias("key")).collect()]
    assert got == [("Melon+Honey", "input/images/Training/Melon+Honey/a b.jpg"),
                   ("Grape #2", "input/images/Training/Grape #2/x.png"),
                   (None, "uploads/y.png")]


def test_current_version_and_ties(spark):
    rows = [(1, "k", 10, "2026-01-05 10:00:00", "e1"), (2, "k", 20, "2026-01-06 10:00:00", "e2"),
            (3, "k", 30, "2026-01-06 10:00:00", "e3"), (4, "j", 5, "2026-01-05 10:00:00", "e4")]
    df = spark.createDataFrame(rows, "object_id bigint, path string, length bigint, t string, etag string"
                               ).selectExpr("object_id", "path", "length",
                                            "CAST(t AS timestamp) AS modification_time", "etag")
    got = {r["path"]: (r["length"], r["etag"], r["versions"])
           for r in C.current_objects(df).collect()}
    assert got == {"k": (30, "e3", 3), "j": (5, "e4", 1)}


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_nearest_rank_percentiles_equal_brute_force(spark, accuracy):
    import math

    import numpy as np

    rng = np.random.default_rng(0)
    hot = list(rng.integers(0, 400, size=6000).astype(float)) + list(rng.normal(size=3000))
    rows = [("hot", float(x)) for x in hot] + [("small", 5.0), ("small", 1.0), ("small", 5.0),
                                               ("one", 7.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    got = {r["g"]: r for r in S.nearest_rank_percentiles(df, "g", "v", percents, accuracy).collect()}
    assert set(got) == {"hot", "small", "one"}
    for g in got:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for name, p in percents.items():
            want = vals[max(1, math.ceil(p * len(vals) / 100)) - 1]
            assert got[g][name] == want, (g, name)


def test_nothing_after_the_answer_passes(spark):
    """Made-up rests that close or go on with the brackets that a parser may put around a text."""
    answer = '{"prediction": "A"}'
    rests = ["] x", "]", ", 1", ", 1] x", "}", ', "a"] ', "\n[", " " + answer]
    texts = [answer + rest for rest in rests]
    rows = list(enumerate([json.dumps({"body": answer})] + texts + [json.dumps({"body": text}) for text in texts]))
    got = S.parse_responses(spark.createDataFrame(rows, "call_id bigint, response string")).collect()
    assert {r["call_id"] for r in got if r["status"] != "malformed"} == {0} and len(got) == len(rows)


def test_text_after_the_answer_is_malformed(spark):
    """Made-up answers with something after the JSON value, plain and wrapped in a body."""
    answers = ['{"prediction": "A"}', '{"prediction": "A"} ', '{"prediction": "A"} trailing',
               '{"prediction": "A"}, {"x": 1}', '{"body": "{\\"prediction\\": \\"A\\"}"}',
               '{"body": "{\\"prediction\\": \\"A\\"} x"}', ""]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "call_id bigint, response string")
    got = {r["call_id"]: r["status"] for r in S.parse_responses(df).collect()}
    assert got == {0: "ok", 1: "ok", 2: "malformed", 3: "malformed", 4: "ok", 5: "malformed", 6: "malformed"}


def test_requested_pictures(spark):
    from pomona.operators.service_log import requested_pictures

    # made-up requests, one for each way to carry no picture
    cases = ['{"image": "YWJj"}', None, "{", '{"image": "YWJj"} x', '["YWJj"]', '{"image": 7}', "{}", '{"image": "%%"}']
    calls = spark.createDataFrame(list(enumerate(cases)), "call_id int, request string")
    got = {r["call_id"]: (r["problem"], r["content"] and bytes(r["content"])) for r in requested_pictures(calls).collect()}
    assert got == {0: (None, b"abc"), 1: ("missing", None), 2: ("malformed", None), 3: ("malformed", None),
                   4: ("malformed", None), 5: ("no_image", None), 6: ("no_image", None), 7: (None, None)}
