"""Vector structs to dense arrays, and the usability predicate, against plain Python."""

from __future__ import annotations

import numpy as np

from pomona.functions import vectors as V
from pomona.sources.tables import VECTOR_STRUCT_TYPE


def _expand(v):
    if v is None:
        return None
    if v["type"] == 1:
        return [float(x) for x in v["values"]]
    out = [0.0] * v["size"]
    for i, x in zip(v["indices"], v["values"]):
        out[i] = float(x)
    return out


def test_dense_from_struct_equals_python(spark):
    from pyspark.sql import types as T

    rng = np.random.default_rng(4)
    rows = []
    for i in range(200):
        kind = i % 4
        if kind == 0:
            rows.append((i, {"type": 1, "size": None, "indices": None,
                             "values": [float(x) for x in rng.normal(size=int(rng.integers(0, 6)))]}))
        elif kind == 1:
            size = int(rng.integers(1, 8))
            idx = rng.permutation(size)[: int(rng.integers(0, size + 1))]
            rows.append((i, {"type": 0, "size": size, "indices": [int(x) for x in idx],
                             "values": [float(x) for x in rng.normal(size=len(idx))]}))
        elif kind == 2:
            rows.append((i, {"type": 0, "size": 0, "indices": [], "values": []}))
        else:
            rows.append((i, None))
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("v", VECTOR_STRUCT_TYPE)])
    df = spark.createDataFrame(rows, schema)
    got = {r["id"]: r["d"] for r in df.select("id", V.dense_from_struct("v").alias("d")).collect()}
    for i, v in rows:
        assert got[i] == _expand(v), i


def test_usable_vectors(spark):
    df = spark.createDataFrame(
        # made-up vectors: fine, all zero, a null value, too short, null
        [(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [1.0]), (5, None)],
        "id bigint, v array<double>")
    got = {r["id"]: r["ok"] for r in df.select("id", V.is_usable("v", 2).alias("ok")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
