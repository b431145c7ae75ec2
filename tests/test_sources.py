"""File sources and sinks on a file tree built in a fresh folder."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pomona.functions import vectors as V
from pomona.operators import features as FT
from pomona.sources import sinks
from tests.test_uploads import png

LABELS = ["Apple", "Apple Red", "Melon+Honey", "Grape #2"]


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    rng = np.random.default_rng(0)
    images = {}
    for i, label in enumerate(LABELS):
        folder = root / "input" / label
        folder.mkdir(parents=True)
        img = rng.integers(0, 256, size=(3 + i, 4, 3), dtype=np.uint8)
        (folder / f"{i}.png").write_bytes(png(img, 2))
        images[f"{label}/{i}.png"] = img
    (root / "input" / "Apple" / "broken.png").write_bytes(b"\x89PNG\r\n\x1a\n broken")  # made-up corrupt file
    (root / "input" / "Apple" / "_hidden.png").write_bytes(png(images["Apple/0.png"], 2))
    (root / "input" / "Apple" / "empty.png").write_bytes(b"")
    out = root / "output" / "features"
    out.mkdir(parents=True)
    pq.write_table(pa.table({"path": ["a", "b"], "label": ["x", None],
                             "pca_features": [[1.0, 2.0], [0.0, 1.0]]}), out / "part-0.parquet")
    pq.write_table(pa.table({"path": ["c"], "pca_features": [[3.0, 4.0]]}), out / "part-1.parquet")
    (out / "_SUCCESS").write_bytes(b"")
    return root, images


def test_union_shards_keeps_copies_and_fills_missing(spark):
    a = spark.createDataFrame([("p", "x")], "path string, label string")
    b = spark.createDataFrame([("p",), ("q",)], "path string")
    got = sorted(map(tuple, FT.union_shards(a, b, a).collect()), key=str)
    assert got == sorted([("p", "x"), ("p", None), ("q", None), ("p", "x")], key=str)


def test_feature_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("p1", "A", [1.0, 2.0]), ("p2", "B", [3.0, 4.0])],
                               "path string, label string, pca_features array<double>")
    path = str(tmp_path / "table")
    sinks.write_features(df, path, partition_by="label")
    back = spark.read.parquet(path).select("path", "label", "pca_features")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    vec = V.as_vector(df, "pca_features", "v").orderBy("path").collect()
    assert list(vec[0]["v"]) == [1.0, 2.0]


def test_keyed_append_adds_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame([("p1", 1)], "path string, x int").write.parquet(path)
    new = spark.createDataFrame([("p1", 9), ("p2", 2)], "path string, x int")
    assert sinks.merge_by_key(spark, new, path, "path") == 1
    assert sinks.merge_by_key(spark, new, path, "path") == 0
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("p1", 1), ("p2", 2)]
