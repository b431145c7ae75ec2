"""The stored index follows its collection, and searches it like a search without an index."""

from __future__ import annotations

import numpy as np
from pomona.operators import index as X

REFS = "path string, label string, vec array<double>"


def test_an_empty_collection_has_no_index(spark, tmp_path):
    folder = str(tmp_path / "index")
    one = spark.createDataFrame([("a", "x", [1.0, 0.0])], REFS)
    assert X.load_index(spark, folder) is None and X.update_index(one.limit(0), folder) is None
    assert X.update_index(one, folder).refs.count() == 1
    assert X.update_index(one.limit(0), folder) is None
