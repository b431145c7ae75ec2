"""Pictures featurized as they arrive, and the batch run that completes the feature table."""

from __future__ import annotations

import numpy as np
import pytest
from pomona.plans import batch, reduction
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_batch_completes_the_plan(spark, scale):
    root = data_root(scale)
    plan = {r.path: r.action for r in batch.plan_next_batch(spark, root).collect()}
    rows = batch.run_next_batch(spark, root).collect()
    assert {r.path: r.action for r in rows} == {p: a for p, a in plan.items() if a in ("done", "reduce", "extract")}
    assert len({r.path for r in rows}) == len(rows) and all(len(r.pca_features) == 100 for r in rows)
    assert all(r.label == r.path.split("/")[3] for r in rows if r.path.count("/") > 3)
    from pomona.functions.paths import key_of_uri
    built = reduction.build_feature_table(spark, root).withColumn("path", key_of_uri("path")).collect()
    projected = {}
    for r in built:
        projected.setdefault(r.path, []).append(r.pca_features)
    for r in rows:
        if r.action == "reduce":
            assert any(np.allclose(r.pca_features, v) for v in projected[r.path])
