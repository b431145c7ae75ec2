"""Output tables of one run stay readable after other runs."""

from __future__ import annotations

from pomona.plans import catalog, features, images, reduction
from pomona.sources.versions import current_version, stored
from tests.conftest import data_root


def test_later_runs_leave_results_alone(spark):
    for job in (catalog.catalog_current_objects, images.quarantine_invalid_images, features.validate_feature_vectors,
                reduction.build_feature_table, reduction.merge_new_features):
        runs = [job(spark, data_root(scale)) for scale in ("sf0.01", "odd", "odd")]
        first, second, third = (r.count() for r in runs)
        assert first > 0 and second == third
        assert runs[0].columns == runs[2].columns


def test_the_newest_published_version_is_current(spark):
    assert current_version(spark, "made-up-store", "t") is None
    for n in (3, 5):
        stored(spark.range(n), "made-up-store", "t")
    assert spark.read.parquet(current_version(spark, "made-up-store/", "t")).count() == 5
    assert current_version(spark, "another-store", "t") is None
