"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

from pomona import cli
from pomona.plans import catalog
from tests.conftest import data_root


def test_jobs_are_the_plan_functions_returning_tables():
    found = cli.jobs()
    assert found["knn_classify"].__name__ == "knn_classify"
    assert "components_location" not in found and "stored_components" not in found


def test_runs_a_job_and_writes_its_result(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "categories")
    cli.main(["category_list", "--root", root, "--out", out])
    written = sorted(r["label"] for r in spark.read.parquet(out).collect())
    assert written == sorted(r["label"] for r in catalog.category_list(spark, root).collect())
