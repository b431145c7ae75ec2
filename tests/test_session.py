"""Lineage cuts work in a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from pomona.session import checkpoint_folder


def test_named_checkpoint_folder_is_used(spark):
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert named and checkpoint_folder(spark) == named.rstrip("/")


@pytest.mark.parametrize("master, warehouse, works", [
    ("local[4]", "file:/data/warehouse", True), ("yarn", "s3a://bucket/warehouse", True),
    ("yarn", "/data/warehouse", False), ("spark://host:7077", "file:/data/warehouse", False)])
def test_a_cluster_never_falls_back_to_a_local_folder(master, warehouse, works):
    settings = {"spark.sql.warehouse.dir": warehouse}.get
    context = SimpleNamespace(master=master, getConf=lambda: SimpleNamespace(get=settings), getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings(key, default)), sparkContext=context)
    with nullcontext() if works else pytest.raises(ValueError, match="spark.checkpoint.dir"):
        assert checkpoint_folder(session) == warehouse + "/_checkpoints"


def test_cut_without_a_checkpoint_setting_uses_the_warehouse(tmp_path):
    warehouse = tmp_path / "warehouse"
    conf_dir = tmp_path / "conf"  # an empty Spark configuration folder: no checkpoint default
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {os.getcwd()!r})
        from pomona.session import checkpoint_folder, cut, local_session
        spark = local_session(cores=2, extra={{"spark.sql.warehouse.dir": {str(warehouse)!r}}})
        assert spark.sparkContext.getConf().get("spark.checkpoint.dir", None) is None
        assert cut(spark.range(10)).count() == 10
        print(checkpoint_folder(spark))
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                         timeout=300, cwd=os.getcwd(), env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    folder = out.stdout.strip().splitlines()[-1]
    # Spark keeps its checkpoints in a run-unique folder inside the chosen one
    assert "warehouse/_checkpoints" in folder
    assert os.listdir(folder.removeprefix("file:"))
