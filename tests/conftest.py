"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from pomona.session import ensure_checkpoint_dir, local_session

TABLES = ["bucket_objects", "image_blobs", "backbone_features", "feature_vectors",
          "probe_vectors", "inference_calls", "uploads", "resubmitted_probes"]


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pomona-tests-")
    session = local_session(extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    session.conf.set("pomona.tables.dir", os.path.join(scratch, "tables"))
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, "" if x is None else repr(x) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, tol=1e-9, sort=True):
    """Spark rows equal the SQL rows as a bag, floats within ``tol`` relative."""
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if sort:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"{g} != {w}"
