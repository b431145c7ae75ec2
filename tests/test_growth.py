"""Storage followed over a stream of versions equals the same table made in one go."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pomona.sources.tables import SCHEMAS
from pomona.streaming.growth import STORAGE_GROWTH_SQL, day_changes, read_growth, storage_growth
from tests.conftest import assert_same_rows, data_root, duck


def _follow(spark, parts, run):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{run}/landing/{i}")
        stream = spark.readStream.schema(SCHEMAS["bucket_objects"]).parquet(f"{run}/landing/*/*.parquet")
        storage_growth(stream, f"{run}/growth", f"{run}/checkpoint").awaitTermination()
        yield read_growth(spark, f"{run}/growth")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_any_order_of_arrival_gives_the_sql_table(spark, tmp_path, scale):
    root = data_root(scale)
    listing = spark.read.parquet(os.path.join(root, "bucket_objects.parquet"))
    third = F.pmod(F.xxhash64("object_id"), F.lit(3))
    *_, last = _follow(spark, [listing.where(third == i) for i in range(3)], str(tmp_path))
    assert_same_rows(last, duck(root), STORAGE_GROWTH_SQL)


def test_every_batch_leaves_a_right_table(spark, tmp_path):
    """New versions, a late one, one of the same day, an equal size, and keys without a folder."""
    batches = [[(1, "a/x", 10, 5), (2, "a/y", 0, 5), (3, "top", 7, 6)], [(4, "a/x", 4, 9), (5, "a/x", 6, 7)],
               [(6, "a/x", 5, 7), (7, "a/x", 4, 10), (8, "/odd", 1, 1), (3, "top", 7, 6)]]
    rows = lambda batch: spark.createDataFrame(batch, "object_id long, path string, length long, d int").selectExpr(
        "object_id", "path", "length", "timestamp_seconds(d * 86400 + 100) AS modification_time", "'' AS etag")
    seen = []
    for batch, table in zip(batches, _follow(spark, [rows(b) for b in batches], str(tmp_path))):
        seen.append(rows(sorted(set(sum(batches[:len(seen) + 1], [])))).toPandas())
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.register("bucket_objects", seen[-1])
        assert_same_rows(table, con, STORAGE_GROWTH_SQL)


def test_a_new_version_takes_back_the_old_size():
    assert day_changes({9: (0, 0, 4), 5: (0, 0, 10)}) == {5: (1, 10), 9: (0, -6)}
