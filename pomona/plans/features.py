"""Jobs over the stored feature table: dense scan, shape, label views and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import features as FT
from pomona.plans.catalog import current_catalog
from pomona.session import cut
from pomona.sources.tables import read_table
from pomona.sources.versions import stored


def dense_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every stored feature row (copies kept) with its vector as a dense array."""
    return FT.dense_features(read_table(spark, root, "feature_vectors"))


def scan_feature_shards(spark: SparkSession, root: str) -> DataFrame:
    """All stored feature shards as one table: ``path, label, pca_features`` (dense array) and
    ``shard``.
    """
    return dense_shards(spark, root).select("path", "label", "pca_features", "shard")


def feature_table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the stored feature table and its three data columns."""
    return FT.table_shape(read_table(spark, root, "feature_vectors").select("path"), 3)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows per non-null category."""
    return FT.label_distribution(read_table(spark, root, "feature_vectors").select("label"))


def top_labels(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` categories with most stored rows, by count descending then name, ranked from 1."""
    return FT.top_labels(read_table(spark, root, "feature_vectors").select("label"), n)


def keep_top_labels(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Stored feature rows whose category is among the ``n`` most frequent (ties by name)."""
    return FT.keep_top_labels(dense_shards(spark, root), n).select("path", "label", "pca_features")


def feature_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows in path order (then shard), numbered from 1."""
    return FT.preview(dense_shards(spark, root), n).select("position", "path", "label",
                                                           "pca_features")


def validate_feature_vectors(spark: SparkSession, root: str, dim: int = 100) -> DataFrame:
    """Per distinct stored row: status (null, wrong dimension, zero or ok), missing label and
    copies; bad rows go to a quarantine table, one copy of each good row to a clean table.

    The clean table holds one copy of each ok row with a dense vector; the quarantine
    table holds every row whose status is not ok, with its copy count.
    """
    checked = FT.check_vectors(read_table(spark, root, "feature_vectors"), dim)
    checked = cut(checked)
    stored(checked.where(F.col("status") != "ok"), root, "feature_quarantine")
    clean = FT.dense_features(checked.where(F.col("status") == "ok"))
    stored(clean.select("path", "label", "pca_features", "shard"), root, "feature_clean")
    return checked.select("path", "shard", "status", "label_missing", "copies")


def stale_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows whose image the current listing no longer holds.

    The image key is the stored path's object key (percent-escapes undone, '+' kept). One
    row per distinct ``path, label, shard`` with its ``copies``; such rows can be pruned
    from the feature table after images are deleted.
    """
    listed = current_catalog(spark, root).select(F.col("path").alias("_key"))
    rows = read_table(spark, root, "feature_vectors").select(
        "path", "label", "shard", P.key_of_uri("path").alias("_key"))
    stale = rows.join(listed, "_key", "left_anti")
    return stale.groupBy("path", "label", "shard").agg(F.count(F.lit(1)).alias("copies"))


def approx_distinct_paths_per_label(spark: SparkSession, root: str, rsd: float = 0.01,
                                    exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ estimate of distinct paths per label, made exact for small labels.

    Labels whose estimate is at most ``exact_below`` are recounted exactly (bounded work
    per label), so small categories are exact while large ones keep the sketch.
    """
    rows = read_table(spark, root, "feature_vectors").where("label IS NOT NULL").select("label", "path")
    est = rows.groupBy("label").agg(F.approx_count_distinct("path", rsd).alias("est"))
    small = est.where(F.col("est") <= exact_below).select("label")
    exact = (rows.join(small, "label", "left_semi").groupBy("label")
             .agg(F.count_distinct("path").alias("exact")))
    return (est.join(exact, "label", "left")
            .select("label", F.coalesce("exact", "est").cast("bigint").alias("distinct_paths")))


DENSE_SHARDS_SQL = """
WITH dense AS (
  SELECT path, label, shard,
    CASE WHEN pca_features IS NULL THEN NULL
         WHEN pca_features.type = 1 THEN pca_features.values
         WHEN pca_features.type = 0 THEN
           list_transform(range(pca_features.size),
             lambda i: coalesce(pca_features.values[list_position(pca_features.indices, i::INTEGER)], 0.0))
    END AS pca_features
  FROM feature_vectors)
"""

SCAN_FEATURE_SHARDS_SQL = DENSE_SHARDS_SQL + "SELECT path, label, pca_features, shard FROM dense"

FEATURE_TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 3 AS column_count FROM feature_vectors"

LABEL_DISTRIBUTION_SQL = """
SELECT label, count(*) AS row_count FROM feature_vectors WHERE label IS NOT NULL GROUP BY label
"""

TOP_LABELS_SQL = """
SELECT row_number() OVER (ORDER BY row_count DESC, label) AS rank, label, row_count FROM (
  SELECT label, count(*) AS row_count FROM feature_vectors WHERE label IS NOT NULL GROUP BY label)
QUALIFY rank <= 20
"""

KEEP_TOP_LABELS_SQL = DENSE_SHARDS_SQL + """
, top AS (SELECT label FROM feature_vectors WHERE label IS NOT NULL GROUP BY label
          ORDER BY count(*) DESC, label LIMIT 15)
SELECT path, label, pca_features FROM dense WHERE label IN (SELECT label FROM top)
"""

FEATURE_PREVIEW_SQL = DENSE_SHARDS_SQL + """
SELECT row_number() OVER (ORDER BY path, shard) AS position, path, label, pca_features
FROM dense ORDER BY path, shard LIMIT 20
"""

VALIDATE_FEATURE_VECTORS_SQL = """
SELECT path, shard,
  CASE WHEN pca_features IS NULL THEN 'null_vector'
       WHEN (CASE WHEN pca_features.type = 0 THEN pca_features.size
                  ELSE len(pca_features.values) END) <> 100 THEN 'wrong_dimension'
       WHEN list_bool_and(list_transform(coalesce(pca_features.values, []), lambda x: x = 0)) IS NOT FALSE
            THEN 'zero_vector'
       ELSE 'ok' END AS status,
  label IS NULL AS label_missing, count(*) AS copies
FROM feature_vectors GROUP BY path, label, pca_features, shard
"""

APPROX_DISTINCT_PATHS_PER_LABEL_SQL = """
SELECT label, count(DISTINCT path) AS distinct_paths FROM feature_vectors
WHERE label IS NOT NULL GROUP BY label
"""

STALE_FEATURE_ROWS_SQL = """
SELECT path, label, shard, count(*) AS copies FROM feature_vectors
WHERE url_decode(replace(regexp_replace(path, '^[^/]*//[^/]*/', ''), '+', '%2B')) IS NULL
   OR url_decode(replace(regexp_replace(path, '^[^/]*//[^/]*/', ''), '+', '%2B'))
      NOT IN (SELECT path FROM bucket_objects)
GROUP BY path, label, shard
"""
