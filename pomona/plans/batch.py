"""What the next batch run has to do for every image, and the run itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import backbone as B
from pomona.operators import catalog as C
from pomona.operators import features as FT
from pomona.operators import images as I
from pomona.operators import reduction as R
from pomona.plans.catalog import training_catalog
from pomona.plans.reduction import STORED_DIM, save_components, valid_backbone
from pomona.session import cut
from pomona.sources.tables import read_table
from pomona.sources.versions import stored


def plan_next_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per image key: remove, done, reduce, extract, repair or decode.

    The listing, decoded images, network features and stored vectors each tell what they hold of
    a key. These facts meet in one aggregation, which combines before its shuffle.
    """
    key = P.key_of_uri("path").alias("path")
    facts = [
        C.only_images(training_catalog(spark, root)).select(
            "path", F.when(F.col("length") == 0, "empty").otherwise("listed").alias("fact")),
        FT.check_vectors(read_table(spark, root, "feature_vectors")).select(
            key, F.when(F.col("status") == "ok", "stored").alias("fact")),
        valid_backbone(spark, root).select(key, F.lit("featurized").alias("fact")),
        read_table(spark, root, "backbone_features").select(key, F.lit(None).cast("string").alias("fact")),
        read_table(spark, root, "image_blobs").select(
            P.key_of_uri("image.origin").alias("path"),
            F.when(I.invalid_reason().isNull(), "decoded").otherwise("broken").alias("fact")),
    ]
    known = FT.union_shards(*facts).where("path IS NOT NULL").groupBy("path").agg(F.collect_set("fact").alias("facts"))

    def has(fact: str):
        return F.array_contains("facts", fact)

    return known.select("path", F.when(~has("listed") & ~has("empty"), "remove").when(has("stored"), "done")
                        .when(has("featurized"), "reduce").when(has("decoded"), "extract")
                        .when(has("broken") | has("empty"), "repair").otherwise("decode").alias("action"))


def run_next_batch(spark: SparkSession, root: str, k: int = STORED_DIM, model_fn=B.pooled_projection,
                   weights: dict | None = None) -> DataFrame:
    """Brings the stored feature table in line with the listing: ``path, label, action, pca_features``.

    Keys whose plan is ``done`` keep their stored vector, ``reduce`` projects their network features, and only
    the pictures of ``extract`` go through the network. The components are those of all valid network
    features, and are stored. Other keys get no row. If a key has several usable rows in a table, one of
    them counts.
    """
    plan = cut(plan_next_batch(spark, root).where(F.col("action").isin("done", "reduce", "extract")))

    def rows_for(action: str, rows: DataFrame) -> DataFrame:
        return rows.join(plan.where(F.col("action") == action).select("path"), "path", "left_semi")

    kept = FT.dense_features(FT.check_vectors(read_table(spark, root, "feature_vectors")).where("status = 'ok'"))
    parts = [rows_for("done", kept.withColumn("path", P.key_of_uri("path"))).select("path", "pca_features")]
    known = valid_backbone(spark, root)
    pictures = read_table(spark, root, "image_blobs").withColumn("path", P.key_of_uri("image.origin"))
    fresh = B.extract_features(rows_for("extract", pictures), model_fn, weights, carry=("path",))
    feats = rows_for("reduce", known.withColumn("path", P.key_of_uri("path"))).select("path", "features").unionByName(
        fresh.select("path", "features"))
    if not known.isEmpty():
        comps = R.fit(known.select("features"), "features", k)
        save_components(spark, root, comps)
        parts.append(R.project(feats.dropDuplicates(["path"]), "features", comps, "pca_features").select("path", "pca_features"))
    vectors = FT.union_shards(*parts).dropDuplicates(["path"])
    table = plan.join(vectors, "path").select("path", P.label_under("path").alias("label"), "action", "pca_features")
    return stored(table, root, "next_feature_table")


PLAN_NEXT_BATCH_SQL = """
WITH listed AS (
  SELECT path, arg_max(length, modification_time::VARCHAR || lpad(object_id::VARCHAR, 20, '0')) AS length
  FROM bucket_objects WHERE starts_with(path, 'input/images/Training/')
    AND regexp_matches(lower(path), '\\.(jpg|jpeg|png)$') GROUP BY path),
vectors AS (
  SELECT path AS uri, pca_features IS NOT NULL AND 100 = (CASE WHEN pca_features.type = 0
      THEN pca_features.size ELSE len(pca_features.values) END)
    AND list_bool_or(list_transform(pca_features.values, lambda x: x <> 0)) AS ok FROM feature_vectors),
named AS (
  SELECT uri, CASE WHEN ok THEN 1 ELSE 9 END AS rank FROM vectors
  UNION ALL SELECT path, CASE WHEN len(features) = 1280 THEN 2 ELSE 9 END FROM backbone_features
  UNION ALL SELECT image.origin, CASE WHEN image.height >= 1 AND image.width >= 1
      AND ((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3)
           OR (image.mode = 24 AND image.nChannels = 4))
      AND octet_length(image.data) = image.height * image.width * image.nChannels THEN 3 ELSE 4 END
    FROM image_blobs),
keyed AS (
  SELECT url_decode(replace(regexp_replace(uri, '^[^/]*//[^/]*/', ''), '+', '%2B')) AS path, min(rank) AS rank
  FROM named WHERE uri IS NOT NULL GROUP BY 1)
SELECT coalesce(l.path, k.path) AS path,
  CASE WHEN l.path IS NULL THEN 'remove' WHEN rank = 1 THEN 'done' WHEN rank = 2 THEN 'reduce'
       WHEN rank = 3 THEN 'extract' WHEN rank = 4 OR length = 0 THEN 'repair' ELSE 'decode' END AS action
FROM listed l FULL JOIN keyed k ON l.path = k.path
"""
