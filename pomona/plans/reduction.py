"""Reduction jobs: fit, store and apply principal components; build and extend the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import features as FT
from pomona.operators import reduction as R
from pomona.plans.features import dense_shards
from pomona.session import cut
from pomona.sources.sinks import merge_by_key
from pomona.sources.tables import read_table
from pomona.sources.versions import current_version, new_version, publish, stored

FEATURE_DIM = 1280
STORED_DIM = 100


def save_components(spark: SparkSession, root: str, comps: R.Components) -> None:
    """Keep the components fitted on the backbone features of the store at ``root``."""
    version = new_version(spark, root, "pca_components")
    comps.save(spark, version)
    publish(spark, version)


def stored_components(spark: SparkSession, root: str) -> R.Components:
    """The components that the store's last fit has kept."""
    return R.Components.load(spark, current_version(spark, root, "pca_components"))


def valid_backbone(spark: SparkSession, root: str) -> DataFrame:
    """Backbone feature rows with 1,280 non-null values."""
    feats = read_table(spark, root, "backbone_features")
    ok = (F.col("features").isNotNull() & (F.size("features") == FEATURE_DIM)
          & ~F.exists("features", lambda x: x.isNull()))
    return feats.where(ok)


def fitted_components(spark: SparkSession, root: str, k: int = STORED_DIM,
                      labelled_only: bool = False) -> R.Components:
    """Principal components of the valid backbone features (labelled rows only when asked)."""
    rows = valid_backbone(spark, root)
    if labelled_only:
        rows = rows.where(F.col("label").isNotNull())
    return R.fit(rows.select("features"), "features", k)


def fit_pca_model(spark: SparkSession, root: str, k: int = STORED_DIM) -> DataFrame:
    """Share of variance of each principal component of the valid backbone features, with
    running totals; the components are stored for later projection without refit."""
    comps = fitted_components(spark, root, k)
    save_components(spark, root, comps)
    return R.variance_table(comps, spark)


def extend_pca_model(spark: SparkSession, root: str, k: int = STORED_DIM, batches: int = 4,
                     progress: str | None = None) -> DataFrame:
    """Fits the components in ``batches`` steps by image id, and reports the variance they keep after each.

    Each batch's features are read once, and the components stored after it are those of a fit on all
    batches so far. A run that was stopped goes on where it was if it gets the same ``progress`` folder.
    """
    folder = progress or new_version(spark, root, "pca_batches")
    rows = valid_backbone(spark, root)
    for batch in range(1, batches + 1):
        shares = R.extend(rows.where(F.pmod("image_id", F.lit(batches)) == batch - 1), "features", FEATURE_DIM, folder, batch, k)
    return shares


def _with_labels(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.coalesce(F.col("label"), P.label_in_uri("path")))


def build_feature_table(spark: SparkSession, root: str, k: int = STORED_DIM) -> DataFrame:
    """Every valid backbone row reduced to 100 components: path, label (from the path where
    missing) and pca_features; writes the feature table and stores the components."""
    rows = valid_backbone(spark, root)
    comps = R.fit(rows.select("features"), "features", k)
    save_components(spark, root, comps)
    table = R.project(_with_labels(rows), "features", comps, "pca_features").select(
        "path", "label", "pca_features")
    return stored(table, root, "feature_table")


def project_unlabelled_features(spark: SparkSession, root: str, k: int = STORED_DIM) -> DataFrame:
    """Projects unlabelled images with components fitted on labelled images only."""
    comps = fitted_components(spark, root, k, labelled_only=True)
    unlabelled = valid_backbone(spark, root).where(F.col("label").isNull())
    return R.project(unlabelled, "features", comps, "pca_features").select(
        "image_id", "path", "pca_features")


def derive_feature_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each featurized image's category read from its path, next to the stored label, and
    whether they agree.
    """
    feats = read_table(spark, root, "backbone_features")
    path_label = P.label_in_uri("path")
    return feats.select("image_id", "label", path_label.alias("path_label"),
                        (F.col("label") == path_label).alias("agrees"))


def merge_new_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table after appending newly reduced images whose path it lacks;
    rows already there never change.

    The first merge creates the stored table from the distinct rows of the feature shards.
    Every merge appends only rows whose path it lacks, so repeating it (or rerunning after a
    stop) adds nothing and leaves its files as they are.
    """
    table = current_version(spark, root, "feature_store")
    if table is None:
        rows = dense_shards(spark, root).select("path", "label", "pca_features").distinct()
        stored(rows, root, "feature_store")
        table = current_version(spark, root, "feature_store")
    merge_by_key(spark, build_feature_table(spark, root), table, "path")
    return spark.read.parquet(table)


def _fitted_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored table with a non-null vector of the most common length."""
    dense = dense_shards(spark, root).where(F.col("pca_features").isNotNull())
    common = (dense.groupBy(F.size("pca_features").alias("n")).count()
              .orderBy(F.desc("count"), F.desc("n")).first())
    dim = common["n"] if common else STORED_DIM
    return dense.where((F.size("pca_features") == dim)
                       & ~F.exists("pca_features", lambda x: x.isNull()))


def project_2d(spark: SparkSession, root: str, n_labels: int = 15) -> DataFrame:
    """Centred two-axis view of the stored features, kept for the largest categories."""
    rows = cut(_fitted_view_rows(spark, root))
    comps = R.fit(rows, "pca_features", 2, centred_projection=True)
    projected = R.project(rows, "pca_features", comps, "_xy")
    view = projected.select("path", "label", F.col("_xy")[0].alias("pc1"), F.col("_xy")[1].alias("pc2"))
    return FT.keep_top_labels(view, n_labels, counted=rows.select("label"))


def projection_variance_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of variance of each of the two axes of the centred two-dimensional view."""
    comps = R.fit(_fitted_view_rows(spark, root), "pca_features", 2)
    return R.variance_table(comps, spark).select("component", "variance_share")


