"""Object-listing operators: current versions, key parts, totals and per-category views.

All of them are declarative DataFrame plans. Aggregations are partial (map-side) before
their shuffle, and per-category "first n" cuts use ``row_number() <= n`` so Spark plans a
partial window group limit: each map task keeps at most n rows per category before the
shuffle, so a category holding a third of all keys never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.session import cut


def current_objects(listing: DataFrame) -> DataFrame:
    """Latest version of every key, ties to the larger ``object_id``, with a version count."""
    latest = F.max_by(F.struct("length", "modification_time", "etag"),
                      F.struct("modification_time", "object_id"))
    return (listing.groupBy("path")
            .agg(latest.alias("cur"), F.count(F.lit(1)).alias("versions"))
            .select("path", "cur.length", "cur.modification_time", "cur.etag", "versions"))


def with_path_parts(objects: DataFrame, root: str = P.TRAINING_ROOT) -> DataFrame:
    """Adds ``label`` (first folder below ``root``), ``file_name``, ``is_image``, ``is_parquet``."""
    return objects.select(
        "*",
        P.label_under("path", root).alias("label"),
        P.file_name("path").alias("file_name"),
        P.is_image("path").alias("is_image"),
        P.is_parquet("path").alias("is_parquet"),
    )


def only_images(objects: DataFrame) -> DataFrame:
    """Objects whose lower-cased key ends in .jpg, .png or .jpeg."""
    return objects.where(P.is_image("path"))


def only_feature_files(objects: DataFrame, root: str = P.FEATURE_FILES_ROOT) -> DataFrame:
    """Parquet files under the feature folder (subfolders included), case-sensitive."""
    return objects.where(F.col("path").startswith(root) & P.is_parquet("path"))


def storage_totals(objects: DataFrame, feature_root: str = P.FEATURE_FILES_ROOT) -> DataFrame:
    """File count, bytes and MiB (1 decimal, ties to even) of all objects and of feature files.

    One aggregation pass computes both scopes; both rows exist even when a scope is empty.
    """
    in_parquet = F.col("path").startswith(feature_root) & P.is_parquet("path")
    agg = objects.agg(
        F.count(F.lit(1)).alias("all_n"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("all_b"),
        F.count_if(in_parquet).alias("pq_n"),
        F.coalesce(F.sum(F.when(in_parquet, F.col("length"))), F.lit(0)).alias("pq_b"),
    )
    rows = F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all_n").alias("file_count"),
                 F.col("all_b").cast("bigint").alias("total_bytes")),
        F.struct(F.lit("parquet").alias("scope"), F.col("pq_n").alias("file_count"),
                 F.col("pq_b").cast("bigint").alias("total_bytes")),
    ))
    return (agg.select(rows)
            .withColumn("total_mb", F.bround(F.col("total_bytes") / F.lit(1048576.0), 1)))


def categories(labelled: DataFrame) -> DataFrame:
    """Distinct non-null labels."""
    return labelled.where(F.col("label").isNotNull()).select("label").distinct()


def category_counts(labelled: DataFrame, cap: int = 5) -> DataFrame:
    """Per category: all files, the count capped at ``cap``, and image files."""
    return (labelled.where(F.col("label").isNotNull())
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.count_if(P.is_image("path")).alias("image_count"))
            .select("label", "file_count",
                    F.least(F.col("file_count"), F.lit(cap)).cast("bigint").alias("listed_count"),
                    "image_count"))


def file_report(files: DataFrame) -> DataFrame:
    """Name, size in KiB (1 decimal, ties to even) and UTC modification minute per file."""
    return files.select(
        "path",
        P.file_name("path").alias("file_name"),
        F.bround(F.col("length") / F.lit(1024.0), 1).alias("size_kb"),
        P.utc_minute_text("modification_time").alias("modified"),
    )


def first_per_group(df: DataFrame, n: int, group: str = "label", order: str = "path",
                    position: str = "position") -> DataFrame:
    """First ``n`` rows of each group in ``order``, numbered 1..n."""
    w = Window.partitionBy(group).orderBy(order)
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= n))


def nth_per_group(df: DataFrame, index: int, group: str = "label", order: str = "path",
                  ranked: int = 10_000) -> DataFrame:
    """Row at zero-based ``index`` of each group in ``order``.

    Up to position ``ranked``, every task keeps that many rows of a group and one task ranks them. A
    later position is found by counting: rows are dealt in ranges of the order, running sums of the
    counts tell in which range the position lies, and only that part of the group is ranked.
    """
    if index < ranked:
        top = first_per_group(df, index + 1, group, order, "_pos")
        return top.where(F.col("_pos") == index + 1).drop("_pos")
    dealt = cut(df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    held = counts.where((F.col("_before") <= index) & (F.col("_before") + F.col("_rows") > index)).select(
        F.col(group).alias("_group"), F.col("_range").alias("_held"), "_before")
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order)) + F.col("_before")
    found = dealt.join(F.broadcast(held), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_held")))  # a row per group
    return found.withColumn("_pos", place).where(F.col("_pos") == index + 1).select(*df.columns)


def gallery(labelled: DataFrame, n: int = 12) -> DataFrame:
    """First ``n`` image files per category: filter first, then cut."""
    imgs = labelled.where(F.col("label").isNotNull() & P.is_image("path"))
    return first_per_group(imgs, n).select("label", "position", "path")


def picker(labelled: DataFrame, n: int = 20) -> DataFrame:
    """Images among the first ``n`` keys per category: cut first, then filter."""
    top = first_per_group(labelled.where(F.col("label").isNotNull()), n, position="_listed")
    kept = top.where(P.is_image("path"))
    w = Window.partitionBy("label").orderBy("_listed")
    return kept.select("label", F.row_number().over(w).alias("position"), "path")


def preview(objects: DataFrame, prefix: str = P.TRAINING_ROOT, n: int = 1000) -> DataFrame:
    """First ``n`` keys under ``prefix`` in byte order, numbered from 1.

    The limit is planned as a top-n per task (TakeOrderedAndProject); only n rows meet.
    """
    first = objects.where(F.col("path").startswith(prefix)).orderBy("path").limit(n)
    w = Window.orderBy("path")
    return first.select(F.row_number().over(w).alias("position"), "path", "length",
                        "modification_time")


def category_listing(labelled: DataFrame, label: str) -> DataFrame:
    """All image files of one category, given by name (byte-exact)."""
    return (labelled.where(P.in_category("path", label) & P.is_image("path"))
            .select("path", P.file_name("path").alias("file_name")))
