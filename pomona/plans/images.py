"""Jobs over the decoded image table: conversion, checks, distortions and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import images as I
from pomona.operators.layout import spread
from pomona.plans.catalog import gallery_sample
from pomona.sources.tables import read_table
from pomona.sources.versions import stored


def _blobs(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "image_blobs"), "image_id")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images that lie in a category folder, with that category as ``label``."""
    return _blobs(spark, root).withColumn("label", P.label_in_uri("image.origin")).where("label IS NOT NULL")


def image_to_rgb(spark: SparkSession, root: str) -> DataFrame:
    """Every valid decoded image as row-major interleaved RGB bytes (grey repeated, alpha
    dropped).
    """
    return I.to_rgb(_blobs(spark, root))


def quarantine_invalid_images(spark: SparkSession, root: str) -> DataFrame:
    """Images that failed to decode or whose pixel buffer does not match their shape, with
    the first reason; written to a quarantine table and read back."""
    return stored(I.invalid_images(_blobs(spark, root)), root, "image_quarantine")


def resize_224(spark: SparkSession, root: str) -> DataFrame:
    """Every valid image resampled to 224 x 224 (bicubic, aspect ratio not kept)."""
    return I.resized(_blobs(spark, root), 224, 224)


def normalize_tensor(spark: SparkSession, root: str) -> DataFrame:
    """Model input of every valid image: 224 x 224 RGB samples divided by 255, as floats."""
    return I.tensors(_blobs(spark, root), 224)


def crop_top_left(spark: SparkSession, root: str) -> DataFrame:
    """Top-left quarter of each image stretched back to its size; null when the crop is empty."""
    return I.distorted(_blobs(spark, root), "crop_top_left")


def crop_center(spark: SparkSession, root: str) -> DataFrame:
    """Each image with a quarter-size margin cut from every side, stretched back to its size."""
    return I.distorted(_blobs(spark, root), "crop_center")


def rotate_45(spark: SparkSession, root: str) -> DataFrame:
    """Each image rotated 45 degrees counter-clockwise about its centre on the same canvas,
    black fill.
    """
    return I.distorted(_blobs(spark, root), "rotate_45")


def mirror_images(spark: SparkSession, root: str) -> DataFrame:
    """Each image flipped left to right."""
    return I.distorted(_blobs(spark, root), "mirror")


def gaussian_blur_images(spark: SparkSession, root: str) -> DataFrame:
    """Each image blurred with a Gaussian of standard deviation 5 pixels, edges extended."""
    return I.distorted(_blobs(spark, root), "gaussian_blur")


def darken_images(spark: SparkSession, root: str) -> DataFrame:
    """Each image at half brightness (samples halved, rounded down)."""
    return I.distorted(_blobs(spark, root), "darken")


def desaturate_images(spark: SparkSession, root: str) -> DataFrame:
    """Each image with its colour saturation reduced to a fifth around the integer luma."""
    return I.distorted(_blobs(spark, root), "desaturate")


def salt_pepper_noise(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Each image with seeded salt-and-pepper noise: about one pixel in twenty turned black and
    one in twenty white.
    """
    return I.distorted(_blobs(spark, root), "salt_pepper", seed)


def augment_variants(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Nine rows per valid image: the original and its eight distortions, each made from the
    original.
    """
    return I.augmented(_blobs(spark, root), seed)


def pair_with_original(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Each existing distortion of each image next to its original, at the original's size."""
    return I.paired_with_original(_blobs(spark, root), seed)


def distortion_metrics_exact(spark: SparkSession, root: str) -> DataFrame:
    """MSE, PSNR, grey correlation, colour difference and impact class of the mirror, darken and
    desaturate versions of every image, rounded for reporting.
    """
    metrics = I.distortion_metrics(_blobs(spark, root), ("mirror", "darken", "desaturate"))
    return I.rounded_report(metrics)


def robustness_report(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Per distortion: images compared, impact class counts and mean errors over the whole
    collection.
    """
    return I.impact_summary(I.distortion_metrics(_blobs(spark, root), seed=seed))


def robustness_by_category(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Per category and distortion: images compared, impact class counts and mean errors.

    The category is the folder after the training folder in each image's decoded origin;
    images outside a category folder are left out. Shows which fruits a distortion changes
    most, next to the collection-wide robustness report.
    """
    metrics = I.distortion_metrics(_labelled(spark, root), seed=seed, carry=("label",))
    return I.impact_summary(metrics, by=("label", "variant"))


def background_check(spark: SparkSession, root: str) -> DataFrame:
    """Width, height and corner-pixel mean of every valid image, and whether the background is
    light (mean above 200).
    """
    return I.background(_blobs(spark, root))


def tensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation of each image's model input tensor, 3 decimals."""
    return I.tensor_statistics(_blobs(spark, root))


def dataset_background_audit(spark: SparkSession, root: str) -> DataFrame:
    """Light-background share per category, the category read from each image's origin."""
    return (I.background(_labelled(spark, root), carry=("label",)).groupBy("label")
            .agg(F.count(F.lit(1)).alias("images"), F.count_if("is_light").alias("light_images"))
            .withColumn("light_share", F.col("light_images") / F.col("images")))


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pictures stored more than once under other ids, with the first id of each."""
    return I.duplicates(_blobs(spark, root))


def fetch_images_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Decoded image of each gallery key: ok, undecodable or missing, without stopping.

    When several images carry the same key a valid one wins, then the smaller id.
    """
    keys = gallery_sample(spark, root).select("path").distinct()
    blobs = _blobs(spark, root)
    images = blobs.select(
        P.key_of_uri("image.origin").alias("path"), "image_id",
        I.invalid_reason().isNull().alias("ok"),
        F.col("image.height").alias("h"), F.col("image.width").alias("w"))
    matched = keys.join(images, "path", "left")
    best = F.max_by(F.struct("image_id", "ok", "h", "w"),
                    F.struct(F.col("ok"), -F.col("image_id")))
    picked = matched.groupBy("path").agg(best.alias("m"))
    status = (F.when(F.col("m.image_id").isNull(), "missing")
              .when(~F.col("m.ok"), "undecodable").otherwise("ok"))
    return picked.select(
        "path", F.col("m.image_id").alias("image_id"), status.alias("status"),
        F.when(F.col("m.ok"), F.col("m.h")).alias("height"),
        F.when(F.col("m.ok"), F.col("m.w")).alias("width"))


QUARANTINE_INVALID_IMAGES_SQL = """
SELECT image_id, image.origin AS origin,
  CASE WHEN image.height IS NULL OR image.width IS NULL OR image.height < 1 OR image.width < 1
         THEN 'undecodable'
       WHEN NOT ((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3)
                 OR (image.mode = 24 AND image.nChannels = 4)) THEN 'unsupported_mode'
       WHEN octet_length(image.data) <> image.height * image.width * image.nChannels
         OR image.data IS NULL THEN 'bad_length' END AS reason
FROM image_blobs WHERE reason IS NOT NULL
"""


DUPLICATE_IMAGES_SQL = """
WITH v AS (
  SELECT image_id, image.origin AS origin, image.height AS h, image.width AS w, image.mode AS m,
         image.data AS d
  FROM image_blobs
  WHERE image.height >= 1 AND image.width >= 1
    AND ((image.mode = 0 AND image.nChannels = 1) OR (image.mode = 16 AND image.nChannels = 3)
         OR (image.mode = 24 AND image.nChannels = 4))
    AND octet_length(image.data) = image.height * image.width * image.nChannels),
g AS (SELECT h, w, m, d, min(image_id) AS copy_of, count(*) AS copies FROM v
      GROUP BY h, w, m, d HAVING count(*) > 1)
SELECT v.image_id, v.origin, g.copy_of, g.copies FROM v JOIN g USING (h, w, m, d)
"""
