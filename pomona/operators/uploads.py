"""Operators over uploaded files: format, validity, requests, exports and input checks.

PNG files are checked as they are. Where pixels are needed, and for JPEG files, Spark's own image
source decodes. It reads files, so every distinct content is stored under its SHA-256 digest first, a
bounded number at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as X
from pomona.functions import png
from pomona.operators.images import map_images, valid_images
from pomona.operators.layout import spread
from pomona.session import delete_scratch, scratch_path
from pomona.sources.files import scan_images, write_files
from pomona.sources.tables import IMAGE_TYPE

FIRST_BYTES = {"png": png.SIGNATURE, "jpeg": b"\xff\xd8\xff"}
JPEG_END = b"\xff\xd9"
SIZE = T.StructType([T.StructField(name, T.IntegerType()) for name in ("width", "height", "channels")])


def format_of(content: str = "content") -> Column:
    """'png' or 'jpeg' by the first bytes, 'missing' without content, else 'unknown'."""
    c = F.col(content)
    found = F.when(c.isNull(), "missing")
    for name, first in FIRST_BYTES.items():
        found = found.when(F.substring(c, 1, len(first)) == F.lit(first), name)
    return found.otherwise("unknown")


@F.pandas_udf(SIZE)
def png_size(content: pd.Series) -> pd.DataFrame:
    """Width, height and channels of each whole PNG file, nulls for others."""
    found = [(png.picture_size(c) if c is not None else None) or (None,) * 3 for c in content]
    return pd.DataFrame(found, columns=SIZE.names, dtype="Int32")


@F.pandas_udf(T.BinaryType())
def readable(content: pd.Series) -> pd.Series:
    """The file as Spark's image source reads it rightly."""
    return content.map(png.eight_bit_grey)


def with_digest(files: DataFrame) -> DataFrame:
    """Adds ``format``, ``whole`` (the size of a whole PNG file) and ``digest``, the SHA-256 of contents that can
    be decoded: whole PNG files, and JPEG files that end as such (a cut file lacks its end)."""
    typed = files.withColumn("format", format_of())
    sized = typed.withColumn("whole", png_size(F.when(F.col("format") == "png", F.col("content"))))
    complete = F.col("whole.width").isNotNull() | (
        (F.col("format") == "jpeg") & (F.substring("content", -len(JPEG_END), len(JPEG_END)) == F.lit(JPEG_END)))
    return sized.withColumn("digest", F.when(complete, F.sha2("content", 256)))


def pictures(files: DataFrame, files_at_once: int = 100_000) -> DataFrame:
    """``digest, image_id, image`` of every distinct ``content`` that decodes.

    Files are written, decoded and deleted in folders of about ``files_at_once``, since the driver lists
    the files of a folder; the pictures are kept as a table.
    """
    spark = files.sparkSession
    decoded = scratch_path(spark, "decoded-pictures")
    contents = with_digest(files).where(F.col("digest").isNotNull()).select("digest", "content").dropDuplicates(["digest"])
    count = contents.count()
    parts = -(-count // files_at_once)
    for part in range(parts):
        folder = scratch_path(spark, "pictures")
        some = contents.where(F.pmod(F.xxhash64("digest"), F.lit(parts)) == part)
        write_files(some.withColumn("content", readable("content")), folder, "digest")
        valid_images(spread(scan_images(spark, folder), "image_id")).select(
            F.substring_index("image.origin", "/", -1).alias("digest"), "image_id", "image").write.parquet(f"{decoded}/{part}")
        delete_scratch(spark, folder)
    schema = T.StructType([T.StructField("digest", T.StringType()), T.StructField("image_id", T.LongType()),
                           T.StructField("image", IMAGE_TYPE)])
    return spark.read.schema(schema).parquet(*[f"{decoded}/{p}" for p in range(parts)]) if parts else spark.createDataFrame([], schema)


def inspected(uploads: DataFrame) -> DataFrame:
    """Adds format, is_valid, width, height and channels."""
    checked = with_digest(uploads)
    jpegs = uploads.where(format_of() == "jpeg")
    if jpegs.isEmpty():
        size = F.col("whole")
    else:
        decoded = pictures(jpegs).select("digest", F.struct(
            "image.width", "image.height", F.col("image.nChannels").alias("channels")).alias("decoded"))
        checked, size = checked.join(decoded, "digest", "left"), F.coalesce(F.when(F.col("whole.width").isNotNull(), F.col("whole")), "decoded")
    return (checked.withColumns({name: size[name] for name in SIZE.names})
            .withColumn("is_valid", F.col("width").isNotNull()).drop("digest", "whole", "decoded"))


def scoring_requests(uploads: DataFrame) -> DataFrame:
    """``{"image": "<base64>"}`` per upload with content; bytes passed unchanged."""
    b64 = F.regexp_replace(F.base64("content"), r"[\r\n]", "")
    return uploads.where(F.col("content").isNotNull()).select(
        "upload_id", F.concat(F.lit('{"image": "'), b64, F.lit('"}')).alias("request"))


def latest_per_name(uploads: DataFrame) -> DataFrame:
    """One upload per file name: latest uploaded_at, ties to the larger upload_id.

    ``max_by`` aggregates partially before the shuffle, so a name shared by many
    uploads reaches the reducer as one row per map task.
    """
    best = F.max_by(F.struct("upload_id", "uploaded_at", "content"), F.struct("uploaded_at", "upload_id"))
    return (uploads.where(F.col("content").isNotNull()).groupBy("file_name")
            .agg(best.alias("w")).select("file_name", "w.*"))


def input_check(uploads: DataFrame, size: int = 224, threshold: float = 200.0) -> DataFrame:
    """Size, corner mean, light flag and tensor statistics of every upload that decodes; equal
    files are measured once."""
    schema = T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()), T.StructField("corner_mean", T.DoubleType()),
        T.StructField("tensor_mean", T.DoubleType()), T.StructField("tensor_std", T.DoubleType())])

    def per_image(i, img):
        return [(i, img.shape[1], img.shape[0], X.corner_mean(img), *X.tensor_moments(img, size))]

    measured = map_images(pictures(uploads), schema, per_image, carry=("digest",))
    return with_digest(uploads).select("upload_id", "digest").join(measured, "digest").select(
        "upload_id", "width", "height", "corner_mean",
        (F.col("corner_mean") > threshold).alias("is_light"),
        F.bround("tensor_mean", 3).alias("tensor_mean"), F.bround("tensor_std", 3).alias("tensor_std"))
