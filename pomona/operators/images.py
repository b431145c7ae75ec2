"""Image-table operators: one ``mapInArrow`` pass per job, no shuffle.

Inputs are either decoded images (``image_id`` plus an ``image`` struct as Spark's image
reader produces: origin, height, width, nChannels, mode, data with channels in
blue-green-red order) or RGB tables (``image_id, height, width, rgb``). Decoding, the
transform and any metric are fused in one Python pass over Arrow batches, so image
bytes cross the JVM/Python boundary once per job. Output batches are cut by size so
wide rows (a 224x224 tensor is 600 KB) never build huge Arrow buffers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import pixels as X
from pomona.session import cut, in_small_batches

_BATCH_BYTES = 8 << 20

RGB_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("rgb", T.BinaryType()),
])


def _is_blob_table(df: DataFrame) -> bool:
    return "image" in df.columns


def image_columns(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The pixel columns (and ``carry`` columns) of a decoded-image or RGB table, for Python in small batches."""
    df = in_small_batches(df)
    if _is_blob_table(df):
        return valid_images(df).select("image_id", "image.height", "image.width",
                                       "image.nChannels", "image.mode", "image.data", *carry)
    return df.select("image_id", "height", "width", F.lit(3).alias("nChannels"),
                     F.lit(16).alias("mode"), "rgb", F.lit(True).alias("_rgb"), *carry)


def iter_images(batch: pa.RecordBatch, carry: tuple[str, ...] = ()):
    """(image_id, rgb array) for each valid image of a batch; with ``carry``, also a tuple
    of those columns' values."""
    cols = batch.to_pydict()
    is_rgb = "_rgb" in cols
    data = cols["rgb"] if is_rgb else cols["data"]
    for i, image_id in enumerate(cols["image_id"]):
        h, w, nc, mode, d = (cols["height"][i], cols["width"][i], cols["nChannels"][i],
                             cols["mode"][i], data[i])
        if is_rgb:
            if d is None or h is None or w is None or h < 1 or w < 1 or len(d) != h * w * 3:
                continue
            img = np.frombuffer(d, dtype=np.uint8).reshape(h, w, 3)
        elif X.invalid_reason(h, w, nc, mode, d) is None:
            img = X.to_rgb(h, w, nc, d)
        else:
            continue
        if carry:
            yield image_id, img, tuple(cols[c][i] for c in carry)
        else:
            yield image_id, img


def _arrow_type(dt: T.DataType) -> pa.DataType:
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.BinaryType: pa.binary(),
        T.StringType: pa.string(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(),
        T.FloatType: pa.float32(),
    }.get(type(dt)) or (pa.list_(pa.float32()) if isinstance(dt, T.ArrayType) else None)


def _column(values: list, typ: pa.DataType) -> pa.Array:
    if pa.types.is_list(typ) and values and all(isinstance(v, np.ndarray) for v in values):
        lengths = np.fromiter((v.size for v in values), dtype=np.int32, count=len(values))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        flat = np.concatenate(values).astype(np.float32, copy=False)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=typ.value_type))
    return pa.array(values, type=typ)


def _batch(buf: dict, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([_column(buf[f.name], f.type) for f in arrow_schema],
                                      schema=arrow_schema)


def _rows_runner(schema: T.StructType, per_image, carry: tuple[str, ...] = ()):
    """Builds a mapInArrow function from ``per_image(image_id, rgb) -> iterable of row tuples``;
    the values of the ``carry`` columns follow each row."""
    names = schema.names
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches):
        buf = {n: [] for n in names}
        size = 0
        for batch in batches:
            for image_id, img, *carried in iter_images(batch, carry):
                for row in per_image(image_id, img):
                    for n, v in zip(names, (*row, *(carried[0] if carry else ()))):
                        buf[n].append(v)
                        if isinstance(v, (bytes, np.ndarray)):
                            size += v.nbytes if isinstance(v, np.ndarray) else len(v)
                    size += 32
                if size >= _BATCH_BYTES:
                    yield _batch(buf, arrow_schema)
                    buf = {n: [] for n in names}
                    size = 0
        if buf[names[0]]:
            yield _batch(buf, arrow_schema)

    return run


def map_images(images: DataFrame, schema: T.StructType, per_image,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``per_image(image_id, rgb) -> rows`` to every valid image of ``images``; string
    columns named in ``carry`` are passed through."""
    schema = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in carry)])
    return image_columns(images, carry).mapInArrow(_rows_runner(schema, per_image, carry), schema)


def _rgb_row(image_id, img):
    h, w, _ = img.shape
    return (image_id, h, w, img.tobytes())


def to_rgb(images: DataFrame) -> DataFrame:
    """Three-channel RGB, row-major interleaved, for every valid image."""
    return map_images(images, RGB_SCHEMA, lambda i, img: [_rgb_row(i, img)])


def invalid_reason(image="image"):
    """First reason a decoded image is unusable, as a JVM expression (null when valid)."""
    img = F.col(image)
    h, w, nc, mode = img["height"], img["width"], img["nChannels"], img["mode"]
    supported = None
    for m, c in X.SUPPORTED_MODES:
        term = (mode == m) & (nc == c)
        supported = term if supported is None else supported | term
    return (F.when(h.isNull() | w.isNull() | (h < 1) | (w < 1), "undecodable")
            .when(~F.coalesce(supported, F.lit(False)), "unsupported_mode")
            .when(F.coalesce(F.length(img["data"]) != h * w * nc, F.lit(True)), "bad_length"))


def valid_images(blobs: DataFrame) -> DataFrame:
    """Decoded images that can be used; filtering in the JVM keeps bad bytes out of Python."""
    return blobs.where(invalid_reason().isNull())


def invalid_images(blobs: DataFrame) -> DataFrame:
    """Images that cannot be used, with the first reason that applies."""
    return (blobs.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
            .select("image_id", F.col("image.origin").alias("origin"), "reason"))


def resized(images: DataFrame, width: int = 224, height: int = 224) -> DataFrame:
    """``image_id, rgb`` of every valid image resampled to width x height (bicubic)."""
    schema = T.StructType([T.StructField("image_id", T.LongType()),
                           T.StructField("rgb", T.BinaryType())])
    return map_images(images, schema,
                      lambda i, img: [(i, X.resize(img, width, height).tobytes())])


def tensors(images: DataFrame, size: int = 224) -> DataFrame:
    """Model input tensors: ``array<float>`` of size*size*3 values in [0, 1]."""
    schema = T.StructType([T.StructField("image_id", T.LongType()),
                           T.StructField("tensor", T.ArrayType(T.FloatType()))])
    return map_images(images, schema, lambda i, img: [(i, X.tensor(img, size))])


_DISTORTIONS = {
    "crop_top_left": lambda i, img, seed: X.crop_top_left(img),
    "crop_center": lambda i, img, seed: X.crop_center(img),
    "rotate_45": lambda i, img, seed: X.rotate(img, 45.0),
    "mirror": lambda i, img, seed: X.mirror(img),
    "gaussian_blur": lambda i, img, seed: X.gaussian_blur(img, 5.0),
    "darken": lambda i, img, seed: X.darken(img),
    "desaturate": lambda i, img, seed: X.desaturate(img),
    "salt_pepper": lambda i, img, seed: X.salt_pepper(img, seed, i),
}


def distorted(images: DataFrame, variant: str, seed: int = 0) -> DataFrame:
    """One distortion of every valid image, same size; an empty crop gives null rgb."""
    fn = _DISTORTIONS[variant]

    def per_image(i, img):
        out = fn(i, img, seed)
        h, w, _ = img.shape
        return [(i, h, w, None if out is None else out.tobytes())]

    return map_images(images, RGB_SCHEMA, per_image)


def augmented(images: DataFrame, seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Nine rows per valid image: the original and eight distortions of it."""
    schema = T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("variant_no", T.IntegerType()),
        T.StructField("variant", T.StringType()), T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()), T.StructField("rgb", T.BinaryType())])

    def per_image(i, img):
        h, w, _ = img.shape
        for no, (name, v) in enumerate(zip(X.VARIANTS, X.variants(img, i, seed))):
            yield (i, no, name, h, w, None if v is None else v.tobytes())

    return map_images(images, schema, per_image, carry)


def _same_size(orig: np.ndarray, var: np.ndarray) -> np.ndarray:
    h, w, _ = orig.shape
    return var if var.shape == orig.shape else X.resize(var, w, h)


def paired_with_original(images: DataFrame, seed: int = 0) -> DataFrame:
    """Each non-null variant next to its original, resampled to the original's size.

    Variants are made in the same pass as their original, so the pairing needs no join.
    """
    schema = T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("variant", T.StringType()),
        T.StructField("original_rgb", T.BinaryType()), T.StructField("variant_rgb", T.BinaryType())])

    def per_image(i, img):
        orig = img.tobytes()
        for name, v in zip(X.VARIANTS[1:], X.variants(img, i, seed)[1:]):
            if v is not None:
                yield (i, name, orig, _same_size(img, v).tobytes())

    return map_images(images, schema, per_image)


METRIC_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("variant", T.StringType()),
    T.StructField("mse", T.DoubleType()), T.StructField("psnr_db", T.DoubleType()),
    T.StructField("correlation", T.DoubleType()), T.StructField("color_diff", T.DoubleType()),
])


def distortion_metrics(images: DataFrame, names=X.VARIANTS[1:], seed: int = 0,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded metrics of each requested variant against its original.

    A variant that does not exist (an empty crop) gives a row with null metrics.
    """
    wanted = [n for n in X.VARIANTS[1:] if n in set(names)]

    def per_image(i, img):
        for name in wanted:
            v = X.variant(img, name, i, seed)
            if v is None:
                yield (i, name, None, None, None, None)
            else:
                yield (i, name, *X.distortion(img, _same_size(img, v)))

    return map_images(images, METRIC_SCHEMA, per_image, carry)


def with_impact(metrics: DataFrame) -> DataFrame:
    """Impact class from the unrounded correlation: high < 0.85 <= medium < 0.95 <= low."""
    c = F.col("correlation")
    return metrics.withColumn(
        "impact", F.when(c < 0.85, "high").when(c < 0.95, "medium").when(c.isNotNull(), "low"))


def rounded_report(metrics: DataFrame) -> DataFrame:
    """Metrics rounded to 5, 1, 4 and 1 decimals (ties to even), with impact."""
    m = with_impact(metrics)
    return m.select("image_id", "variant", F.bround("mse", 5).alias("mse"),
                    F.bround("psnr_db", 1).alias("psnr_db"),
                    F.bround("correlation", 4).alias("correlation"),
                    F.bround("color_diff", 1).alias("color_diff"), "impact")


def impact_summary(metrics: DataFrame, by: tuple[str, ...] = ("variant",)) -> DataFrame:
    """Per ``by`` group (variant by default): pairs, impact class counts and mean errors.

    The counts and means combine partially before the shuffle, so a large group costs one
    row per task."""
    m = with_impact(metrics)
    return m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("impact") == "high").alias("high"),
        F.count_if(F.col("impact") == "medium").alias("medium"),
        F.count_if(F.col("impact") == "low").alias("low"),
        F.count_if(F.col("impact").isNull()).alias("undefined"),
        F.avg("mse").alias("mean_mse"), F.avg("color_diff").alias("mean_color_diff"))


def background(images: DataFrame, threshold: float = 200.0,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Corner-pixel mean and whether it is strictly above ``threshold``."""
    schema = T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()), T.StructField("corner_mean", T.DoubleType())])

    def per_image(i, img):
        h, w, _ = img.shape
        return [(i, w, h, X.corner_mean(img))]

    return map_images(images, schema, per_image, carry).withColumn(
        "is_light", F.col("corner_mean") > threshold)


def tensor_statistics(images: DataFrame, size: int = 224) -> DataFrame:
    """Mean and population standard deviation of each model input tensor, 3 decimals."""
    schema = T.StructType([
        T.StructField("image_id", T.LongType()), T.StructField("tensor_mean", T.DoubleType()),
        T.StructField("tensor_std", T.DoubleType())])
    stats = map_images(images, schema, lambda i, img: [(i, *X.tensor_moments(img, size))])
    return stats.select("image_id", F.bround("tensor_mean", 3).alias("tensor_mean"),
                        F.bround("tensor_std", 3).alias("tensor_std"))


def pixel_digest(image="image"):
    """SHA-256 of an image's height, width, mode and pixel bytes, computed in the JVM."""
    img = F.col(image)
    head = F.encode(F.format_string("%d:%d:%d:", img["height"], img["width"], img["mode"]), "UTF-8")
    return F.sha2(F.concat(head, img["data"]), 256)


def duplicates(blobs: DataFrame) -> DataFrame:
    """Every valid image whose exact pixels are stored more than once.

    One row per such image: ``image_id, origin, copy_of`` (the smallest id holding the
    same pixels) and ``copies`` (ids holding them). Copy groups are counted by a partial
    aggregation and joined back on their digest, so no group is ever collected. They are written
    first: adaptive execution can then split the join on a digest that a large share of the
    collection has (blank pictures, say).
    """
    keyed = valid_images(blobs).select("image_id", F.col("image.origin").alias("origin"),
                                       pixel_digest().alias("_digest"))
    groups = cut(keyed.groupBy("_digest")
                 .agg(F.min("image_id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))
    return keyed.join(groups, "_digest").select("image_id", "origin", "copy_of", "copies")
