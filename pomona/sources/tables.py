"""Declared schemas of a store's tables and a reader that applies them.

Reading with a declared schema (instead of inferring one per file) keeps column types
stable across shards and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

IMAGE_TYPE = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

# Stored ML vectors as Parquet sees them: type 1 dense (values), type 0 sparse.
VECTOR_STRUCT_TYPE = T.StructType([
    T.StructField("type", T.ByteType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "bucket_objects": T.StructType([
        T.StructField("object_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("etag", T.StringType()),
    ]),
    "image_blobs": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("image", IMAGE_TYPE),
    ]),
    "backbone_features": T.StructType([
        T.StructField("image_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]),
    "feature_vectors": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("pca_features", VECTOR_STRUCT_TYPE),
        T.StructField("shard", T.StringType()),
    ]),
    "probe_vectors": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("pca_features", T.ArrayType(T.DoubleType())),
    ]),
    "inference_calls": T.StructType([
        T.StructField("call_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]),
    "uploads": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
}
SCHEMAS["resubmitted_probes"] = SCHEMAS["probe_vectors"]


def table_location(root: str, name: str) -> str:
    """Parquet location of table ``name`` under a store root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))
