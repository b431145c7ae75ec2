"""Jobs over user uploads: validation, scoring requests, file export and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import uploads as U
from pomona.session import cut
from pomona.sources.files import name_problem, write_files
from pomona.sources.tables import read_table
from pomona.sources.versions import new_version, stored


def _uploads(spark, root):
    return read_table(spark, root, "uploads")


def validate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: real format from the leading bytes, whether it decodes, and its size and
    channels.
    """
    return U.inspected(_uploads(spark, root)).select("upload_id", "format", "is_valid", "width",
                                                     "height", "channels")


def build_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    """A ``{"image": <base64>}`` request per upload with content, bytes unchanged."""
    return U.scoring_requests(_uploads(spark, root))


def export_files(uploads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes the latest upload of each file name below ``folder``, bytes unchanged.

    Returns what was written and, with the ``reason``, the uploads whose name no file can have.
    """
    latest = cut(U.latest_per_name(uploads).withColumn("reason", name_problem(folder)))
    written, rejected = latest.where("reason IS NULL"), latest.where("reason IS NOT NULL")
    write_files(written, folder)
    return written.select("file_name", "upload_id", F.length("content").cast("bigint").alias("bytes")), rejected


def export_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Writes the latest upload of each file name under the tables folder and reports what was
    written; uploads whose name no file can have go to a table of rejects.
    """
    written, rejected = export_files(_uploads(spark, root), new_version(spark, root, "exports") + "/uploads")
    stored(rejected, root, "export_rejects")
    return written


def upload_input_check(spark: SparkSession, root: str) -> DataFrame:
    """Size, corner mean, light background and input-tensor statistics of each upload that
    decodes.
    """
    return U.input_check(_uploads(spark, root))


def upload_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose file name was used again with different bytes.

    An export keeps only the latest upload of each name, so these are the files it
    overwrote or will overwrite. One row per upload with content under such a name:
    ``file_name, upload_id, uploaded_at, bytes, digest`` (SHA-256 of the bytes) and
    ``versions``, the number of different contents the name carries.
    """
    rows = _uploads(spark, root).where(F.col("content").isNotNull()).select(
        "file_name", "upload_id", "uploaded_at", F.length("content").cast("bigint").alias("bytes"),
        F.sha2("content", 256).alias("digest"))
    names = (rows.groupBy("file_name").agg(F.count_distinct("digest").alias("versions"))
             .where(F.col("versions") > 1))
    return rows.join(names, "file_name").select("file_name", "upload_id", "uploaded_at", "bytes",
                                                "digest", "versions")


UPLOAD_NAME_CONFLICTS_SQL = """
WITH r AS (SELECT file_name, upload_id, uploaded_at, octet_length(content)::BIGINT AS bytes,
                  sha256(content) AS digest
           FROM uploads WHERE content IS NOT NULL),
n AS (SELECT file_name, count(DISTINCT digest) AS versions FROM r GROUP BY file_name
      HAVING count(DISTINCT digest) > 1)
SELECT r.file_name, r.upload_id, r.uploaded_at, r.bytes, r.digest, n.versions
FROM r JOIN n USING (file_name)
"""


BUILD_SCORING_REQUESTS_SQL = """
SELECT upload_id, '{"image": "' || base64(content) || '"}' AS request
FROM uploads WHERE content IS NOT NULL
"""
