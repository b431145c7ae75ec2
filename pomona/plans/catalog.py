"""Jobs over the object listing: current catalog, key parts, totals and category views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.operators import catalog as C
from pomona.operators import features as FT
from pomona.sources.tables import read_table
from pomona.sources.versions import stored


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every key (plan only, nothing written)."""
    return C.current_objects(read_table(spark, root, "bucket_objects"))


def labelled_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current objects of the whole store with their key parts."""
    return C.with_path_parts(current_catalog(spark, root))


def training_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current objects under the training folder, with their key parts.

    The prefix filter is applied to the listing itself (it is on the grouping key, so no
    version of a kept key is lost) and reaches the Parquet scan as ``StringStartsWith``:
    a listing stored in key order skips every row group outside the folder.
    """
    listing = read_table(spark, root, "bucket_objects").where(
        F.col("path").startswith(P.TRAINING_ROOT))
    return C.with_path_parts(C.current_objects(listing))


def catalog_current_objects(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every object key (latest time, ties to the larger id) with size,
    time, tag and number of listed versions; written as a table and read back."""
    return stored(current_catalog(spark, root), root, "catalog_current")


def catalog_path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every current key with its category folder, file name and image / Parquet flags."""
    return labelled_catalog(spark, root).select("path", "label", "file_name", "is_image",
                                                "is_parquet")


def storage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Object count, bytes and megabytes (1 decimal, ties to even) of the whole store and of the
    stored feature files; both rows even when empty.
    """
    return C.storage_totals(current_catalog(spark, root))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    """The distinct category folders directly under the training folder."""
    return C.categories(training_catalog(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category: all current files below its folder, that count capped at 5 as listings show
    it, and the image files.
    """
    return C.category_counts(training_catalog(spark, root))


def parquet_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Each stored feature file: key, file name, size in KB (1 decimal, ties to even) and UTC
    modification minute.
    """
    return C.file_report(C.only_feature_files(current_catalog(spark, root)))


def category_image_listing(spark: SparkSession, root: str, label: str = "Apple") -> DataFrame:
    """All image files of the category ``label`` (name compared byte for byte; 'Apple' never
    matches 'Apple Red').
    """
    return C.category_listing(training_catalog(spark, root), label)


def gallery_sample(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """The first ``n`` image files of each category in key byte order, numbered from 1."""
    return C.gallery(training_catalog(spark, root), n)


def picker_candidates(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per category, the images among its first ``n`` current keys (cut first, then filtered),
    numbered from 1.
    """
    return C.picker(training_catalog(spark, root), n)


def nth_image_per_category(spark: SparkSession, root: str, index: int = 0) -> DataFrame:
    """The image at zero-based position ``index`` in each category's key-ordered image list;
    categories with fewer images give no row.
    """
    imgs = C.only_images(training_catalog(spark, root)).where("label IS NOT NULL")
    return C.nth_per_group(imgs, index).select("label", "path")


def catalog_preview(spark: SparkSession, root: str, prefix: str = "input/images/Training/",
                    n: int = 1000) -> DataFrame:
    """The first ``n`` current keys under ``prefix`` in byte order with size and time, numbered
    from 1.
    """
    return C.preview(current_catalog(spark, root), prefix, n)


_CURRENT = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, object_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS versions
  FROM bucket_objects),
cur AS (SELECT path, length, modification_time, etag, versions FROM v WHERE rn = 1),
lab AS (
  SELECT *,
    CASE WHEN starts_with(path, 'input/images/Training/')
              AND strpos(substr(path, 23), '/') > 0
         THEN split_part(substr(path, 23), '/', 1) END AS label,
    regexp_extract(path, '([^/]*)$', 1) AS file_name,
    (suffix(lower(path), '.jpg') OR suffix(lower(path), '.png') OR suffix(lower(path), '.jpeg')) AS is_image,
    suffix(path, '.parquet') AS is_parquet
  FROM cur)
"""


def busiest_categories(spark: SparkSession, root: str, first: str = "2026-02-01", last: str = "2026-02-28", n: int = 20) -> DataFrame:
    """The ``n`` categories that got most image files from day ``first`` to ``last`` (UTC), new versions included.

    Counts come from stored summaries of each day, one small row each, which serve any period.
    """
    images = C.with_path_parts(read_table(spark, root, "bucket_objects").where(F.col("path").startswith(P.TRAINING_ROOT)))
    daily = stored(FT.label_sketches(images.where("is_image").withColumn("day", P.utc_day("modification_time")), "day"),
                   root, "daily_category_files")
    return FT.top_sketched_labels(daily.where(F.col("day").between(first, last)), n)


BUSIEST_CATEGORIES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS rank, label, count(*) AS row_count
FROM (SELECT split_part(path, '/', 4) AS label FROM bucket_objects
      WHERE path LIKE 'input/images/Training/%/%' AND regexp_matches(lower(path), '\\.(jpg|jpeg|png)$')
        AND modification_time >= '2026-02-01' AND modification_time < '2026-03-01')
GROUP BY label ORDER BY rank LIMIT 20
"""

CATALOG_CURRENT_OBJECTS_SQL = _CURRENT + "SELECT * FROM cur"

CATALOG_PATH_PARTS_SQL = _CURRENT + "SELECT path, label, file_name, is_image, is_parquet FROM lab"

STORAGE_TOTALS_SQL = _CURRENT + """
SELECT 'all' AS scope, count(*) AS file_count, coalesce(sum(length), 0)::BIGINT AS total_bytes,
       round_even(coalesce(sum(length), 0) / 1048576.0, 1) AS total_mb FROM cur
UNION ALL
SELECT 'parquet', count(*), coalesce(sum(length), 0)::BIGINT,
       round_even(coalesce(sum(length), 0) / 1048576.0, 1) FROM cur
WHERE starts_with(path, 'output/pca_parquet/parquet_files/') AND suffix(path, '.parquet')
"""

CATEGORY_LIST_SQL = _CURRENT + "SELECT DISTINCT label FROM lab WHERE label IS NOT NULL"

CATEGORY_COUNTS_SQL = _CURRENT + """
SELECT label, count(*) AS file_count, least(count(*), 5) AS listed_count,
       count(*) FILTER (WHERE is_image) AS image_count
FROM lab WHERE label IS NOT NULL GROUP BY label
"""

PARQUET_FILE_REPORT_SQL = _CURRENT + """
SELECT path, file_name, round_even(length / 1024.0, 1) AS size_kb,
       strftime(timezone('UTC', modification_time), '%Y-%m-%d %H:%M') AS modified
FROM lab WHERE starts_with(path, 'output/pca_parquet/parquet_files/') AND is_parquet
"""

CATEGORY_IMAGE_LISTING_SQL = _CURRENT + """
SELECT path, file_name FROM lab
WHERE starts_with(path, 'input/images/Training/Apple/') AND is_image
"""

GALLERY_SAMPLE_SQL = _CURRENT + """
SELECT label, position, path FROM (
  SELECT label, path, row_number() OVER (PARTITION BY label ORDER BY path) AS position
  FROM lab WHERE label IS NOT NULL AND is_image) WHERE position <= 12
"""

PICKER_CANDIDATES_SQL = _CURRENT + """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY path) AS position, path FROM (
  SELECT label, path, is_image, row_number() OVER (PARTITION BY label ORDER BY path) AS listed
  FROM lab WHERE label IS NOT NULL) WHERE listed <= 20 AND is_image
"""

NTH_IMAGE_PER_CATEGORY_SQL = _CURRENT + """
SELECT label, path FROM (
  SELECT label, path, row_number() OVER (PARTITION BY label ORDER BY path) AS pos
  FROM lab WHERE label IS NOT NULL AND is_image) WHERE pos = 1
"""

CATALOG_PREVIEW_SQL = _CURRENT + """
SELECT row_number() OVER (ORDER BY path) AS position, path, length, modification_time FROM (
  SELECT * FROM cur WHERE starts_with(path, 'input/images/Training/') ORDER BY path LIMIT 1000)
"""
