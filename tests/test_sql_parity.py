"""Every job that has a SQL statement of its result returns the same rows as DuckDB running
that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_root, duck
from pomona.plans import batch, catalog, features, identify, images, service, uploads

CASES = [
    (catalog.catalog_current_objects, catalog.CATALOG_CURRENT_OBJECTS_SQL),
    (catalog.catalog_path_parts, catalog.CATALOG_PATH_PARTS_SQL),
    (catalog.storage_totals, catalog.STORAGE_TOTALS_SQL),
    (catalog.category_list, catalog.CATEGORY_LIST_SQL),
    (catalog.category_counts, catalog.CATEGORY_COUNTS_SQL),
    (catalog.parquet_file_report, catalog.PARQUET_FILE_REPORT_SQL),
    (catalog.category_image_listing, catalog.CATEGORY_IMAGE_LISTING_SQL),
    (catalog.gallery_sample, catalog.GALLERY_SAMPLE_SQL),
    (catalog.picker_candidates, catalog.PICKER_CANDIDATES_SQL),
    (catalog.nth_image_per_category, catalog.NTH_IMAGE_PER_CATEGORY_SQL),
    (catalog.catalog_preview, catalog.CATALOG_PREVIEW_SQL),
    (catalog.busiest_categories, catalog.BUSIEST_CATEGORIES_SQL),
    (features.scan_feature_shards, features.SCAN_FEATURE_SHARDS_SQL),
    (features.feature_table_shape, features.FEATURE_TABLE_SHAPE_SQL),
    (features.label_distribution, features.LABEL_DISTRIBUTION_SQL),
    (features.top_labels, features.TOP_LABELS_SQL),
    (features.keep_top_labels, features.KEEP_TOP_LABELS_SQL),
    (features.feature_preview, features.FEATURE_PREVIEW_SQL),
    (features.validate_feature_vectors, features.VALIDATE_FEATURE_VECTORS_SQL),
    (features.approx_distinct_paths_per_label, features.APPROX_DISTINCT_PATHS_PER_LABEL_SQL),
    (features.stale_feature_rows, features.STALE_FEATURE_ROWS_SQL),
    (identify.knn_neighbours, identify.KNN_NEIGHBOURS_SQL),
    (identify.knn_classify, identify.KNN_CLASSIFY_SQL),
    (identify.nearest_rule_classify, identify.NEAREST_RULE_CLASSIFY_SQL),
    (identify.probe_distance_daily, identify.PROBE_DISTANCE_DAILY_SQL),
    (identify.refusal_thresholds, identify.REFUSAL_THRESHOLDS_SQL),
    (identify.nearest_earlier_probe, identify.NEAREST_EARLIER_PROBE_SQL),
    (identify.unlisted_probe_sources, identify.UNLISTED_PROBE_SOURCES_SQL),
    (batch.plan_next_batch, batch.PLAN_NEXT_BATCH_SQL),
    (identify.category_centroids, identify.CATEGORY_CENTROIDS_SQL),
    (service.parse_inference_responses, service.PARSE_INFERENCE_RESPONSES_SQL),
    (service.flatten_served_neighbours, service.FLATTEN_SERVED_NEIGHBOURS_SQL),
    (service.served_prediction_accuracy, service.SERVED_PREDICTION_ACCURACY_SQL),
    (service.prediction_counts_by_label, service.PREDICTION_COUNTS_BY_LABEL_SQL),
    (service.inference_latency_daily, service.INFERENCE_LATENCY_DAILY_SQL),
    (service.latency_by_prediction, service.LATENCY_BY_PREDICTION_SQL),
    (images.quarantine_invalid_images, images.QUARANTINE_INVALID_IMAGES_SQL),
    (images.duplicate_images, images.DUPLICATE_IMAGES_SQL),
    (uploads.build_scoring_requests, uploads.BUILD_SCORING_REQUESTS_SQL),
    (uploads.upload_name_conflicts, uploads.UPLOAD_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql, tol=1e-9)
