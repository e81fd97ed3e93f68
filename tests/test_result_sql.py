"""Every query that SQL can state exactly, compared with its DuckDB result SQL at sf0.01."""

from __future__ import annotations

import pytest

from forkcast.plans import encoding, feed, models, profiling, refresh, roundtrips, similar, streams
from forkcast.plans import streams_sql as ssql
from tests.conftest import assert_same_rows

CASES = [
    (profiling.restaurant_catalog, profiling.RESTAURANT_CATALOG_SQL),
    (profiling.count_by_state, profiling.COUNT_BY_STATE_SQL),
    (profiling.describe_catalog_numeric, profiling.DESCRIBE_CATALOG_NUMERIC_SQL),
    (profiling.rating_distribution, profiling.RATING_DISTRIBUTION_SQL),
    (profiling.global_mean_rating, profiling.GLOBAL_MEAN_RATING_SQL),
    (profiling.item_mean_rating, profiling.ITEM_MEAN_RATING_SQL),
    (profiling.item_mean_histogram, profiling.ITEM_MEAN_HISTOGRAM_SQL),
    (profiling.user_review_counts, profiling.USER_REVIEW_COUNTS_SQL),
    (profiling.user_activity_histogram, profiling.USER_ACTIVITY_HISTOGRAM_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.rating_matrix, profiling.RATING_MATRIX_SQL),
    (profiling.rating_matrix_wide, profiling.RATING_MATRIX_WIDE_SQL),
    (profiling.duplicate_rating_cells, profiling.DUPLICATE_RATING_CELLS_SQL),
    (profiling.user_pair_load, profiling.USER_PAIR_LOAD_SQL),
    (encoding.build_training_table, encoding.BUILD_TRAINING_TABLE_SQL),
    (encoding.training_csv_roundtrip, encoding.TRAINING_CSV_ROUNDTRIP_SQL),
    (encoding.encode_ratings, encoding.ENCODE_RATINGS_SQL),
    (encoding.dense_encode_ratings, encoding.DENSE_ENCODE_RATINGS_SQL),
    (encoding.rank_item_ids, encoding.RANK_ITEM_IDS_SQL),
    (encoding.rank_user_ids, encoding.RANK_USER_IDS_SQL),
    (encoding.null_audit, encoding.NULL_AUDIT_SQL),
    (encoding.next_user_id, encoding.NEXT_USER_ID_SQL),
    (encoding.item_name_dictionary, encoding.ITEM_NAME_DICTIONARY_SQL),
    (encoding.cast_rating, encoding.CAST_RATING_SQL),
    (encoding.split_train_validation, encoding.SPLIT_TRAIN_VALIDATION_SQL),
    (feed.review_latest_version, feed.REVIEW_LATEST_VERSION_SQL),
    (feed.users_latest_profile, feed.USERS_LATEST_PROFILE_SQL),
    (feed.review_quarantine, feed.REVIEW_QUARANTINE_SQL),
    (feed.review_quality_report, feed.REVIEW_QUALITY_REPORT_SQL),
    (feed.late_arrival_report, feed.LATE_ARRIVAL_REPORT_SQL),
    (feed.review_key_skew, feed.REVIEW_KEY_SKEW_SQL),
    (feed.place_monthly_ratings, feed.PLACE_MONTHLY_RATINGS_SQL),
    (feed.user_taste_drift, feed.USER_TASTE_DRIFT_SQL),
    (similar.similar_items, similar.SIMILAR_ITEMS_SQL),
    (similar.similar_items_all, similar.SIMILAR_ITEMS_ALL_SQL),
    (similar.batch_similar_items_for_preferences, similar.BATCH_SIMILAR_ITEMS_FOR_PREFERENCES_SQL),
    (similar.lookup_item_exact, similar.LOOKUP_ITEM_EXACT_SQL),
    (similar.lookup_items_like, similar.LOOKUP_ITEMS_LIKE_SQL),
    (models.implicit_feedback_matrix, models.IMPLICIT_FEEDBACK_MATRIX_SQL),
    (models.cold_start_counts, models.COLD_START_COUNTS_SQL),
    (models.mean_baseline_rmse, models.MEAN_BASELINE_RMSE_SQL),
    (models.add_new_user, models.ADD_NEW_USER_SQL),
    (refresh.rating_history_features, refresh.RATING_HISTORY_FEATURES_SQL),
    (refresh.stable_id_codes, refresh.STABLE_ID_CODES_SQL),
    (roundtrips.business_json_roundtrip, ssql.BUSINESS_JSON_ROUNDTRIP_SQL),
    (roundtrips.review_csv_roundtrip, ssql.REVIEW_CSV_ROUNDTRIP_SQL),
    (streams.review_stream_dedup, ssql.REVIEW_STREAM_DEDUP_SQL),
    (streams.review_stream_item_stats, ssql.REVIEW_STREAM_ITEM_STATS_SQL),
    (streams.review_stream_daily_counts, ssql.REVIEW_STREAM_DAILY_COUNTS_SQL),
    (streams.incremental_training_upsert, ssql.INCREMENTAL_TRAINING_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)
