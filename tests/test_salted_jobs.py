"""Whole jobs with every profile join forced onto the salted path (no broadcasts),
so hot keys are spread over sub-keys; results must not change."""

from __future__ import annotations

import pytest

from forkcast.operators import joins
from forkcast.plans import encoding, feed, models, similar
from tests.conftest import assert_same_rows

CASES = [
    (encoding.build_training_table, encoding.BUILD_TRAINING_TABLE_SQL),
    (encoding.rank_item_ids, encoding.RANK_ITEM_IDS_SQL),
    (feed.review_quarantine, feed.REVIEW_QUARANTINE_SQL),
    (feed.user_taste_drift, feed.USER_TASTE_DRIFT_SQL),
    (similar.lookup_items_like, similar.LOOKUP_ITEMS_LIKE_SQL),
    (similar.batch_similar_items_for_preferences, similar.BATCH_SIMILAR_ITEMS_FOR_PREFERENCES_SQL),
    (models.cold_start_counts, models.COLD_START_COUNTS_SQL),
    (models.add_new_user, models.ADD_NEW_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_salted_plans_give_the_same_rows(spark, sf001, duck_sf001, monkeypatch, job, sql):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.002)
    monkeypatch.setattr(joins, "SALT_BUCKETS", 7)
    assert_same_rows(job(spark, sf001), duck_sf001, sql)
