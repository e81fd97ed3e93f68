"""Physical-plan checks: no row-at-a-time Python UDFs, pruned scans, no global sort for ranks."""

from __future__ import annotations

import pytest

from forkcast.plans import encoding, feed, profiling, similar


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        profiling.rating_distribution,
        profiling.user_review_counts,
        encoding.dense_encode_ratings,
        encoding.cast_rating,
        feed.review_quality_report,
        similar.similar_items_all,
    ],
    ids=lambda f: f.__name__,
)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_training_scan_reads_only_needed_columns(spark, sf001):
    plan = profiling.rating_distribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "text" not in plan and "ingested_at" not in plan
    assert "EqualTo(state,ON)" in plan


def test_rank_codes_window_is_partitioned_by_bucket(spark, sf001, monkeypatch):
    from forkcast.operators import ranking

    from forkcast.plans.inputs import training_rows

    monkeypatch.setattr(ranking, "KEYS_PER_BUCKET", 50)
    plan = _plan(ranking.key_codes(training_rows(spark, sf001), "user_id"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Per-key windows run per bucket; only the offsets window (one row per bucket) is global.
    keyed = [w for w in windows if "row_number()" in w]
    assert keyed and all("], [_bucket" in w for w in keyed)
