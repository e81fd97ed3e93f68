"""Small worked cases for rules that are easy to get almost right. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.recommendation import ALSModel
from forkcast.operators.encode import null_audit
from forkcast.operators.feed import latest_profiles
from forkcast.operators.joins import join_profile
from forkcast.operators.sketches import approx_distinct_per_key
from forkcast.plans import feed, models
from forkcast.sources.schemas import USERS
from forkcast.sources.workspace import sub_path


def test_profiles_tied_on_reviews_are_compared_by_membership_first(spark):
    early, late = dt.datetime(2010, 1, 1), dt.datetime(2015, 1, 1)
    blank = dict.fromkeys(f.name for f in USERS.fields)
    rows = [
        {**blank, "user_id": "u", "review_count": 5, "name": "Ann", "member_since": late},
        {**blank, "user_id": "u", "review_count": 5, "name": "Zoe", "member_since": early},
    ]
    assert latest_profiles(spark.createDataFrame(rows, USERS)).first()["name"] == "Zoe"


def test_trend_rows_hold_each_review_once(spark, sf001):
    rows = feed._latest_training_rows(spark, sf001)
    assert rows.count() == rows.select("review_id").distinct().count()


def test_the_best_tuned_model_is_saved_with_its_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = models.save_tuning(spark, *models.tune(spark, folder, [2, 3], [0.3], 2))
    best = spark.read.parquet(sub_path(out, "results")).where("is_best").first()
    assert ALSModel.load(sub_path(out, "best-model")).rank == best["rank"]


def test_rows_left_out_of_the_fit_are_listed(spark, sf001):
    held = models.holdout(spark, sf001)
    encoded = models.encoded_ratings(spark, sf001).ratings
    assert held.incomplete.count() == null_audit(encoded).count() > 0


def test_approximate_distinct_counts_stay_close(spark):
    rows = spark.range(30_000).selectExpr("IF(id < 29000, 'busy', 'quiet') AS place", "CAST(IF(id < 29000, id % 9000, id % 3) AS string) AS reader")
    odd = spark.createDataFrame([("none", None), ("blank", ""), ("blank", "x"), (None, "y")], "place string, reader string")
    counts = {r["place"]: r["n"] for r in approx_distinct_per_key(rows.unionByName(odd), "place", "reader", "n").collect()}
    assert abs(counts.pop("busy") - 9000) <= 900
    assert counts == {"quiet": 3, "none": 0, "blank": 2}


def test_salted_left_join_spreads_rows_without_a_key(spark):
    fact = spark.range(1000).selectExpr("IF(id < 900, NULL, id) AS key", "id AS row")
    profile = spark.range(1000).selectExpr("id AS key", "id * 2 AS double")
    joined = join_profile(fact, profile, "key", how="left", broadcast_row_limit=0, hot_key_share=0.05)
    assert "_salt" in joined._jdf.queryExecution().analyzed().toString()
    assert {(r["row"], r["double"]) for r in joined.collect()} == {(i, None if i < 900 else 2 * i) for i in range(1000)}
    assert joined.count() == 1000
