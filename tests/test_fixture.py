"""A hand-sized catalog, feed and profile set with answers worked out by hand.

All names, ids and ratings here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forkcast.plans import encoding, models, profiling, similar
from forkcast.sources.schemas import BUSINESS, REVIEW, USERS

T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def _business(bid, name, categories, state, stars):
    return (bid, name, "1 Main St", "Town", state, "A1A", None, None, stars, 10, 1, categories, None)


BUSINESS_ROWS = [
    _business("b1", "Noodle House", "Restaurants, Chinese", "ON", 4.0),
    _business("b2", "Sam's Fish & Chips", "Restaurants, Seafood", "ON", 2.0),
    _business("b3", "Burger Stop", "Fast Food, Restaurants", "ON", 3.5),
    _business("b4", "Burger Stop", "Fast Food, Restaurants", "ON", 4.5),
    _business("b5", 'Pots, "Pans"', "Restaurant Supplies", "ON", 5.0),
    _business("b6", "Quiet Cafe", "Restaurants", "ON", 3.0),
    _business("b7", "Desert Grill", "Restaurants", "AZ", 4.0),
    _business("b8", "No Category", None, "ON", 1.0),
    _business("b9", "Lower Case", "restaurants", "ON", 1.0),
    _business("b10", "Padded State", "Restaurants", " ON", 2.0),
]

RATINGS = [("b1", "u1", "4"), ("b1", "u2", "2"), ("b1", "u9", "1"), ("b2", "u1", "2"), ("b2", "u2", "1"),
           ("b3", "u1", "3"), ("b3", "u3", "4"), ("b4", "u2", "5"), ("b5", "u4", "5"), ("b7", "u1", "5")]


def _review(i, bid, uid, stars):
    return (f"r{i}", uid, bid, stars, 0, 0, 0, "text, with \"quotes\"\nand a newline", T0, T0 + dt.timedelta(hours=i))


USER_ROWS = [(u, u.upper(), 5, T0, 1, 1, 1, 0, 3.5, "") for u in ["u1", "u2", "u3", "u4"]]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fixture")
    reviews = [_review(i, *r) for i, r in enumerate(RATINGS)]
    spark.createDataFrame(BUSINESS_ROWS, BUSINESS).write.parquet(str(folder / "business.parquet"))
    spark.createDataFrame(reviews, REVIEW).write.parquet(str(folder / "review.parquet"))
    spark.createDataFrame(USER_ROWS, USERS).write.parquet(str(folder / "users.parquet"))
    return str(folder)


def test_catalog_keeps_case_sensitive_restaurants_in_exact_state(spark, fixture_dir):
    ids = {r.business_id for r in profiling.restaurant_catalog(spark, fixture_dir).collect()}
    assert ids == {"b1", "b2", "b3", "b4", "b5", "b6"}


def test_count_by_state_compares_states_exactly(spark, fixture_dir):
    rows = {(r.state, r.places, r.position) for r in profiling.count_by_state(spark, fixture_dir).collect()}
    assert rows == {("ON", 6, 1), (" ON", 1, 2), ("AZ", 1, 3)}


def test_training_table_drops_unknown_reviewers_and_other_states(spark, fixture_dir):
    rows = encoding.build_training_table(spark, fixture_dir).collect()
    assert len(rows) == 8
    assert {r.user_id for r in rows} == {"u1", "u2", "u3", "u4"}
    assert all(r.name and r.review_count_user == 5 for r in rows)


def test_describe_statistics(spark, fixture_dir):
    stars = [r for r in profiling.describe_catalog_numeric(spark, fixture_dir).collect() if r.column_name == "stars"][0]
    assert stars.n == 6
    assert stars.mean == pytest.approx(3.666667, abs=1e-6)
    assert stars.stddev == pytest.approx(1.080123, abs=1e-6)
    assert (stars.q25, stars.q50, stars.q75) == pytest.approx((3.125, 3.75, 4.375))


def test_rating_profiles(spark, fixture_dir):
    dist = {r.rating: r.reviews for r in profiling.rating_distribution(spark, fixture_dir).collect()}
    assert dist == {1: 1, 2: 2, 3: 1, 4: 2, 5: 2}
    assert profiling.global_mean_rating(spark, fixture_dir).first().mean_rating == 3.25
    means = {r.business_id: r.mean_rating for r in profiling.item_mean_rating(spark, fixture_dir).collect()}
    assert means == {"b1": 3.0, "b2": 1.5, "b3": 3.5, "b4": 5.0, "b5": 5.0}


def test_histograms_include_empty_bins(spark, fixture_dir):
    bins = {r.bin: r.items for r in profiling.item_mean_histogram(spark, fixture_dir).collect()}
    assert len(bins) == 20 and sum(bins.values()) == 5
    assert {b for b, n in bins.items() if n} == {0, 8, 11, 19} and bins[19] == 2
    users = {r.bin: r.users for r in profiling.user_activity_histogram(spark, fixture_dir).collect()}
    assert len(users) == 100 and users[0] == 2 and users[99] == 2


def test_rank_codes_have_gaps(spark, fixture_dir):
    items = {r.business_id: r.business_id_int for r in encoding.rank_item_ids(spark, fixture_dir).collect()}
    assert items == {"b1": 1, "b2": 3, "b3": 5, "b4": 7, "b5": 8}
    users = {r.user_id: r.user_id_int for r in encoding.rank_user_ids(spark, fixture_dir).collect()}
    assert users == {"u1": 1, "u2": 4, "u3": 7, "u4": 8}
    assert encoding.next_user_id(spark, fixture_dir).first().next_user_id == 9


def test_lookups(spark, fixture_dir):
    exact = {r.name: r.business_id for r in similar.lookup_item_exact(spark, fixture_dir, ["Burger Stop", "x"]).collect()}
    assert exact == {"Burger Stop": "b3"}
    like = {(r.pattern, r.business_id_int) for r in similar.lookup_items_like(spark, fixture_dir, ["Burger%", "Burger"]).collect()}
    assert like == {("Burger%", 5), ("Burger%", 7)}


def test_similar_items_with_a_tie_at_zero_and_no_shared_rater(spark, fixture_dir):
    rows = similar.similar_items(spark, fixture_dir, "Noodle House", k=4).orderBy("rank").collect()
    assert [r.business_id for r in rows] == ["b2", "b3", "b4", "b5"]
    assert [r.distance for r in rows] == pytest.approx([0.0, 0.463344, 0.552786, 1.0], abs=1e-6)
    assert similar.similar_items(spark, fixture_dir, "Quiet Cafe").count() == 0


def test_new_user_keeps_likes_and_dislikes(spark, fixture_dir):
    rows = models.add_new_user(spark, fixture_dir, ["Burger Stop"], ["Noodle House"]).collect()
    assert {(r.business_id_int, r.user_id_int, r.stars_review_int) for r in rows} == {(5, 9, 5), (7, 9, 5), (1, 9, 1)}
    both = models.add_new_user(spark, fixture_dir, ["Burger Stop"], ["Burger%"]).collect()
    assert {(r.business_id_int, r.stars_review_int) for r in both} == {(5, 1), (7, 1)}


def test_recommend_for_new_user_fails_clearly_without_matches(spark, fixture_dir):
    with pytest.raises(ValueError, match="no place name matches"):
        models.recommend_for_new_user(spark, fixture_dir, ["Nowhere"], None).collect()


def test_repeated_pair_is_averaged(spark, tmp_path):
    reviews = [_review(i, *r) for i, r in enumerate(RATINGS + [("b1", "u1", "2")])]
    spark.createDataFrame(BUSINESS_ROWS, BUSINESS).write.parquet(str(tmp_path / "business.parquet"))
    spark.createDataFrame(reviews, REVIEW).write.parquet(str(tmp_path / "review.parquet"))
    spark.createDataFrame(USER_ROWS, USERS).write.parquet(str(tmp_path / "users.parquet"))
    cell = profiling.rating_matrix(spark, str(tmp_path)).where((F.col("business_id") == "b1") & (F.col("user_id") == "u1")).first()
    assert (cell.rating, cell.reviews) == (3.0, 2)
    dup = profiling.duplicate_rating_cells(spark, str(tmp_path)).collect()
    assert [(r.business_id, r.user_id, r.min_rating, r.max_rating) for r in dup] == [("b1", "u1", 2, 4)]


def test_farthest_first_numbering_reverses_ranks(spark, fixture_dir):
    rows = similar.similar_items(spark, fixture_dir, "Noodle House", k=4, farthest_first=True).orderBy("rank").collect()
    assert [r.business_id for r in rows] == ["b5", "b4", "b3", "b2"]


def test_strict_matrix_rejects_repeated_pairs(spark, fixture_dir, tmp_path):
    from forkcast.operators.matrix import rating_cells
    from forkcast.plans.inputs import training_rows

    assert rating_cells(training_rows(spark, fixture_dir), on_duplicate="error").count() == 8
    rows = training_rows(spark, fixture_dir)
    with pytest.raises(ValueError, match="rated 2 times"):
        rating_cells(rows.unionByName(rows.limit(1)), on_duplicate="error")
