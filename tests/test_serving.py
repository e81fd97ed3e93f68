"""Published lists and models, answers from a saved model, refreshed neighbours and the comparison of recommenders."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators.encode import split_side
from forkcast.operators.foldin import fold_in, merged_vectors
from forkcast.operators.idcodes import append_codes, read_codes
from forkcast.operators.similarity import nearest_items
from forkcast.plans import comparison, encoding, refresh, serving, similar
from forkcast.plans.inputs import training_rows
from forkcast.sources.published import current, publish, versions
from forkcast.sources.schemas import PREFERENCES


def test_readers_follow_the_last_complete_version(spark):
    assert current(spark, "made-up") is None
    for n in (3, 5):
        publish(spark, "made-up", lambda out, n=n: spark.range(n).write.parquet(out))
        assert spark.read.parquet(current(spark, "made-up")).count() == n

    def fails(out):
        spark.range(7).write.parquet(out)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        publish(spark, "made-up", fails)
    assert spark.read.parquet(current(spark, "made-up")).count() == 5 and versions(spark, "made-up").count() == 2


def test_recommendation_lists_are_replaced_and_named(spark, sf001):
    lists = serving.recommendation_lists(spark, sf001).collect()
    first = current(spark, "recommendation-lists")
    names = {r["business_id_int"]: r["name"] for r in encoding.item_name_dictionary(spark, sf001).collect()}
    rated = training_rows(spark, sf001).where("stars_review IS NOT NULL").select("user_id").distinct().count()
    assert len(lists) == len({r["user_id"] for r in lists}) == rated
    for r in lists:
        codes, scores = zip(*r["recommendations"], strict=True)
        assert len(set(codes)) == 10 and list(scores) == sorted(scores, reverse=True)
        assert r["names"] == [names[c] for c in codes]
    serving.recommendation_lists(spark, sf001, n=3)
    second = spark.read.parquet(current(spark, "recommendation-lists"))
    assert {len(r["recommendations"]) for r in second.collect()} == {3}
    assert spark.read.parquet(first).count() == rated  # still there for those who are reading it


def test_the_training_table_is_replaced_for_its_readers(spark, sf001):
    table = encoding.build_training_table(spark, sf001)
    assert current(spark, "training-table") and table.count() == training_rows(spark, sf001).count()


def test_new_users_solve_the_equations_of_the_fit(spark):
    random = np.random.default_rng(1)
    items = random.normal(size=(9000, 4))
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>")
    rated = {1: {3: 5, 4: 1}, 2: {7: 5}, 3: {i: 1 + i % 5 for i in range(9000)}, 4: {3: 5, 4: 1}, 5: {10_000: 5}}
    rows = [(u, i, r) for u, ratings in rated.items() for i, r in ratings.items()]
    got = {r["user"]: np.array(r["features"]) for r in fold_in(spark.createDataFrame(rows, "user long, item int, rating int"), factors, 0.3).collect()}
    assert set(got) == {1, 2, 3, 4} and (got[1] == got[4]).all()
    for user in (1, 2, 3):
        y, r = items[list(rated[user])].astype(np.float32).astype(float), np.array(list(rated[user].values()))
        assert np.allclose((y.T @ y + 0.3 * len(r) * np.eye(4)) @ got[user], y.T @ r, atol=1e-8 * len(r))


def test_rating_a_chain_equals_rating_its_outlets(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 4)).astype(np.float32)
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
    chain = lambda i: "large" if i < 250 else "small" if i < 260 else f"single {i}"
    groups = spark.createDataFrame([(i, chain(i)) for i in range(300)], "item int, id string")
    liked = {1: {"large": 5, "single 270": 1}, 2: {"small": 1, "large": 5}, 3: {"single 280": 5}}
    by_chain = spark.createDataFrame([(u, c, r) for u, of in liked.items() for c, r in of.items()], "user long, item string, rating int")
    by_outlet = by_chain.join(groups.withColumnsRenamed({"item": "outlet", "id": "item"}), "item").select("user", F.col("outlet").alias("item"), "rating")
    merged = merged_vectors(groups, factors)
    assert merged.where("id = 'large'").count() <= 5  # not one row per outlet
    one, other = ({r["user"]: r["features"] for r in fold_in(*of, 0.3).collect()} for of in ((by_chain, merged), (by_outlet, factors)))
    assert one.keys() == other.keys() == liked.keys()
    assert all(np.allclose(one[u], other[u], atol=1e-9) for u in liked)


def test_every_form_is_answered_once_across_restarts(spark, sf001, tmp_path):
    whole = {(r["request_id"], r["rank"]): r["business_id_int"] for r in serving.taste_form_stream(spark, sf001).collect()}
    model = current(spark, "taste-form-model")
    forms = spark.read.schema(PREFERENCES).parquet(f"{sf001}/preferences.parquet")
    source, out = tmp_path / "forms", str(tmp_path / "out")
    source.mkdir()
    for part in range(3):
        forms.where(F.pmod("request_id", F.lit(3)) == part).coalesce(1).write.parquet(str(tmp_path / f"part-{part}"))
        written = next(p for p in os.listdir(tmp_path / f"part-{part}") if p.endswith(".parquet"))
        shutil.copy(tmp_path / f"part-{part}" / written, source / f"{part}.parquet")
        answers = serving.answer_with_saved_model(spark, model, str(source), out)
        serving.answer_with_saved_model(spark, model, str(source), out)  # nothing new
    rows = spark.read.parquet(answers).collect()
    assert {(r["request_id"], r["rank"]): r["business_id_int"] for r in rows} == whole and len(rows) == len(whole) > 0
    for r in rows:
        assert 1 <= r["rank"] <= 10


def test_the_best_model_serves_without_a_fit(spark, sf001):
    table = serving.als_model_versions(spark, sf001).orderBy("version").collect()
    assert [r["version"] for r in table] == [1, 2, 3] and len({r["n_scored"] for r in table}) == 1
    assert [r["ratings"] for r in table] == sorted(r["ratings"] for r in table)
    best = min(table, key=lambda r: (r["rmse"], -r["version"]))
    assert [r["version"] for r in table if r["serving"]] == [best["version"]]
    saved = serving.serving_model(spark)
    assert saved.item_ids.count() == best["items"] == saved.model.itemFactors.count()
    assert saved.user_ids.count() == best["users"]


def test_refreshed_neighbours_equal_a_full_search(spark, sf001):
    fresh = refresh.similar_items_incremental(spark, sf001)
    got = {(r["query_business_id"], r["rank"]): (r["business_id"], r["distance"]) for r in fresh.collect()}
    want = similar.similar_items_all(spark, sf001).collect()
    assert got == {(r["query_business_id"], r["rank"]): (r["business_id"], pytest.approx(r["distance"], abs=1e-9)) for r in want}


def test_only_lists_that_a_change_can_touch_are_searched_again(spark):
    # Two made-up towns without common reviewers; a rating changes in the first.
    towns = [(f"{town}{i}", f"{town}-u{u}", float(1 + (i * u) % 5)) for town in "ab" for i in range(6) for u in range(5)]
    schema = "item string, user string, value double"
    before = spark.createDataFrame(towns, schema)
    after = spark.createDataFrame([(i, u, 5.0 if (i, u) == ("a1", "a-u0") else v) for i, u, v in towns] + [("a9", "a-u1", 4.0)], schema)
    changed = refresh.changed_items(before, after)
    assert {r["item"] for r in changed.collect()} == {"a1", "a9"}
    lists, anew = refresh.refresh_neighbors(nearest_items(before, 3), after, changed, 3)
    key = lambda df: {(r["query_item"], r["rank"], r["item"], round(r["distance"], 9)) for r in df.collect()}
    assert key(lists) == key(nearest_items(after, 3))
    assert {r["item"][0] for r in anew.collect()} == {"a"}


def test_recommenders_are_compared_on_held_out_favourites(spark, sf001):
    rows = training_rows(spark, sf001).withColumn("side", split_side(F.col("review_id"))).where("stars_review IS NOT NULL")
    values, held = defaultdict(list), set()
    for r in rows.select("side", "user_id", "business_id", "stars_review").collect():
        if r["side"] == "train":
            values[r["user_id"], r["business_id"]].append(r["stars_review"])
        elif r["stars_review"] == 5:
            held.add((r["user_id"], r["business_id"]))
    cells = {pair: sum(v) / len(v) for pair, v in values.items()}
    users, items = sorted({u for u, _ in cells}), sorted({i for _, i in cells})
    matrix = np.zeros((len(items), len(users)))
    for (u, i), v in cells.items():
        matrix[items.index(i), users.index(u)] = v
    norms = np.linalg.norm(matrix, axis=1)
    distance = (1 - matrix @ matrix.T / np.outer(norms, norms)).round(9)
    favourites = {(u, i) for u, i in held if (u, i) not in cells and u in users and i in items}
    raters = (matrix > 0).sum(axis=1)
    popular = knn = 0
    for user in {u for u, _ in favourites}:
        own = matrix[:, users.index(user)]
        liked = np.flatnonzero(own == own.max())
        unseen = [i for i in range(len(items)) if own[i] == 0]
        found = lambda order: sum((user, items[i]) in favourites for i in sorted(unseen, key=order)[:10])
        popular += found(lambda i: (-raters[i], items[i]))
        knn += found(lambda i: (distance[liked, i].min(), items[i]))
    got = comparison.recommender_comparison(spark, sf001).first()
    assert tuple(got)[:4] == (len({u for u, _ in favourites}), len(favourites), popular, knn)
    assert 0 < got["als_hits"] <= len(favourites) and 0 < got["implicit_als_hits"] <= len(favourites)


def test_neighbours_are_searched_deeper_for_those_who_know_most(spark):
    random = np.random.default_rng(4)
    rows = [(f"i{i:02}", f"u{u}", float(random.integers(1, 6))) for i in range(40) for u in range(12) if random.random() < (0.9 if u == 0 else 0.3)]
    cells = spark.createDataFrame(rows, "item string, user string, value double")
    users = cells.select("user").distinct()
    whole, deepened = (comparison.neighbor_lists(cells, users, 10, first=k) for k in (40, 2))
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in deepened.select("user", "item").collect()}


def test_neighbors_of_a_busy_reviewer_are_searched_among_unrated_places(spark, monkeypatch):
    rated = [(f"i{i:02d}", "busy", 5.0) for i in range(50)]
    others = [(f"i{i:02d}", f"u{u:02d}", float(1 + (i * u) % 5)) for u in range(60) for i in (u, (7 * u + 3) % 60) if i != u or u % 2]
    cells = spark.createDataFrame(sorted(set(rated + others)), "item string, user string, value double")
    users = spark.createDataFrame([("busy",), ("u01",)], "user string")
    whole = {tuple(r) for r in comparison.neighbor_lists(cells, users, 3, first=60).collect()}
    depths, search = [], comparison.nearest_items
    monkeypatch.setattr(comparison, "nearest_items", lambda cells, k, *ids: depths.append(k) or search(cells, k, *ids))
    found = {tuple(r) for r in comparison.neighbor_lists(cells, users, 3, first=4).collect()}
    assert found == whole and len([r for r in found if r[0] == "busy"]) == 3
    assert depths == [4, 3]  # the second search is no deeper than the list, though 50 places are rated


def test_codes_once_given_stay(spark, tmp_path):
    path = str(tmp_path / "codes")
    table = lambda *ids: spark.createDataFrame([(i,) for i in ids], "source_id string")
    assert append_codes(spark, path, {"item": table("b", "d", "b", None), "user": table()}) == 2
    assert append_codes(spark, path, {"item": table("c", "a", "d"), "user": table("a")}) == 3
    assert append_codes(spark, path, {"item": table("a", "b"), "user": table("a")}) == 0
    rows = {tuple(r) for r in read_codes(spark, path).collect()}
    assert rows == {("item", "b", 1, 1), ("item", "d", 2, 1), ("item", "a", 3, 2), ("item", "c", 4, 2), ("user", "a", 1, 2)}
