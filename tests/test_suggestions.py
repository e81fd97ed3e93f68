"""Spelling suggestions, wildcard search, recommendations within a town and their reasons."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from forkcast.operators.factors import top_k_items_within
from forkcast.operators.spelling import similar_names
from forkcast.plans import suggestions
from forkcast.plans.inputs import catalog, training_rows
from forkcast.sources import tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abé寿"), size)) for size in random.integers(0, 9, 150)] + ["", "a" * 300, "a" * 298 + "b"]
    typed, known = words[:80] + ["a" * 299], words[60:]
    frame = lambda names: spark.createDataFrame([(n,) for n in names + [None]], "name string")
    got = [tuple(r) for r in similar_names(frame(typed), frame(known)).collect()]
    want = {(a, b, edits(a, b)) for a, b in itertools.product(set(typed), set(known)) if edits(a, b) <= 2}
    assert len(got) == len(set(got)) and set(got) == want
    assert similar_names(frame([]), frame(known)).count() == similar_names(frame(typed), frame([])).count() == 0


def test_typed_names_get_the_closest_restaurant_names(spark, sf001):
    got = [tuple(r) for r in suggestions.typed_name_suggestions(spark, sf001).collect()]
    plain = lambda name: re.sub(r"\s+", " ", name).strip(" ").lower()
    names = {r["name"] for r in catalog(spark, sf001).collect()}
    forms = {}
    for form in tables.preferences(spark, sf001).collect():
        for name in {*(form["liked"] or []), *(form["disliked"] or [])} - {None}:
            forms[name] = forms.get(name, 0) + 1
    want = []
    for name, count in forms.items():
        if name not in names and not re.search("[%_]", name) and plain(name):
            near = ((edits(plain(name), plain(n)), n) for n in names if abs(len(plain(name)) - len(plain(n))) <= 2)
            found = sorted(pair for pair in near if pair[0] <= 2)[:3]
            want += [(name, rank, n, distance, count) for rank, (distance, n) in enumerate(found, 1)]
    assert want and sorted(got) == sorted(want)


def test_top_items_within_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("forkcast.operators.factors.FACTORS_PER_BLOCK", 4)
    random = np.random.default_rng(5)
    rows = lambda n: [(i, "xyz"[i % 3 if i % 5 else 0], random.integers(-3, 4, 2).astype(float).tolist()) for i in range(n)]
    users, items = rows(20), [r for r in rows(30) if r[1] != "z"]
    seen = [(u, i, g) for u, g, _ in users for i, h, _ in items if g == h and random.random() < 0.3]
    frame = lambda table: spark.createDataFrame(table, "id int, town string, features array<float>")
    got = top_k_items_within("town", frame(users), frame(items), 3, spark.createDataFrame(seen, "user int, item int, town string"))
    want = []
    for u, town, vector in users:
        scored = sorted((-float(np.dot(vector, v)), i) for i, g, v in items if g == town and (u, i, town) not in seen)
        want += [(u, rank, i, -score) for rank, (score, i) in enumerate(scored[:3], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_recommendations_stay_in_the_home_town(spark, sf001):
    got = suggestions.hometown_recommendations(spark, sf001).collect()
    places = {r["business_id"]: r for r in tables.business(spark, sf001).collect()}
    rated, visits = set(), {}
    for r in training_rows(spark, sf001).where("stars_review IS NOT NULL").select("user_id", "business_id").distinct().collect():
        rated.add(tuple(r))
        town = (places[r["business_id"]]["city"] or "").strip().lower()
        if town:
            towns = visits.setdefault(r["user_id"], {})
            towns[town] = towns.get(town, 0) + 1
    open_places = {}
    for item in {b for _, b in rated}:
        if places[item]["is_open"] == 1:
            open_places.setdefault((places[item]["city"] or "").strip().lower(), set()).add(item)
    lists = {}
    for r in got:
        lists.setdefault(r["user_id"], []).append(r)
    for user, towns in visits.items():
        home = min(towns, key=lambda t: (-towns[t], t))
        unrated = {b for b in open_places.get(home, ()) if (user, b) not in rated}
        rows = sorted(lists.pop(user, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(unrated)) + 1))
        assert {r["business_id"] for r in rows} <= unrated and all(r["town"] == home for r in rows)
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
    assert not lists


def test_reasons_are_the_closest_liked_places(spark, sf001):
    got = suggestions.recommendation_reasons(spark, sf001).collect()
    rows = training_rows(spark, sf001).where("stars_review IS NOT NULL").groupBy("business_id", "user_id").agg(F.avg("stars_review").alias("v")).toPandas()
    matrix = rows.pivot(index="business_id", columns="user_id", values="v").fillna(0.0)
    unit = matrix.to_numpy() / np.linalg.norm(matrix.to_numpy(), axis=1, keepdims=True)
    ids, row_of = list(matrix.index), {b: i for i, b in enumerate(matrix.index)}
    distances = np.round(1 - unit @ unit.T, 9)
    liked = {u: [row_of[b] for b in sorted(g["business_id"])] for u, g in rows[rows["v"] >= 5].groupby("user_id")}
    assert len(got) == len({(r["user_id"], r["rank"]) for r in got}) > 0
    found = 0
    for r in got:
        options = [(distances[row_of[r["business_id"]], i], ids[i]) for i in liked.get(r["user_id"], [])]
        distance, place = min(options, default=(1, None))
        if distance >= 1:
            assert r["liked_business_id"] is r["liked_name"] is r["distance"] is None
        else:
            found += 1
            assert abs(r["distance"] - distance) < 2e-9 and any(abs(d - distance) < 2e-9 and p == r["liked_business_id"] for d, p in options)
    assert found
