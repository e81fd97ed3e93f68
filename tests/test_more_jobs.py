"""Jobs whose output SQL cannot state exactly: checked against brute force or invariants."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from forkcast.plans import feed, models, similar


def test_approximate_neighbours_recall(spark, sf001):
    exact = {}
    for r in similar.similar_items_all(spark, sf001).collect():
        exact.setdefault(r.query_business_id, []).append(r)
    approx = {}
    for r in similar.approx_similar_items(spark, sf001).collect():
        approx.setdefault(r.query_business_id, []).append(r)
    recalls = []
    for q, rows in exact.items():
        tenth = round(max(r.distance for r in rows), 9)
        truth = {r.business_id for r in rows}
        got = approx.get(q, [])
        hits = sum(1 for r in got if r.business_id in truth or round(r.distance, 9) <= tenth)
        recalls.append(min(hits, len(rows)) / len(rows))
        assert len(got) == len(rows)
    assert np.mean(recalls) >= 0.9


def test_weighted_ratings_match_a_direct_computation(spark, sf001):
    got = {r.business_id: r for r in feed.weighted_item_ratings(spark, sf001).collect()}
    review = pq.read_table(f"{sf001}/review.parquet").to_pandas()
    business = pq.read_table(f"{sf001}/business.parquet").to_pandas()
    users = pq.read_table(f"{sf001}/users.parquet").to_pandas()
    latest = review.sort_values("ingested_at").drop_duplicates("review_id", keep="last")
    places = business[business.categories.fillna("").str.contains("Restaurant", regex=False) & (business.state == "ON")]
    rows = latest.merge(places[["business_id"]], on="business_id").merge(users[["user_id"]].drop_duplicates(), on="user_id")
    stars = rows.stars.str.strip(" \t\n\r\f\v")
    ok = stars.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?").fillna(False).astype(bool)
    rows = rows[ok].assign(r=stars[ok].str.extract(r"^([+-]?[0-9]+)")[0].astype(int))
    newest = rows.date.max()
    age = (newest - rows.date).dt.total_seconds() / 86400
    w = 0.5 ** (age / 365.0) * (1 + np.log1p(rows.useful.fillna(0).clip(lower=0)))
    rows = rows.assign(w=w, wr=w * rows.r)
    sums = rows.groupby("business_id").agg(w=("w", "sum"), wr=("wr", "sum"), n=("r", "size"))
    assert set(sums.index) == set(got)
    for bid, s in sums.iterrows():
        assert got[bid].reviews == s.n
        assert math.isclose(got[bid].weighted_rating, s.wr / s.w, rel_tol=1e-9)


def test_implicit_recommendations_are_distinct_and_ordered(spark, sf001):
    rows = models.implicit_als_recommendations(spark, sf001).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    matrix_users = {r.user_id for r in models.implicit_feedback_matrix(spark, sf001).select("user_id").distinct().collect()}
    assert set(per_user) == matrix_users
    for recs in per_user.values():
        recs.sort(key=lambda r: r.rank)
        assert len({r.business_id for r in recs}) == len(recs) == 10
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
