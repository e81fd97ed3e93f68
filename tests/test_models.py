"""Factor-model invariants on planted tastes: users and items of the same parity
like each other (rating 5), others do not (rating 1). The ratings are made up."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators import factors as fx
from forkcast.plans import models

N_USERS, N_ITEMS = 200, 60


@pytest.fixture(scope="module")
def planted(spark):
    rows = [
        (i, u, 5 if (u % 2) == (i % 2) else 1, f"item {i}")
        for u in range(N_USERS)
        for i in range(N_ITEMS)
        if (u + 3 * i) % 5 != 0 or u % 7 == 0
    ]
    return spark.createDataFrame(rows, "business_id_int int, user_id_int int, stars_review_int int, name string")


def test_fit_beats_the_mean_on_held_out_pairs(spark, planted):
    held = spark.createDataFrame(
        [(i, u, 5 if (u % 2) == (i % 2) else 1) for u in range(N_USERS) for i in range(N_ITEMS) if (u + 3 * i) % 5 == 0],
        "business_id_int int, user_id_int int, stars_review_int int",
    )
    model = fx.fit_als(planted, fx.FitSettings(rank=4, reg_param=0.05, max_iter=10))
    err = fx.rmse(fx.predict(model, held)).first()
    assert err.n_scored == held.count() and err.rmse < 0.5


def test_user_vectors_solve_their_normal_equations(spark, planted):
    reg = 0.3
    model = fx.fit_als(planted, fx.FitSettings(rank=4, reg_param=reg, max_iter=8))
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    for user in (0, 7, 13):
        rated = planted.where(F.col("user_id_int") == user).collect()
        y = np.stack([items[r.business_id_int] for r in rated])
        r = np.array([r.stars_review_int for r in rated], dtype=np.float64)
        lhs = (y.T @ y + reg * len(rated) * np.eye(4)) @ users[user]
        assert np.allclose(lhs, y.T @ r, rtol=1e-4, atol=1e-4 * np.abs(y.T @ r).max())


def test_grid_search_marks_one_best_row(spark):
    import os

    table, best = models.tune(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), [2, 4], [0.1, 0.3], 3)
    rows = table.collect()
    assert len(rows) == 4 and sum(r.is_best for r in rows) == 1 and best is not None
    winner = [r for r in rows if r.is_best][0]
    assert winner.rmse == min(r.rmse for r in rows)
    assert [(r.rank, r.reg_param) for r in rows] == [(2, 0.1), (2, 0.3), (4, 0.1), (4, 0.3)]


def test_holdout_counts_are_consistent(spark, sf001):
    cold = models.cold_start_counts(spark, sf001).first()
    assert cold.scored_rows == (
        cold.validation_rows - cold.unseen_user_rows - cold.unseen_item_rows + cold.unseen_both_rows
    )
    base = models.mean_baseline_rmse(spark, sf001).first()
    assert base.n_scored == cold.scored_rows


def test_recommendations_are_distinct_and_ordered(spark, sf001):
    rows = models.recommend_unseen_for_users(spark, sf001).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id_int, []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert len({r.business_id_int for r in recs}) == len(recs) <= 10
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))


def test_factor_export_covers_every_code_once(spark):
    import os

    from forkcast.plans import encoding

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = models.als_factor_export(spark, folder).collect()
    items = {r.business_id_int: r.business_id for r in encoding.rank_item_ids(spark, folder).collect()}
    users = {r.user_id_int: r.user_id for r in encoding.rank_user_ids(spark, folder).collect()}
    got_items = {r.code: r.source_id for r in rows if r.side == "item"}
    got_users = {r.code: r.source_id for r in rows if r.side == "user"}
    assert len(got_items) + len(got_users) == len(rows)
    assert got_items == items and got_users == users
    assert all(len(r.features) == 16 for r in rows)


def test_holdout_evaluation_beats_the_mean(spark, sf001):
    row = models.als_holdout_evaluation(spark, sf001).first()
    cold = models.cold_start_counts(spark, sf001).first()
    assert row.n_validation == cold.validation_rows and row.n_scored == cold.scored_rows
    assert row.rmse < row.baseline_rmse


def test_tuning_fills_the_cluster_with_small_fits(spark, sf001, monkeypatch):
    """Two fits are under way together, and the table is the one that single fits give."""
    fit, together = models.fx.timed_fit_and_score, threading.Barrier(2)

    def meet_and_fit(*args):
        together.wait(timeout=60)
        return fit(*args)

    monkeypatch.setattr(models, "fits_at_once", lambda spark, n_ratings: 1)
    single, _ = models.tune(spark, sf001, [4], [0.1, 0.5], 2)
    monkeypatch.setattr(models, "fits_at_once", lambda spark, n_ratings: 2)
    monkeypatch.setattr(models.fx, "timed_fit_and_score", meet_and_fit)
    pair, model = models.tune(spark, sf001, [4], [0.1, 0.5], 2)
    assert pair.drop("seconds").collect() == single.drop("seconds").collect() and model.rank == 4
