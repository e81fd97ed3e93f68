"""Whitening of embeddings, against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from forkcast.llm.eigenpairs import leading_eigenpairs
from forkcast.llm.whitening import fit_whitening, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, row string, vector string, length int"


def table(spark, vectors):
    """Vectors with extra columns whose names the operator might use itself."""
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "r", "v", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.zeros((4, 4)), np.ones((30, 30)), np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), np.array([[2.0]]),
    np.kron(np.eye(4), np.array([[2.0, 1.0], [1.0, 2.0]])) * 1e200,
    np.cov(np.random.default_rng(1).normal(size=(80, 500)) * np.geomspace(1e-4, 1e4, 80)[:, None]),
], ids=["equal", "zero", "one direction", "repeated", "single", "clusters", "wide range"])
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 32)
    size = np.abs(matrix).max() or 1.0
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:32]).max() <= 1e-13 * size * len(matrix)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * size * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_match_a_direct_computation(spark):
    random = np.random.default_rng(3)
    good = (random.normal(size=(300, 6)) * [5, 5, 1, 1, 0.5, 0] + 1000).round(3)
    odd = [None, [], [1, None, 3, 4, 5, 6], [float("nan")] * 6, [float("inf")] * 6, [1, 2], [1e30] * 6]
    docs = table(spark, [*good, *good[:5], *odd])
    model = fit_whitening(docs)
    rows = whiten(docs, model).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == list(range(305)) and (rows[0]["row"], rows[0]["length"]) == ("r", 7)

    steps = [[int(np.floor(64 * float(np.float32(x)))) + 1_000_000 for x in v] for v in [*good, *good[:5]]]
    sums = [sum(column) for column in zip(*steps, strict=True)]
    assert [r["whitened"]["deviation"] for r in rows] == [sum((305 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in steps]
    covariance = np.cov(np.array(steps, dtype=float).T, bias=True)
    values = np.array([r["whitened"]["values"] for r in rows])
    assert values.shape == (305, 5)  # all vectors agree in the last dimension
    assert np.allclose(np.cov(values.T, bias=True), np.eye(5), atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.linalg.eigvalsh(covariance)[::-1][:5] / np.trace(covariance), rtol=1e-9)


def test_tables_without_anything_to_whiten(spark, tmp_path):
    for vectors in ([], [None, [None, 1.0]], [[]]):
        docs = table(spark, vectors)
        assert fit_whitening(docs) is None and whiten(docs, None).count() == 0
    same = table(spark, [[1.0, 2.0]] * 3)
    assert [r["whitened"]["values"] for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 3
    table(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_one_row_per_vector_and_component(spark, sf001):
    rows = whitened_embeddings(spark, sf001).toPandas()
    assert rows.groupby("vec_id")["component"].agg(["min", "max", "nunique"]).eq([1, 32, 32]).all(axis=None)
    assert (rows["n"] == rows["vec_id"].nunique()).all() and rows["identity_error"].max() < 1e-4
    wide = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(wide.T @ wide / len(wide), np.eye(32), atol=1e-6)
