"""The code paths meant for large inputs, forced on small random inputs and checked
against brute force: bucketed ranks, blocked similarity, blocked top-k, salted joins."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forkcast.operators import factors, joins, ranking, similarity
from forkcast.operators.encode import split_side
from forkcast.operators.profile import equal_width_histogram
from forkcast.sources import files


def test_bucketed_ranks_equal_sql_rank(spark, monkeypatch):
    monkeypatch.setattr(ranking, "KEYS_PER_BUCKET", 7)
    rng = random.Random(3)
    keys = [rng.choice(["a", "b", "ab", "ä", "Z", "zz", "é1", "10", "9"]) + str(rng.randint(0, 30)) for _ in range(400)]
    keys += [None] * 5 + ["hot"] * 150
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: (r.rows, r.rank_code, r.dense_code) for r in ranking.key_codes(df, "k").collect()}
    present = sorted({k for k in keys if k is not None}, key=lambda s: s.encode("utf-8"))
    counts = pd.Series([k for k in keys if k is not None]).value_counts()
    before = 0
    for dense, k in enumerate(present, start=1):
        assert got[k] == (counts[k], before + 1, dense)
        before += counts[k]
    assert len(got) == len(present)


def test_positions_follow_count_then_id(spark, monkeypatch):
    monkeypatch.setattr(ranking, "KEYS_PER_BUCKET", 3)
    rows = [("u%02d" % i, i % 4) for i in range(25)]
    df = spark.createDataFrame(rows, "user_id string, n long")
    out = ranking.positions(df, ranking.descending_count_key(F.col("n"), F.col("user_id"))).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.user_id) for r in out) == [(i + 1, r[0]) for i, r in enumerate(want)]


def _brute_neighbors(cells: pd.DataFrame, k: int) -> dict:
    items = sorted(cells["item"].unique())
    users = sorted(cells["user"].unique())
    m = np.zeros((len(items), len(users)))
    for r in cells.itertuples():
        m[items.index(r.item), users.index(r.user)] += r.value
    norms = np.sqrt((m * m).sum(axis=1))
    out = {}
    for i, a in enumerate(items):
        cand = []
        for j, b in enumerate(items):
            if i == j:
                continue
            d = 1.0 if norms[i] * norms[j] == 0 else 1 - m[i] @ m[j] / (norms[i] * norms[j])
            cand.append((round(d, 9), b, d))
        cand.sort()
        out[a] = [(b, d) for _, b, d in cand[:k]]
    return out


@pytest.mark.parametrize(
    "seed,dense_factor,values,direct_blocks,dense_items",
    [
        (1, 0, (1, 2, 3, 4, 5, -1, 0), 0, 0),
        (2, 10**9, (1, 2, 3, 4, 5, -1, 0), 100, 0),
        (3, 64, (1, 2, 3, 4, 5, 0), 0, 0),
        (4, 0, (1, 2, 5), 100, 0),
        (5, 10**9, (1, 3, 0), 0, 10**6),
        (6, 64, (1, 2, 3), 100, 10**6),
    ],
)
def test_blocked_similarity_equals_brute_force(
    spark, monkeypatch, seed, dense_factor, values, direct_blocks, dense_items
):
    monkeypatch.setattr(similarity, "DIRECT_REPLICATION_BLOCKS", direct_blocks)
    monkeypatch.setattr(similarity, "DENSE_SCORING_ITEMS", dense_items)
    monkeypatch.setattr(similarity, "DENSE_COST_FACTOR", dense_factor)
    monkeypatch.setattr(similarity, "PAIR_CHUNK", 7)
    monkeypatch.setattr(similarity, "ITEMS_PER_BLOCK", 6)
    monkeypatch.setattr(similarity, "USERS_PER_BLOCK", 5)
    rng = random.Random(seed)
    cells = {}
    for _ in range(260):
        cells[(f"i{rng.randint(0, 40)}", f"u{rng.randint(0, 25)}")] = float(rng.choice(values))
    for u in range(25):  # a reviewer who rated everything, and duplicate vectors for ties
        cells[("i0", f"u{u}")] = 3.0
    cells[("dup_a", "u1")] = 2.0
    cells[("dup_b", "u1")] = 2.0
    cells[("zero", "u3")] = 0.0
    pdf = pd.DataFrame([(i, u, v) for (i, u), v in cells.items()], columns=["item", "user", "value"])
    df = spark.createDataFrame(pdf)
    got = {}
    for r in similarity.nearest_items(df, 5).collect():
        got.setdefault(r.query_item, []).append((r.rank, r.item, r.distance))
    want = _brute_neighbors(pdf, 5)
    assert set(got) == set(want)
    for q, expected in want.items():
        ranked = [(b, d) for _, b, d in sorted(got[q])]
        assert [b for b, _ in ranked] == [b for b, _ in expected], q
        assert [d for _, d in ranked] == pytest.approx([d for _, d in expected], abs=1e-9)
    one = similarity.nearest_items(df, 3, spark.createDataFrame([("i0",), ("missing",)], "item string")).collect()
    assert {r.query_item for r in one} == {"i0"} and len(one) == 3


@pytest.mark.parametrize("values", [(1, 2, 3, 4, 5), (1, 3, 5, 0, -1)])
def test_heavy_reviewers_pairs_are_complete_and_never_rows(spark, monkeypatch, values):
    """A few reviewers rated most items: their pairs meet in blocks and still give the exact neighbours."""
    monkeypatch.setattr(similarity, "DENSE_SCORING_ITEMS", 0)
    monkeypatch.setattr(similarity, "PAIRS_PER_CELL", 4)
    monkeypatch.setattr(similarity, "ITEMS_PER_BLOCK", 6)
    rng = random.Random(11)
    cells = {(f"i{i:02d}", f"u{rng.randint(3, 40)}"): float(rng.choice(values)) for i in range(60) for _ in range(2)}
    cells |= {(f"i{i:02d}", f"u{u}"): float(rng.choice(values)) for u in range(3) for i in range(u, 50, u + 1)}
    pdf = pd.DataFrame([(i, u, v) for (i, u), v in cells.items()], columns=["item", "user", "value"])
    frame, some = spark.createDataFrame(pdf), [f"i{i:02d}" for i in range(0, 60, 7)]
    want = _brute_neighbors(pdf, 60)
    ids = spark.createDataFrame([(i,) for i in some], "item string")
    for found, k, asked, offered in (
        (similarity.nearest_items(frame, 5), 5, set(want), set(want)),
        (similarity.approximate_nearest_items(frame, 5), 5, set(want), set(want)),
        (similarity.nearest_items(frame, 3, ids), 3, set(some), set(want)),
        (similarity.nearest_items(frame, 3, None, ids), 3, set(want), set(some)),
    ):
        got = {}
        for r in sorted(found.collect(), key=lambda r: (r.query_item, r.rank)):
            got.setdefault(r.query_item, []).append(r.item)
        assert got == {q: [b for b, _ in want[q] if b in offered][:k] for q in asked}


def test_pairs_of_all_items_are_summed_in_one_direction(spark, monkeypatch):
    """Cells without a reviewer count in an item's length, but are shared with no other item."""
    monkeypatch.setattr(similarity, "DENSE_SCORING_ITEMS", 0)
    monkeypatch.setattr(similarity, "PAIRS_PER_CELL", 4)
    rng = random.Random(12)
    rows = [(f"i{i:02d}", u, float(rng.randint(1, 5))) for i in range(30) for u in ["busy", None, *rng.sample("abcdefghijklmnop", 2)]]
    found = similarity.nearest_items(spark.createDataFrame(rows, "item string, user string, value double"), 4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*a#\d+ < b#\d+", plan)
    # For the comparison by pairs, every missing reviewer is another one.
    apart = [(i, u or f"nobody {i}", v) for i, u, v in rows]
    want = _brute_neighbors(pd.DataFrame(apart, columns=["item", "user", "value"]), 4)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_item, r.rank)):
        got.setdefault(r.query_item, []).append(r.item)
    assert got == {q: [b for b, _ in near] for q, near in want.items()}


def test_cosine_is_symmetric_and_scale_free(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_BLOCK", 4)
    rows = [("a", "u1", 1.0), ("a", "u2", 2.0), ("b", "u1", 3.0), ("b", "u3", 1.0), ("c", "u2", 5.0)]
    base = similarity.nearest_items(spark.createDataFrame(rows, "item string, user string, value double"), 2)
    scaled = similarity.nearest_items(
        spark.createDataFrame([(i, u, v * 7) for i, u, v in rows], "item string, user string, value double"), 2
    )
    d = {(r.query_item, r.item): r.distance for r in base.collect()}
    ds = {(r.query_item, r.item): r.distance for r in scaled.collect()}
    assert d[("a", "b")] == pytest.approx(d[("b", "a")])
    assert d == pytest.approx(ds)


def test_blocked_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(factors, "FACTORS_PER_BLOCK", 4)
    rng = np.random.default_rng(5)
    users = rng.normal(size=(13, 3)).astype(np.float32)
    items = rng.normal(size=(17, 3)).astype(np.float32)
    items[5] = items[2]  # identical items tie on every score
    uf = spark.createDataFrame([(i, users[i].tolist()) for i in range(13)], "id int, features array<float>")
    itf = spark.createDataFrame([(i, items[i].tolist()) for i in range(17)], "id int, features array<float>")
    seen = spark.createDataFrame([(0, 2), (0, 3), (4, 5)], "user int, item int")
    for excl in (None, seen):
        got = {}
        for r in factors.top_k_items(uf, itf, 4, seen=excl).collect():
            got.setdefault(r.user, []).append((r.rank, r.item))
        blocked = {(0, 2), (0, 3), (4, 5)} if excl is not None else set()
        for u in range(13):
            s = (users[u].astype(np.float64) @ items.astype(np.float64).T).astype(np.float32)
            order = sorted((-float(s[i]), i) for i in range(17) if (u, i) not in blocked)[:4]
            assert [i for _, i in sorted(got[u])] == [i for _, i in order]


def test_best_items_are_exact_when_most_are_never_scored(monkeypatch):
    """Short vectors are skipped, ties and hidden items at the cut are not lost."""
    monkeypatch.setattr(factors, "TILE_ITEMS", 64)
    rng = np.random.default_rng(8)
    users, items = rng.normal(size=(30, 6)), rng.normal(size=(1003, 6)) * rng.uniform(0.01, 1, (1003, 1)) ** 3
    users[3], items[500:540] = 0, items[np.linalg.norm(items, axis=1).argmax()]
    hidden = (np.repeat(np.arange(0, 30, 2), 400), np.tile(np.arange(300, 700), 15))
    row, column, score = factors._strip_scorer(items, 10)(users, hidden)
    want = (users @ items.T).astype(np.float32)
    want[hidden] = -np.inf
    for u in range(30):
        order = np.lexsort((np.arange(1003), -want[u]))[:10]
        assert column[row == u].tolist() == order.tolist()
        assert score[row == u] == pytest.approx(want[u][order])


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame(
        [(f"r{i}", "hot" if i % 3 else f"k{i % 7}", i) for i in range(300)] + [("rn", None, 0)], "rid string, key string, v int"
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(7)], "key string, label string")
    for how in ("inner", "left"):
        salted = joins.join_profile(fact, dim, "key", how=how, broadcast_row_limit=0, hot_key_share=0.05, salt_buckets=5)
        plain = fact.join(dim, "key", how)
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.select(*salted.columns).collect()))


def test_split_is_deterministic_and_complete(spark):
    df = spark.range(2000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("review_id"))
    a = {r.review_id: r.side for r in df.select("review_id", split_side(F.col("review_id")).alias("side")).collect()}
    b = {
        r.review_id: r.side
        for r in df.repartition(7).select("review_id", split_side(F.col("review_id")).alias("side")).collect()
    }
    assert a == b and set(a.values()) == {"train", "validation"}
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.75 < share < 0.85


def test_histogram_counts_sum_to_values(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [1, 1, 2, 3.5, 5, 5, None]], "x double")
    rows = equal_width_histogram(df, "x", 4, "n").collect()
    assert len(rows) == 4 and sum(r.n for r in rows) == 6 and rows[-1].bin_hi == 5.0
    flat = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 3, "n").collect()
    assert [r.n for r in sorted(flat)] == [0, 2, 0]
    assert equal_width_histogram(spark.createDataFrame([(None,)], "x double"), "x", 3, "n").count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up review text with delimiters, quotes, line breaks and edge spaces.
    texts = ['a, "b"', "line1\nline2\n\nline4", "  padded  ", "", None, "emoji 😋, café", '"', "back\\slash"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    files.write_csv(df, str(tmp_path / "t"))
    back = files.read_csv_text(spark, str(tmp_path / "t"))
    assert sorted((int(r.id), r.text) for r in back.collect()) == list(enumerate(texts))


def test_nested_recommendations_round_trip(spark):
    flat = spark.createDataFrame(
        [(1, 2, 7, 0.5), (1, 1, 9, 0.9), (2, 1, 3, 1.5)], "user int, rank int, item int, score float"
    )
    nested = factors.nest_recommendations(flat)
    assert [r.business_id_int for r in nested.where("user_id_int = 1").first().recommendations] == [9, 7]
    back = factors.explode_recommendations(nested)
    assert sorted(map(tuple, back.collect())) == [(1, 1, 9, 0.8999999761581421), (1, 2, 7, 0.5), (2, 1, 3, 1.5)]


def test_random_split_is_complete(spark):
    from forkcast.operators.encode import random_split

    df = spark.range(500)
    train, validation = random_split(df)
    assert train.count() + validation.count() == 500
    assert not set(r.id for r in train.collect()) & set(r.id for r in validation.collect())


def test_approximate_neighbours_keep_their_recall_on_a_large_catalog(spark):
    # Made-up ratings: few per item, one place and one reviewer with very many.
    pick = np.random.default_rng(7)
    items, users, k = 4000, 6000, 10
    matrix = np.zeros((items, users), np.float32)
    rated = pick.integers(0, users, (items, 25))
    matrix[np.arange(items)[:, None], rated] = pick.integers(1, 6, rated.shape)
    matrix[0, ::3] = 4
    matrix[::8, 0] = 3
    item, user = np.nonzero(matrix)
    frame = pd.DataFrame({"item": [f"i{i:04d}" for i in item], "user": user.astype(str), "value": matrix[item, user].astype(float)})
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -1)
    tenth = -np.partition(-cosine, k - 1, axis=1)[:, k - 1]
    found = similarity.approximate_nearest_items(spark.createDataFrame(frame), k).toPandas()
    assert len(found) == items * k
    query, near = (found[c].str[1:].astype(int).to_numpy() for c in ("query_item", "item"))
    assert np.allclose(1 - found["distance"], cosine[query, near], atol=1e-5)
    assert np.mean(cosine[query, near] >= tenth[query] - 1e-6) >= 0.9
