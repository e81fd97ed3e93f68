"""Users added to a fitted factor model without fitting it again.

With the items' vectors fixed, a new user's vector is the solution of one small least-squares problem over
the items they rated: the step that fitting repeats for every user.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.operators.factors import FACTORS_PER_BLOCK
from forkcast.operators.joins import join_profile
from forkcast.sources.workspace import materialize

ship_with_tasks(__name__)

# Groups of more items than this are merged into a few vectors.
MERGED_ITEMS = 32


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """At most one row per factor, and one more, with the same products and sums as all vectors of a group."""
    rows = rows.sort_values("part", kind="stable")
    vectors = np.stack(rows["features"].to_numpy()).astype(np.float64)
    short = np.linalg.qr(np.column_stack([vectors, np.ones(len(rows))]), mode="r")
    part = int(rows["block"].iloc[0]) * short.shape[1] + np.arange(len(short))
    return pd.DataFrame({"id": rows["id"].iloc[0], "part": part, "features": list(short[:, :-1]), "weight": short[:, -1]})


def merged_vectors(groups: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Vectors for :func:`fold_in` that stand for whole groups of items: ``id``, ``part``, ``features``, ``weight``.

    ``groups`` has ``item`` and its group's ``id``. Rating a group is the same as rating all its items alike, but
    takes a few rows only. Large groups are merged in blocks.
    """
    blocks = max(1, math.ceil(item_factors.count() / FACTORS_PER_BLOCK))
    factors = item_factors.select(F.col("id").alias("item"), F.col("features").cast("array<double>").alias("features"))
    large = groups.groupBy("id").count().where(F.col("count") > MERGED_ITEMS).select("id")
    rows = groups.join(factors, "item").select("id", F.col("item").cast("long").alias("part"), "features")
    rows = materialize(rows)
    blocked = rows.join(large, "id", "left_semi").withColumn("block", F.pmod(F.xxhash64("part"), F.lit(blocks)).cast("int"))
    schema = "id string, part long, features array<double>, weight double"
    merged = blocked.groupBy("id", "block").applyInPandas(_merge, schema)
    return rows.join(large, "id", "left_anti").withColumn("weight", F.lit(1.0)).unionByName(merged)


def _block_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Products of the item vectors and ratings of one user and item block."""
    rows = rows.sort_values(["item", "part"], kind="stable")  # equal ratings give equal sums, to the last bit
    vectors = np.stack(rows["features"].to_numpy()).astype(np.float64)
    weight = rows["weight"].to_numpy(dtype=np.float64)
    right = vectors.T @ (weight * rows["rating"].to_numpy(dtype=np.float64))
    sums = np.concatenate([(vectors.T @ vectors).ravel(), right])
    return pd.DataFrame({"user": rows["user"].iloc[:1], "block": rows["block"].iloc[0], "n": weight @ weight, "sums": [sums]})


def _solve(reg_param: float):
    def solve(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        sums, n = np.sum(np.stack(blocks["sums"].to_numpy()), axis=0), round(blocks["n"].sum())
        rank = math.isqrt(len(sums))  # rank * rank products, then one number per factor
        products, right = sums[: rank * rank].reshape(rank, rank), sums[rank * rank :]
        vector = np.linalg.solve(products + reg_param * n * np.eye(rank), right)
        return pd.DataFrame({"user": blocks["user"].iloc[:1], "features": [vector]})

    return solve


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg_param: float) -> DataFrame:
    """Vectors of new users from their ``ratings`` (``user``, ``item``, ``rating``): ``user``, ``features``.

    ``item_factors`` has ``id`` and ``features``; ratings of other items are ignored, and users without any
    rating left get no row. Each vector ``x`` solves ``(Y'Y + reg_param n I) x = Y'r`` for the ``n`` rated
    items' vectors ``Y``. It depends on the user's own ratings only. Items are summed in blocks, so a user
    may rate the whole catalog. ``item_factors`` can come from :func:`merged_vectors` as well.
    """
    blocks = max(1, math.ceil(item_factors.count() / FACTORS_PER_BLOCK))
    single = "weight" not in item_factors.columns
    whole = [F.lit(0).alias("part"), F.lit(1.0).alias("weight")] if single else ["part", "weight"]
    factors = item_factors.select(F.col("id").alias("item"), "features", *whole)
    rows = join_profile(ratings.select("user", "item", "rating"), factors, "item")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    sums = rows.groupBy("user", "block").applyInPandas(_block_sums, "user long, block int, n double, sums array<double>")
    return sums.groupBy("user").applyInPandas(_solve(reg_param), "user long, features array<double>")
