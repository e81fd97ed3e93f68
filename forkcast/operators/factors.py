"""Matrix-factorization models: fitting, scoring, evaluation and top-k recommendation.

Fitting uses Spark ML's alternating least squares. Scoring every user against
every item is done here as a blocked product: user factors and item factors
are hashed into blocks, every (user block, item block) pair is one task that
multiplies two dense matrices with NumPy, a strip of users at a time, and keeps
its best ``k`` per user, and a window partitioned by user keeps the best ``k``
of the at most ``k * item_blocks`` candidates. Ties go to the smaller item code,
and items a user has rated can be excluded exactly inside the block task.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.operators.joins import join_profile

# Task code defined here is shipped with the task, so executors need not have the package installed.
ship_with_tasks(__name__)

USER_COL = "user_id_int"
ITEM_COL = "business_id_int"
RATING_COL = "stars_review_int"
SEED = 1992
# Factor rows per block of the scoring product. Every block is copied to all blocks of the other side, so few
# large ones keep the shuffle small; a task holds the scores of one strip of users only.
FACTORS_PER_BLOCK = 65_536
MIN_SCORE_BLOCKS = 2
# Users are cut into up to this many smaller blocks, of at least so many users, to keep a cluster busy.
SPREAD_BLOCKS = 48
SPREAD_USERS = 4096
# Users and items scored at once (their scores fit a core's cache), and items per group whose maximum is kept.
STRIP_USERS = 64
TILE_ITEMS = 4096
SCORE_GROUP = 16
# Ratings per ALS block: bounds the memory of a block; small inputs use few blocks so
# tasks are not mostly overhead.
RATINGS_PER_ALS_BLOCK = 200_000
MAX_ALS_BLOCKS = 10_000
# Iterations between checkpoints of the factor RDDs (bounds lineage and recovery work).
CHECKPOINT_INTERVAL = 5

_TOP_SCHEMA = "user int, item int, score float"


@dataclass
class FitSettings:
    rank: int = 16
    reg_param: float = 0.3
    max_iter: int = 17
    seed: int = SEED
    implicit: bool = False
    alpha: float = 1.0


def als_blocks(n_ratings: int) -> int:
    """ALS user/item block count from the number of ratings (at least 2)."""
    return int(min(MAX_ALS_BLOCKS, max(2, math.ceil(max(n_ratings, 1) / RATINGS_PER_ALS_BLOCK))))


def fit_als(
    ratings: DataFrame,
    settings: FitSettings,
    *,
    user_col: str = USER_COL,
    item_col: str = ITEM_COL,
    rating_col: str = RATING_COL,
    n_ratings: int | None = None,
) -> ALSModel:
    """Fit ALS (regularization scaled by each user's and item's rating count, no biases).

    The seed is always set, since an unseeded fit differs between Python
    processes. Checkpointing every ``CHECKPOINT_INTERVAL`` iterations cuts
    the lineage of the factor RDDs; it uses the session's checkpoint folder.
    """
    data = ratings.select(user_col, item_col, rating_col)
    counted = n_ratings is None
    if counted:
        # Counting fills the cache that the fit then reads, instead of computing the input twice.
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        n_ratings = data.count()
    blocks = als_blocks(n_ratings)
    als = ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        implicitPrefs=settings.implicit,
        alpha=settings.alpha,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        coldStartStrategy="drop",
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    try:
        return als.fit(data)
    finally:
        if counted:
            data.unpersist()


def factor_table(model: ALSModel) -> DataFrame:
    """User and item factors in one table: side ('user'/'item'), id, features."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def predict(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Rows with their unclipped factor dot product as ``prediction``; unseen users and items are dropped.

    A place with a large share of all rows is spread over many tasks.
    """
    users = model.userFactors.select(F.col("id").alias(USER_COL), F.col("features").alias("_user"))
    items = model.itemFactors.select(F.col("id").alias(ITEM_COL), F.col("features").alias("_item"))
    joined = join_profile(join_profile(rows, users, USER_COL), items, ITEM_COL)
    products = F.zip_with("_user", "_item", lambda u, i: u.cast("double") * i)
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return joined.withColumn("prediction", score.cast("float")).drop("_user", "_item")


def rmse(predictions: DataFrame, label: str = RATING_COL, prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the root mean squared error (NULL when nothing was scored)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse"))


def timed_fit_and_score(train: DataFrame, scored: DataFrame, settings: FitSettings, n_train: int) -> tuple:
    """Fit on ``train``, score ``scored`` and return (model, rmse, seconds)."""
    start = time.perf_counter()
    model = fit_als(train, settings, n_ratings=n_train)
    row = rmse(predict(model, scored)).first()
    return model, row["rmse"], time.perf_counter() - start


def _strip_scorer(items: np.ndarray, k: int):
    """A function giving rows, columns and scores of the ``k`` best ``items`` of some users, ties in column order.

    Items are met longest vector first, a tile at a time, until none left can be long enough for any user's list.
    Single-precision products find the few groups of items that can hold one of the best: those whose maximum is
    not below the ``k``-th highest by more than their rounding errors. Only these are scored in double precision.
    """
    n, rank = items.shape
    length = np.linalg.norm(items, axis=1)
    order = np.argsort(-length, kind="stable")
    longest, place = length[order], np.argsort(order)
    padded = -(-n // SCORE_GROUP) * SCORE_GROUP
    short = np.zeros((rank, padded), dtype=np.float32)
    short[:, :n] = items[order].T
    tiles = [(lo, min(lo + TILE_ITEMS, padded)) for lo in range(0, padded, TILE_ITEMS)]
    members = np.concatenate([np.arange(lo, hi).reshape(SCORE_GROUP, -1).T for lo, hi in tiles])
    order = np.concatenate([order, np.full(padded - n, -1)])
    error = (rank + 4) * np.finfo(np.float32).eps * np.concatenate([longest, np.zeros(padded - n)])

    def best(users: np.ndarray, hidden: tuple[np.ndarray, np.ndarray]) -> tuple:
        reach, rough = np.linalg.norm(users, axis=1), users.astype(np.float32)
        hidden_row, hidden_at = hidden[0], place[hidden[1]]
        highest = np.full((len(users), len(members)), -np.inf, dtype=np.float32)
        leaders = np.full((len(users), k), -np.inf, dtype=np.float32)
        least = np.full(len(users), -np.inf)
        for lo, hi in tiles:
            open_ = reach * longest[lo] >= least
            if not open_.any():
                break
            score = rough[open_] @ short[:, lo:hi]
            score[:, n - lo :] = -np.inf
            here = (hidden_at >= lo) & (hidden_at < hi) & open_[hidden_row]
            score[(np.cumsum(open_) - 1)[hidden_row[here]], hidden_at[here] - lo] = -np.inf
            top = score.reshape(len(score), SCORE_GROUP, -1).max(axis=1)
            size = top.shape[1]  # the first item of each group is its longest
            unsure = np.outer(reach[open_], error[lo : lo + size]).astype(np.float32)
            highest[open_, lo // SCORE_GROUP : hi // SCORE_GROUP] = top + unsure
            leaders[open_] = np.partition(np.hstack([leaders[open_], top - unsure]), size, axis=1)[:, size:]
            least = leaders.min(axis=1)
        row, group = np.nonzero((highest >= least[:, None]) & (highest > -np.inf))
        row, column = np.repeat(row, SCORE_GROUP), order[members[group].ravel()]
        shown = column >= 0
        if len(hidden_row):
            shown &= ~np.isin(row * n + column, hidden[0] * n + hidden[1])
        row, column = row[shown], column[shown]
        score = np.einsum("ij,ij->i", users[row], items[column])
        near = score >= least[row]
        row, column, score = row[near], column[near], score[near].astype(np.float32)
        sorted_ = np.lexsort((column, -score, row))
        row, column, score = row[sorted_], column[sorted_], score[sorted_]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[first], column[first], score[first]

    return best


def _top_k(k: int):
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        users = left[left["kind"] == 0]
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        if not users.empty and not right.empty:
            right = right.sort_values("id", kind="stable")
            item_ids, user_ids = right["id"].to_numpy(), users["id"].to_numpy()
            um = np.stack(users["features"].to_numpy()).astype(np.float64)
            im = np.stack(right["features"].to_numpy()).astype(np.float64)
            seen = left[left["kind"] == 1]
            rows = pd.Index(user_ids).get_indexer(seen["id"])
            cols = pd.Index(item_ids).get_indexer(seen["item"])
            known = (rows >= 0) & (cols >= 0)
            order = np.argsort(rows[known], kind="stable")
            rows, cols = rows[known][order], cols[known][order]
            best_of = _strip_scorer(im, k)
            for lo in range(0, len(um), STRIP_USERS):
                first, last = np.searchsorted(rows, (lo, lo + STRIP_USERS))
                r, c, best = best_of(um[lo : lo + STRIP_USERS], (rows[first:last] - lo, cols[first:last]))
                found.append((user_ids[lo + r], item_ids[c], best))
        user, item, best = (np.concatenate(part) for part in zip(*found))
        return pd.DataFrame({"user": user.astype("int32"), "item": item.astype("int32"), "score": best})

    return score


def _block(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def top_k_items(
    user_factors: DataFrame, item_factors: DataFrame, k: int, seen: DataFrame | None = None
) -> DataFrame:
    """The ``k`` highest-scoring items per user: (user, rank, item, score).

    ``user_factors``/``item_factors`` are (id, features). ``seen`` holds
    (user, item) pairs that must not be recommended. Scores are float dot
    products computed in double precision; ties go to the smaller item id.
    """
    stats_u = user_factors.count()
    stats_i = item_factors.count()
    if stats_u == 0 or stats_i == 0:
        return user_factors.sparkSession.createDataFrame([], "user int, rank int, item int, score float")
    ub = max(MIN_SCORE_BLOCKS, math.ceil(stats_u / FACTORS_PER_BLOCK), min(SPREAD_BLOCKS, math.ceil(stats_u / SPREAD_USERS)))
    ib = max(MIN_SCORE_BLOCKS, math.ceil(stats_i / FACTORS_PER_BLOCK))
    left = user_factors.select(
        _block("id", ub).alias("ubk"),
        F.explode(F.sequence(F.lit(0), F.lit(ib - 1))).alias("ibk"),
        F.lit(0).alias("kind"),
        F.col("id").cast("int").alias("id"),
        F.lit(None).cast("int").alias("item"),
        F.col("features").alias("features"),
    )
    if seen is not None:
        left = left.unionByName(
            seen.select(
                _block("user", ub).alias("ubk"),
                _block("item", ib).alias("ibk"),
                F.lit(1).alias("kind"),
                F.col("user").cast("int").alias("id"),
                F.col("item").cast("int").alias("item"),
                F.lit(None).cast("array<float>").alias("features"),
            ).distinct()
        )
    right = item_factors.select(
        F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("ubk"),
        _block("id", ib).alias("ibk"),
        F.col("id").cast("int").alias("id"),
        F.col("features").alias("features"),
    )
    local = (
        left.groupBy("ubk", "ibk").cogroup(right.groupBy("ubk", "ibk")).applyInPandas(_top_k(k), _TOP_SCHEMA)
    )
    order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return (
        local.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("user", "rank", "item", "score")
    )


def top_k_items_within(
    group: str, user_factors: DataFrame, item_factors: DataFrame, k: int, seen: DataFrame
) -> DataFrame:
    """The ``k`` highest-scoring items per user among those of the user's own group: (user, rank, item, score).

    As :func:`top_k_items`, with the column ``group`` in all three tables. Users and items of different groups
    never meet. Each group is cut into blocks by its own size, so a small one is one task and a large one many.
    """
    sizes = [t.groupBy(group).agg(F.ceil(F.count("*") / FACTORS_PER_BLOCK).alias(n)) for t, n in ((user_factors, "ubs"), (item_factors, "ibs"))]
    # Groups without users or without items have nothing to score.
    blocks = sizes[0].join(sizes[1], group)
    own = lambda column, count: F.pmod(F.xxhash64(column), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    dealt = lambda table: join_profile(table, blocks, group)
    missing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    users = dealt(user_factors).select(
        group, own("id", "ubs").alias("ubk"), every("ibs").alias("ibk"), F.lit(0).alias("kind"), "id", missing("int", "item"), "features"
    )
    rated = dealt(seen.select(group, "user", "item").distinct()).select(
        group, own("user", "ubs").alias("ubk"), own("item", "ibs").alias("ibk"), F.lit(1).alias("kind"),
        F.col("user").alias("id"), "item", missing("array<float>", "features"),
    )
    items = dealt(item_factors).select(group, every("ubs").alias("ubk"), own("id", "ibs").alias("ibk"), "id", "features")
    keys = [group, "ubk", "ibk"]
    local = users.unionByName(rated).groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(_top_k(k), _TOP_SCHEMA)
    best = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return local.withColumn("rank", best.cast("int")).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def nest_recommendations(top: DataFrame, user_col: str = USER_COL, item_col: str = ITEM_COL) -> DataFrame:
    """Flat (user, rank, item, score) rows as one row per user holding an ordered array
    of (item, rating) structs, the shape ``ALSModel.recommendForAllUsers`` returns.

    Each array holds at most k elements, so collecting per user is bounded.
    """
    nested = top.groupBy("user").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.struct(F.col("item").alias(item_col), F.col("score").alias("rating")).alias("rec")))).alias("_r")
    )
    return nested.select(F.col("user").alias(user_col), F.transform("_r", lambda x: x["rec"]).alias("recommendations"))


def explode_recommendations(nested: DataFrame, user_col: str = USER_COL, item_col: str = ITEM_COL) -> DataFrame:
    """Unnest recommendation arrays in order: (user, rank, item, score)."""
    return nested.select(user_col, F.posexplode("recommendations").alias("pos", "rec")).select(
        F.col(user_col),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item_col}").alias(item_col),
        F.col("rec.rating").alias("score"),
    )
