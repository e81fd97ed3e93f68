"""Exact cosine nearest neighbours between items of a sparse rating matrix.

Distance(a, b) = 1 - dot(a, b) / (|a| |b|) over the item rating vectors
(missing cells are 0; 1 when a norm is 0). Neighbours of a query are all other
items with a cell, ordered by the distance rounded to 9 places and then by item
id, so the result is exact and deterministic.

The work is laid out as a blocked matrix product rather than a self-join on
the reviewer, which would emit every pair of items a reviewer rated and pile a
heavy reviewer's pairs onto one task:

* items are hashed into item blocks and reviewers into user blocks;
* stage 1 co-groups (query block, item block, user block) and multiplies two
  small dense matrices with NumPy, emitting partial dot products; a hot item or
  hot reviewer is spread over many groups because both axes are blocked;
* stage 2 co-groups (query block, item block), sums the partial dot products
  into a dense block of distances -- so items sharing no reviewer are
  candidates at distance 1 without any padding -- and keeps the best ``k``
  per query and block;
* stage 3 keeps the best ``k`` of the at most ``k * item_blocks`` candidates
  per query with a window partitioned by query.

Block sizes bound the memory of every task independently of skew.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.operators.joins import join_profile
from forkcast.operators.ranking import key_codes
from forkcast.sources.workspace import materialize

# Task code defined here is shipped with the task, so executors need not have the package installed.
ship_with_tasks(__name__)

# Items per item block: stage-2 blocks are ITEMS_PER_BLOCK^2 doubles.
ITEMS_PER_BLOCK = 1024
# Reviewers per user block: stage-1 matrices are ITEMS_PER_BLOCK x USERS_PER_BLOCK.
USERS_PER_BLOCK = 8192
# Minimum item blocks, so small inputs still use several tasks.
MIN_ITEM_BLOCKS = 4
# The dense product is used while it costs at most this many times the co-rated pairs.
DENSE_COST_FACTOR = 64
# Co-rated pairs expanded at once by the sparse product.
PAIR_CHUNK = 2_000_000
# Up to this many item blocks every cell is copied to every block (no join needed); beyond
# it a reviewer's cells go only to the blocks of items that reviewer rated.
DIRECT_REPLICATION_BLOCKS = 32
# Up to this many items, distances are scored densely for every item pair; beyond it only
# items that share a reviewer are multiplied.
DENSE_SCORING_ITEMS = 4096
# A reviewer whose pairs of items outnumber their cells by this factor is heavy.
PAIRS_PER_CELL = 256
DECIMALS = 9

_PARTIAL_SCHEMA = "a string, b string, dot double"
_NEIGHBOR_SCHEMA = "a string, b string, distance double"


def _empty_frame(**dtypes) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series([], dtype=dtype) for name, dtype in dtypes.items()})


def _fresh(*names: str) -> list:
    """Re-aliased columns, so two sides derived from one table stay distinct."""
    return [F.col(n).alias(n) for n in names]


def _block(col: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _product(li, lu, lv, ri, ru, rv, n_l, n_r, n_u) -> np.ndarray:
    """Dot products of all left with all right items, given as item, user and value of their cells.

    Picks the cheaper of a dense product (BLAS, cost items x items x users) and
    a sparse one that expands only co-rated pairs (cost = number of pairs,
    processed in chunks of PAIR_CHUNK so memory stays bounded).
    """
    per_user = np.bincount(ru, minlength=n_u)
    pairs = int(per_user[lu].sum())
    if n_l * n_r * n_u > DENSE_COST_FACTOR * pairs:
        return _sparse_product(li, lu, lv, ri, ru, rv, n_l, n_r, per_user)
    lm = np.zeros((n_l, n_u))
    rm = np.zeros((n_r, n_u))
    np.add.at(lm, (li, lu), lv)
    np.add.at(rm, (ri, ru), rv)
    return lm @ rm.T


def _partial_dots(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Dot products of the left items with the right items over the reviewers of one block."""
    if left.empty or right.empty:
        return _empty_frame(a=object, b=object, dot=np.float64)
    user_codes, users = pd.factorize(pd.concat([left["user"], right["user"]], ignore_index=True))
    lu, ru = user_codes[: len(left)], user_codes[len(left) :]
    li, litems = pd.factorize(left["item"])
    ri, ritems = pd.factorize(right["item"])
    lv = left["value"].to_numpy(dtype=np.float64)
    rv = right["value"].to_numpy(dtype=np.float64)
    n_l, n_r, n_u = len(litems), len(ritems), len(users)
    prod = _product(li, lu, lv, ri, ru, rv, n_l, n_r, n_u)
    rows, cols = np.nonzero(prod)
    a = np.asarray(litems)[rows]
    b = np.asarray(ritems)[cols]
    keep = a != b
    return pd.DataFrame({"a": a[keep], "b": b[keep], "dot": prod[rows, cols][keep]})


def _sparse_product(li, lu, lv, ri, ru, rv, n_l, n_r, per_user) -> np.ndarray:
    order = np.argsort(ru, kind="stable")
    ri_s, rv_s = ri[order], rv[order]
    starts = np.concatenate([[0], np.cumsum(per_user)[:-1]])[lu]
    counts = per_user[lu]
    total = np.zeros(n_l * n_r)
    ends = np.cumsum(counts)
    lo = 0
    while lo < len(counts):
        done = ends[lo - 1] if lo else 0
        hi = max(int(np.searchsorted(ends, done + PAIR_CHUNK, side="right")), lo + 1)
        c = counts[lo:hi]
        n = int(c.sum())
        if n:
            rep = np.repeat(np.arange(lo, hi), c)
            offset = np.arange(n) - np.repeat(np.cumsum(c) - c, c)
            right_at = np.repeat(starts[lo:hi], c) + offset
            total += np.bincount(li[rep] * n_r + ri_s[right_at], weights=lv[rep] * rv_s[right_at], minlength=n_l * n_r)
        lo = hi
    return total.reshape(n_l, n_r)


def _block_top_k(k: int):
    def top_k(dots: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        queries = items[items["role"] == 0]
        cands = items[items["role"] == 1].sort_values("item", kind="stable")
        if queries.empty or cands.empty:
            return _empty_frame(a=object, b=object, distance=np.float64)
        q_index = pd.Index(queries["item"].to_numpy())
        c_index = pd.Index(cands["item"].to_numpy())
        dot = np.zeros((len(q_index), len(c_index)))
        if not dots.empty:
            np.add.at(
                dot,
                (q_index.get_indexer(dots["a"]), c_index.get_indexer(dots["b"])),
                dots["dot"].to_numpy(dtype=np.float64),
            )
        denom = np.outer(queries["norm"].to_numpy(dtype=np.float64), cands["norm"].to_numpy(dtype=np.float64))
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.where(denom > 0, 1.0 - dot / np.where(denom > 0, denom, 1.0), 1.0)
        rounded = np.round(dist, DECIMALS)
        self_pair = q_index.to_numpy()[:, None] == c_index.to_numpy()[None, :]
        rounded[self_pair] = np.inf
        col_order = np.broadcast_to(np.arange(len(c_index)), rounded.shape)
        order = np.lexsort((col_order, rounded), axis=-1)[:, :k]
        rows = np.repeat(np.arange(len(q_index)), order.shape[1])
        cols = order.reshape(-1)
        keep = np.isfinite(rounded[rows, cols])
        rows, cols = rows[keep], cols[keep]
        return pd.DataFrame(
            {"a": q_index.to_numpy()[rows], "b": c_index.to_numpy()[cols], "distance": dist[rows, cols]}
        )

    return top_k


def nearest_items(
    cells: DataFrame, k: int, queries: DataFrame | None = None, candidates: DataFrame | None = None
) -> DataFrame:
    """The ``k`` nearest items of each query item.

    ``cells`` has one row per (item, user) with a double ``value``; ``queries``
    and ``candidates`` hold the ids to search for and among in column ``item``
    (all items when None). Returns
    ``(query_item, rank, item, distance)`` with rank 1 the nearest. Query items
    without a cell give no rows.
    """
    cells = materialize(cells.select("item", "user", F.col("value").cast("double").alias("value")))
    stats = cells.agg(
        F.approx_count_distinct("item").alias("items"),
        F.approx_count_distinct("user").alias("users"),
        F.min("value").alias("lowest"),
        F.count(F.lit(1)).alias("cells"),
    ).first()
    if not stats["items"]:
        return _empty_neighbors(cells)
    if stats["items"] > DENSE_SCORING_ITEMS:
        return _neighbors_by_reviewer(cells, k, stats["lowest"], queries, candidates)
    item_blocks = max(MIN_ITEM_BLOCKS, math.ceil(stats["items"] / ITEMS_PER_BLOCK))
    user_blocks = max(1, math.ceil(stats["users"] / USERS_PER_BLOCK))

    norms = cells.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    blocked = cells.withColumn("ib", _block("item", item_blocks)).withColumn("ub", _block("user", user_blocks))
    if queries is None:
        query_cells = blocked
        query_items = norms
        query_blocks = list(range(item_blocks))
    else:
        query_ids = queries.select("item").where(F.col("item").isNotNull()).distinct()
        query_cells = join_profile(blocked, query_ids, "item")
        query_items = norms.join(query_ids, "item", "left_semi")
        query_blocks = sorted(
            r[0] for r in query_ids.select(_block("item", item_blocks).alias("b")).distinct().collect()
        )
        if not query_blocks:
            return _empty_neighbors(cells)

    found_cells, found_items = blocked, norms
    if candidates is not None:
        candidate_ids = candidates.select("item").where(F.col("item").isNotNull()).distinct()
        found_cells = join_profile(blocked, candidate_ids, "item")
        found_items = norms.join(candidate_ids, "item", "left_semi")

    # Stage 1: partial dot products per (query block, item block, user block).
    if item_blocks <= DIRECT_REPLICATION_BLOCKS:
        every_block = F.sequence(F.lit(0), F.lit(item_blocks - 1))
        left = query_cells.select(
            F.col("ib").alias("qb"), F.explode(every_block).alias("jb"), *_fresh("ub", "item", "user", "value")
        )
        right = found_cells.select(
            F.explode(F.array(*[F.lit(b) for b in query_blocks])).alias("qb"),
            F.col("ib").alias("jb"),
            *_fresh("ub", "item", "user", "value"),
        )
    else:
        # A reviewer's cells go only to the blocks holding items that reviewer rated on the
        # other side: a light reviewer is copied a few times, a heavy one at most once per block.
        rated_blocks = found_cells.select("user", F.col("ib").alias("jb")).distinct()
        queried_blocks = query_cells.select("user", F.col("ib").alias("qb")).distinct()
        bound = stats["cells"]  # both block lists have at most one row per cell
        left = join_profile(
            query_cells, rated_blocks, "user", salt_from=["item", "value"], profile_rows=bound
        ).select(F.col("ib").alias("qb"), "jb", *_fresh("ub", "item", "user", "value"))
        right = join_profile(
            found_cells, queried_blocks, "user", salt_from=["item", "value"], profile_rows=bound
        ).select("qb", F.col("ib").alias("jb"), *_fresh("ub", "item", "user", "value"))
    partial = (
        left.groupBy("qb", "jb", "ub")
        .cogroup(right.groupBy("qb", "jb", "ub"))
        .applyInPandas(_partial_dots, _PARTIAL_SCHEMA)
    )
    local = _candidates_from_dense_blocks(partial, found_items, query_items, query_blocks, k, item_blocks)

    # Last step: at most k * item_blocks candidates per query.
    return best_candidates(local, k)


def best_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest candidates of each query, ranked."""
    order = Window.partitionBy("a").orderBy(F.round("distance", DECIMALS), F.col("b"))
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            F.col("a").alias("query_item"), F.col("rank").cast("int").alias("rank"), F.col("b").alias("item"), "distance"
        )
    )


def _candidates_from_dense_blocks(partial, norms, query_items, query_blocks, k, item_blocks) -> DataFrame:
    """Any sign of values: every (query, item) pair of a block pair is scored densely."""
    every_block = F.sequence(F.lit(0), F.lit(item_blocks - 1))
    wanted_blocks = F.array(*[F.lit(b) for b in query_blocks])
    dots = partial.select(
        _block("a", item_blocks).alias("qb"), _block("b", item_blocks).alias("jb"), "a", "b", "dot"
    )
    query_rows = query_items.select(
        _block("item", item_blocks).alias("qb"),
        F.explode(every_block).alias("jb"),
        F.lit(0).alias("role"),
        *_fresh("item", "norm"),
    )
    cand_rows = norms.select(
        F.explode(wanted_blocks).alias("qb"),
        _block("item", item_blocks).alias("jb"),
        F.lit(1).alias("role"),
        *_fresh("item", "norm"),
    )
    return (
        dots.groupBy("qb", "jb")
        .cogroup(query_rows.unionByName(cand_rows).groupBy("qb", "jb"))
        .applyInPandas(_block_top_k(k), _NEIGHBOR_SCHEMA)
    )


def _heavy_top_k(k: int):
    """The ``k`` nearest candidates of each query of a block, from its ``cells`` of heavy reviewers and other ``dots``."""

    def top_k(dots: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        left, right = cells[cells["role"] == 0], cells[cells["role"] == 1]
        if left.empty or right.empty:
            return _empty_frame(a=np.int32, b=np.int32, distance=np.float64)
        (queries, li), (found, ri) = (np.unique(side["code"], return_inverse=True) for side in (left, right))
        users, codes = np.unique(cells["heavy"], return_inverse=True)
        is_left = (cells["role"] == 0).to_numpy()
        values = cells["weight"].to_numpy(dtype=np.float64)
        dot = _product(
            li, codes[is_left], values[is_left], ri, codes[~is_left], values[~is_left], len(queries), len(found), len(users)
        )
        if not dots.empty:
            dot[np.searchsorted(queries, dots["a"]), np.searchsorted(found, dots["b"])] += dots["dot"].to_numpy()
        # One whole number per pair that orders by rounded distance and then by item; a pair of one item comes last.
        order = np.rint((1.0 - dot) * 10**DECIMALS).astype(np.int64) * len(found) + np.arange(len(found))
        order[queries[:, None] == found[None, :]] = np.iinfo(np.int64).max
        n = min(k, len(found))
        cols = np.argpartition(order, n - 1, axis=1)[:, :n].reshape(-1)
        rows = np.repeat(np.arange(len(queries)), n)
        other = queries[rows] != found[cols]
        rows, cols = rows[other], cols[other]
        return pd.DataFrame({"a": queries[rows], "b": found[cols], "distance": 1.0 - dot[rows, cols]})

    return top_k


def _neighbors_by_reviewer(
    cells: DataFrame, k: int, lowest: float, queries: DataFrame | None = None, candidates: DataFrame | None = None
) -> DataFrame:
    """:func:`nearest_items` for catalogs of any size: only items that share a reviewer are multiplied.

    Most reviewers give few pairs, which are joined and summed. Those of a heavy reviewer grow with the square
    of what they rated, so they never become rows: items with heavy reviewers meet in blocks, where a matrix
    product adds the heavy reviewers' part and only the best ``k`` leave the task. All other items sit at
    distance 1, where the smallest ids come first; a query needs ``k + 1`` of them, and one more for every
    item that may lie beyond distance 1.
    """
    norms = cells.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    items = key_codes(cells, "item").select("item", F.col("dense_code").alias("code")).join(norms, "item")
    marked = lambda ids, name: ids.select("item").distinct().withColumn(name, F.lit(True))
    is_in = lambda ids, name: items.withColumn(name, F.lit(True)) if ids is None else items.join(marked(ids, name), "item", "left").fillna(False, [name])
    items = is_in(queries, "asked")
    items = materialize(is_in(candidates, "offered"))
    # Codes rise with the ids; ``place`` numbers the candidates alone.
    places = items.select("code", F.col("code").alias("place"))
    if candidates is not None:
        offered = items.where("offered").select("item", "code")
        places = materialize(offered.join(key_codes(offered, "item").select("item", F.col("dense_code").alias("place")), "item").select("code", "place"))
    n_items, n_places = items.count(), places.count()

    weighted = join_profile(cells, items.where("norm > 0 AND (asked OR offered)"), "item", profile_rows=n_items)
    weighted = materialize(weighted.where("value != 0").select("code", "user", (F.col("value") / F.col("norm")).alias("weight"), "asked", "offered"))
    count = lambda condition: F.count(F.when(F.expr(condition), True))
    users = weighted.groupBy("user").agg(
        count("asked").alias("queries"), count("offered").alias("found"),
        count("offered AND weight < 0").alias("below"), count("offered AND weight > 0").alias("above"),
    )
    heavy = materialize(users.where(F.col("queries") * F.col("found") > PAIRS_PER_CELL * (F.col("queries") + F.col("found"))).select("user"))
    heavy = materialize(key_codes(heavy, "user").select("user", F.col("dense_code").alias("heavy")))
    n_heavy = heavy.count()
    heavy_cells = materialize(join_profile(weighted, heavy, "user", profile_rows=n_heavy).drop("user"))
    heavy_items = materialize(heavy_cells.select("code").distinct().withColumn("in_block", F.lit(True)))
    n_blocks = math.ceil(heavy_items.count() / (2 * ITEMS_PER_BLOCK))

    in_block = lambda rows: join_profile(rows, heavy_items, "code", how="left").fillna(False, ["in_block"])
    if n_heavy:
        light = in_block(join_profile(weighted, heavy, "user", how="left", profile_rows=n_heavy).where("heavy IS NULL").drop("heavy"))
    else:
        light = weighted.withColumn("in_block", F.lit(False))
    light = materialize(light)
    # Between all items, both sides are the same rows, which Spark shuffles once, and each pair is summed in one direction.
    mutual = queries is None and candidates is None
    sides = (light, light) if mutual else (light.where("asked"), light.where("offered"))
    other = F.col("a") < F.col("b") if mutual else F.col("a") != F.col("b")
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "dot")
    in_both_directions = lambda sums: sums.select(F.inline(F.array(F.struct("a", "b", "dot"), turned))) if mutual else sums
    left = sides[0].select("user", F.col("code").alias("a"), F.col("weight").alias("x"), F.col("in_block").alias("a_in"))
    right = sides[1].select("user", F.col("code").alias("b"), F.col("weight").alias("y"), F.col("in_block").alias("b_in"))
    product = (F.col("x") * F.col("y")).alias("dot")
    apart = ~(F.col("a_in") & F.col("b_in"))
    pairs = left.join(right, "user").where(other & apart).select("a", "b", product)

    asked = items.where("asked").select("code")
    reach = asked.withColumn("reach", F.lit(k + 1))
    if lowest < 0:
        beyond = join_profile(weighted.where("asked"), users.select("user", "below", "above"), "user")
        beyond = beyond.groupBy("code").agg(F.sum(F.when(F.col("weight") < 0, F.col("above")).otherwise(F.col("below"))).alias("beyond"))
        reach = asked.join(beyond, "code", "left").select("code", (F.coalesce("beyond", F.lit(0)) + k + 1).alias("reach"))
    first = in_block(reach) if n_heavy else reach.withColumn("in_block", F.lit(False))
    first = first.select(
        F.col("code").alias("a"), F.col("in_block").alias("a_in"),
        F.explode(F.sequence(F.lit(1), F.least(F.col("reach"), F.lit(n_places)).cast("int"))).alias("place"),
    )
    by_place = (in_block(places) if n_heavy else places.withColumn("in_block", F.lit(False))).select(
        "place", F.col("code").alias("b"), F.col("in_block").alias("b_in")
    )
    first = join_profile(first, by_place, "place", profile_rows=n_places).where((F.col("a") != F.col("b")) & apart)
    ends = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) if mutual else ("a", "b")
    summed = pairs.unionByName(first.select(*ends, F.lit(0.0).alias("dot"))).groupBy("a", "b").agg(F.sum("dot").alias("dot"))
    near = in_both_directions(summed).select("a", "b", (1 - F.col("dot")).alias("distance"))

    if n_heavy:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        own = lambda name: _block(name, n_blocks)
        dots = left.where("a_in").join(right.where("b_in"), "user").where(other).select("a", "b", product)
        dots = in_both_directions(dots.groupBy("a", "b").agg(F.sum("dot").alias("dot"))).withColumn("qb", own("a")).withColumn("jb", own("b"))
        cells_of = lambda role, side, qb, jb: heavy_cells.where(side).select(qb.alias("qb"), jb.alias("jb"), F.lit(role).alias("role"), "code", "heavy", "weight")
        blocks = cells_of(0, "asked", own("code"), every).unionByName(cells_of(1, "offered", every, own("code")))
        best = dots.groupBy("qb", "jb").cogroup(blocks.groupBy("qb", "jb")).applyInPandas(_heavy_top_k(k), "a int, b int, distance double")
        near = near.unionByName(best)

    ids = items.select("code", "item")
    found = best_candidates(near, k).withColumnsRenamed({"query_item": "a", "item": "b"})
    found = join_profile(found, ids.withColumnsRenamed({"code": "a", "item": "query_item"}), "a", profile_rows=n_items)
    found = join_profile(found, ids.withColumnRenamed("code", "b"), "b", profile_rows=n_items)
    return found.select("query_item", "rank", "item", "distance")


def _empty_neighbors(cells: DataFrame) -> DataFrame:
    return cells.sparkSession.createDataFrame(
        [], "query_item string, rank int, item string, distance double"
    )


def approximate_nearest_items(cells: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest items of every item, with exact distances; callers must not count on finding all of them.

    An item nearer than distance 1 shares a reviewer with the query. Summing the products of all shared
    reviewers costs less than looking up the distances of sampled candidates, so at present none is missed.
    """
    cells = materialize(cells.select("item", "user", F.col("value").cast("double").alias("value")))
    lowest = cells.agg(F.min("value")).first()[0]
    return _empty_neighbors(cells) if lowest is None else _neighbors_by_reviewer(cells, k, lowest)
