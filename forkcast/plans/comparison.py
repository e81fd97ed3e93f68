"""Comparing recommenders by how many held-out favourites their lists contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.operators import encode as enc
from forkcast.operators import factors as fx
from forkcast.operators.joins import join_profile
from forkcast.operators.matrix import similarity_cells
from forkcast.operators.similarity import DECIMALS, nearest_items
from forkcast.plans.inputs import training_rows
from forkcast.plans.models import DEFAULT_FIT, IMPLICIT_FIT, TOP_N
from forkcast.sources.workspace import materialize

FAVOURITE = 5
# Neighbours looked at first for every liked place; a reviewer who knows most of them needs more.
FIRST_NEIGHBORS = 64


def popular_lists(cells: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """For each of ``users`` the ``n`` items with most raters that they have not rated: ``user``, ``item``.

    A user who rated ``m`` items finds them among the first ``n + m``, so nobody meets the whole catalog.
    """
    counted = cells.groupBy("item").agg(F.count("*").alias("raters"))
    reach = join_profile(cells, users, "user").groupBy("user").agg((F.count("*") + n).alias("reach"))
    longest = reach.agg(F.max("reach")).first()[0] or 0
    order = Window.orderBy(F.desc("raters"), "item")
    first = counted.orderBy(F.desc("raters"), "item").limit(longest).withColumn("place", F.row_number().over(order))
    met = reach.select("user", F.explode(F.sequence(F.lit(1), F.col("reach").cast("int"))).alias("place"))
    unseen = join_profile(met, first.select("place", "item"), "place").join(cells, ["user", "item"], "left_anti")
    best = F.row_number().over(Window.partitionBy("user").orderBy("place"))
    return unseen.withColumn("rank", best).where(F.col("rank") <= n).select("user", "item")


def neighbor_lists(cells: DataFrame, users: DataFrame, n: int, first: int = FIRST_NEIGHBORS) -> DataFrame:
    """For each of ``users`` the ``n`` unrated items nearest to any of their best-rated ones: ``user``, ``item``.

    Each liked item's nearest neighbours are looked at only as deep as needed: a list is final when its last
    place comes before everything that any of the searches left out. The others are searched deeper. Users who
    like so much that this would give more neighbours than there are cells are searched for one by one, among
    the items that they have not rated.
    """
    top = Window.partitionBy("user")
    rated = join_profile(cells, users, "user").withColumn("best", F.max("value").over(top))
    liked = materialize(rated.where("value = best").select("user", F.col("item").alias("query_item")))
    n_items, n_cells, k, done = cells.select("item").distinct().count(), cells.count(), first, None
    while True:
        near = nearest_items(cells, k, liked.select(F.col("query_item").alias("item")).distinct())
        near = materialize(near.select("query_item", "rank", F.struct(F.round("distance", DECIMALS).alias("distance"), "item").alias("near")))
        met = join_profile(liked, near, "query_item")
        # What a search of k neighbours left out comes after the last of them.
        ends = met.groupBy("user", "query_item").agg(F.max("near").alias("end"), F.count("*").alias("found"))
        ends = ends.where(F.col("found") >= k).groupBy("user").agg(F.min("end").alias("end"))
        ranked = met.groupBy("user", F.col("near.item").alias("item")).agg(F.min("near").alias("near"))
        ranked = ranked.join(cells, ["user", "item"], "left_anti")
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy("near"))).where(F.col("rank") <= n)
        lists = materialize(ranked.join(ends, "user", "left"))
        if k >= n_items:
            final = lists
        else:
            whole = lists.groupBy("user").agg(F.count("*").alias("size"), F.max("near").alias("last"), F.first("end").alias("end"))
            whole = whole.where(F.col("end").isNull() | ((F.col("size") == n) & (F.col("last") <= F.col("end")))).select("user")
            final = lists.join(whole, "user", "left_semi")
            liked = materialize(liked.join(whole, "user", "left_anti"))
        final = final.select("user", "item")
        done = final if done is None else done.unionByName(final)
        if k >= n_items or liked.isEmpty():
            return done
        k = min(8 * k, n_items)
        busy = [r["user"] for r in liked.groupBy("user").count().where(F.col("count") * k > n_cells).select("user").collect()]
        for user in busy:
            done = done.unionByName(materialize(_neighbor_list(cells, liked, user, n)))
        if busy:
            liked = materialize(liked.where(~F.col("user").isin(busy)))
            if liked.isEmpty():
                return done


def _neighbor_list(cells: DataFrame, liked: DataFrame, user: str, n: int) -> DataFrame:
    """:func:`neighbor_lists` for one user: only what they have not rated is searched, so ``n`` neighbours are enough."""
    rated = cells.where(F.col("user") == user).select("item")
    others = cells.select("item").distinct().join(rated, "item", "left_anti")
    near = nearest_items(cells, n, liked.where(F.col("user") == user).select(F.col("query_item").alias("item")), others)
    best = near.groupBy("item").agg(F.min(F.round("distance", DECIMALS)).alias("distance")).orderBy("distance", "item").limit(n)
    return best.select(F.lit(user).alias("user"), "item")


def factor_lists(ratings: DataFrame, users: DataFrame, settings: fx.FitSettings, n: int) -> DataFrame:
    """For each of ``users`` the ``n`` unrated items with the highest score of a model fitted on ``ratings``."""
    model = fx.fit_als(ratings, settings, user_col="u", item_col="i", rating_col="value")
    codes = {side: ratings.select(side, code).distinct() for side, code in (("user", "u"), ("item", "i"))}
    wanted = codes["user"].join(users, "user").select(F.col("u").alias("id"))
    user_factors = model.userFactors.select(F.col("id").cast("int").alias("id"), "features").join(wanted, "id", "left_semi")
    item_factors = model.itemFactors.select(F.col("id").cast("int").alias("id"), "features")
    top = fx.top_k_items(user_factors, item_factors, n, seen=ratings.select(F.col("u").alias("user"), F.col("i").alias("item")))
    top = top.select(F.col("user").alias("u"), F.col("item").alias("i"))
    return join_profile(join_profile(top, codes["user"], "u"), codes["item"], "i").select("user", "item")


def compare_recommenders(train: DataFrame, validation: DataFrame, n: int = TOP_N) -> DataFrame:
    """How many held-out favourites four recommenders find in lists of ``n`` places each.

    ``train`` and ``validation`` have ``user_id``, ``business_id`` and ``stars_review``. A favourite is a pair
    with a validation rating of 5 and no training rating, of a reviewer and a place that both have training
    ratings. All lists come from ``train`` alone and leave out what the reviewer has rated there; ties go to
    the smaller ``business_id``.
    """
    train = materialize(train.select("user_id", "business_id", "stars_review").where("stars_review IS NOT NULL"))
    cells = materialize(similarity_cells(train))
    pairs = validation.where(F.col("stars_review") == FAVOURITE).select(F.col("user_id").alias("user"), F.col("business_id").alias("item"))
    favourites = pairs.distinct().join(cells, ["user", "item"], "left_anti")
    favourites = join_profile(favourites, cells.select("user").distinct(), "user")
    favourites = materialize(join_profile(favourites, cells.select("item").distinct(), "item"))
    users = materialize(favourites.select("user").distinct())

    # Codes rise with the ids, so that ties between scores go to the smaller id.
    encoded = enc.encode_ratings(train.withColumn("name", F.lit(None).cast("string")), keep=("user_id", "business_id"))
    coded = materialize(encoded.ratings.select(
        F.col("user_id").alias("user"), F.col("business_id").alias("item"), F.col("user_id_int").alias("u"),
        F.col("business_id_int").alias("i"), F.col("stars_review_int").alias("value"),
    ))
    strength = coded.groupBy("user", "item", "u", "i").agg(F.count("*").cast("float").alias("value"))
    lists = {
        "popular_hits": popular_lists(cells, users, n),
        "knn_hits": neighbor_lists(cells, users, n),
        "als_hits": factor_lists(coded, users, DEFAULT_FIT, n) if not coded.isEmpty() else None,
        "implicit_als_hits": factor_lists(strength, users, IMPLICIT_FIT, n) if not coded.isEmpty() else None,
    }
    hits = [F.lit(favourites.join(found, ["user", "item"], "left_semi").count() if found else 0).cast("long").alias(name) for name, found in lists.items()]
    return favourites.agg(F.count_distinct("user").alias("users"), F.count("*").alias("favourites")).select("users", "favourites", *hits)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, nearest neighbours and both factor models, compared on the validation side of the ratings."""
    rows = materialize(training_rows(spark, data_dir).select("review_id", "user_id", "business_id", "stars_review"))
    side = enc.split_side(F.col("review_id"))
    return compare_recommenders(rows.where(side == "train"), rows.where(side == "validation"))
