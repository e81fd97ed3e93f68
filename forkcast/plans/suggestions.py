"""Help for people who look for a place: spelling suggestions, places in their own town, and reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.functions.patterns import has_wildcard
from forkcast.operators import encode as enc
from forkcast.operators import factors as fx
from forkcast.operators.joins import join_profile
from forkcast.operators.matrix import similarity_cells
from forkcast.operators.newusers import LIKED_RATING
from forkcast.operators.pairdistance import pair_distances
from forkcast.operators.similarity import DECIMALS
from forkcast.operators.spelling import comparable, similar_names
from forkcast.plans.inputs import catalog, training_rows
from forkcast.plans.models import TOP_N, fit_all
from forkcast.sources import tables
from forkcast.sources.workspace import materialize

MAX_SUGGESTIONS = 3


def typed_name_suggestions(spark: SparkSession, data_dir: str, n: int = MAX_SUGGESTIONS) -> DataFrame:
    """For names in taste forms that no restaurant has, the ``n`` restaurant names spelled most like them."""
    forms = tables.preferences(spark, data_dir)
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in ("liked", "disliked")]
    typed = forms.select(F.explode(F.array_distinct(F.concat(*lists))).alias("typed_name"))
    typed = typed.where(F.col("typed_name").isNotNull() & ~has_wildcard(F.col("typed_name"))).groupBy("typed_name").agg(F.count("*").alias("forms"))
    names = catalog(spark, data_dir).select("name").where("name IS NOT NULL").distinct()
    unknown = typed.join(names, typed["typed_name"] == names["name"], "left_anti")
    unknown = materialize(unknown.withColumn("typed", comparable(F.col("typed_name"))).where("typed != ''"))
    names = materialize(names.withColumn("known", comparable(F.col("name"))))
    alike = similar_names(unknown.select(F.col("typed").alias("name")), names.select(F.col("known").alias("name")))
    best = F.row_number().over(Window.partitionBy("typed_name").orderBy("distance", "name"))
    found = unknown.join(alike, "typed").join(names, "known").withColumn("rank", best.cast("int"))
    return found.where(F.col("rank") <= n).select("typed_name", "rank", "name", "distance", "forms")


def _town(city: F.Column) -> F.Column:
    """The name of a town for comparison; null if there is none."""
    return F.nullif(F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def home_towns(ratings: DataFrame) -> DataFrame:
    """The town where each user rated most different items (``user``, ``town``), the first by name on a tie."""
    visits = ratings.where("town IS NOT NULL").select("user", "item", "town").distinct().groupBy("user", "town").count()
    return visits.groupBy("user").agg(F.min(F.struct(-F.col("count"), "town"))["town"].alias("town"))


def hometown_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """For every reviewer the ``n`` best open places, not yet rated, in the town where they eat out most."""
    model, encoded = fit_all(spark, data_dir)
    places = tables.business(spark, data_dir).select("business_id", "name", _town(F.col("city")).alias("town"), "is_open")
    places = materialize(encoded.item_ids.select("business_id", F.col("business_id_int").alias("item")).join(places, "business_id"))
    rated = enc.complete_ratings(encoded.ratings).select(F.col("user_id_int").alias("user"), F.col("business_id_int").alias("item"))
    rated = materialize(join_profile(rated, places.select("item", "town"), "item"))
    homes = materialize(home_towns(rated))

    factors = lambda table, key: table.select(F.col("id").cast("int").alias(key), "features")
    users = factors(model.userFactors, "user").join(homes, "user").withColumnRenamed("user", "id")
    local = places.where("is_open = 1 AND town IS NOT NULL").select("item", "town")
    items = factors(model.itemFactors, "item").join(local, "item").withColumnRenamed("item", "id")
    seen = rated.join(homes, ["user", "town"])
    top = fx.top_k_items_within("town", users, items, n, seen)
    named = join_profile(top, places.select("item", "business_id", "name", "town"), "item")
    user_ids = encoded.user_ids.select("user_id", F.col("user_id_int").alias("user"))
    return named.join(user_ids, "user").select("user_id", "rank", "town", "business_id", "name", "score")


def closest_liked(recommended: DataFrame, cells: DataFrame, liked_rating: float = LIKED_RATING) -> DataFrame:
    """The item each user liked that is most similar to a recommended one.

    ``recommended`` has ``user`` and ``item``, ``cells`` the ratings as ``item``, ``user`` and ``value``. Returns
    ``user``, ``item``, ``liked`` and ``distance``, with the smaller id on a tie, and no row where nothing that
    the user liked shares a user with the recommended item.
    """
    liked = cells.where(F.col("value") >= liked_rating).select("user", F.col("item").alias("liked"))
    pairs = materialize(join_profile(liked, recommended.select("user", "item"), "user"))
    distances = pair_distances(cells, pairs.select(F.col("item").alias("a"), F.col("liked").alias("b")))
    distances = distances.select(F.col("a").alias("item"), F.col("b").alias("liked"), F.round("distance", DECIMALS).alias("distance"))
    best = pairs.join(distances.where("distance < 1"), ["item", "liked"]).groupBy("user", "item")
    return best.agg(F.min(F.struct("distance", "liked")).alias("best")).select("user", "item", "best.liked", "best.distance")


def recommendation_reasons(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Every recommendation of a new place with the place its reviewer liked that is most similar to it."""
    model, encoded = fit_all(spark, data_dir)
    rated = enc.complete_ratings(encoded.ratings).select(F.col("user_id_int").alias("user"), F.col("business_id_int").alias("item"))
    factors = [t.select(F.col("id").cast("int").alias("id"), "features") for t in (model.userFactors, model.itemFactors)]
    top = fx.top_k_items(*factors, n, seen=rated).select(F.col("user").alias("user_id_int"), F.col("item").alias("business_id_int"), "rank")
    top = join_profile(top, encoded.item_ids.select("business_id", "business_id_int"), "business_id_int")
    top = top.join(encoded.user_ids.select("user_id", "user_id_int"), "user_id_int")
    top = materialize(top.select(F.col("user_id").alias("user"), "rank", F.col("business_id").alias("item")))

    cells = materialize(similarity_cells(training_rows(spark, data_dir).where("user_id IS NOT NULL")))
    names = materialize(catalog(spark, data_dir).select("business_id", "name"))
    named = lambda rows, key, name, how: join_profile(rows, names.select(F.col("business_id").alias(key), F.col("name").alias(name)), key, how=how)
    reasons = top.join(closest_liked(top, cells), ["user", "item"], "left")
    reasons = named(named(reasons, "item", "name", "inner"), "liked", "liked_name", "left")
    return reasons.select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("business_id"), "name",
        F.col("liked").alias("liked_business_id"), "liked_name", "distance",
    )
