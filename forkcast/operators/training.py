"""The restaurant catalog and the 18-column training table.

Restaurants are places whose categories contain 'Restaurant' (case-sensitive,
so 'Restaurant Supplies' counts and 'restaurants' does not) in one state. The
training table joins every review of such a place (repeats and edits kept) to
the place and to every profile row of its reviewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.operators.joins import join_profile
from forkcast.sources.schemas import TRAINING_COLUMNS

CATALOG_COLUMNS = ["business_id", "categories", "city", "name", "postal_code", "review_count", "stars"]


def is_restaurant(category: str = "Restaurant") -> F.Column:
    """Categories contain ``category`` as a case-sensitive substring; NULL never matches."""
    return F.coalesce(F.col("categories").contains(category), F.lit(False))


def mentions_category(business: DataFrame, category: str = "Restaurant") -> DataFrame:
    """Places whose categories mention ``category``, in any state."""
    return business.where(is_restaurant(category))


def restaurant_catalog(business: DataFrame, state: str = "ON", category: str = "Restaurant") -> DataFrame:
    """One row per restaurant in ``state`` (exact match) with the seven catalog columns."""
    return business.where(is_restaurant(category) & (F.col("state") == F.lit(state))).select(*CATALOG_COLUMNS)


def build_training_table(
    review: DataFrame, catalog: DataFrame, users: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Join reviews to their restaurant and reviewer profile rows.

    Inner equi-joins, so NULL ids never match and reviews of unknown places or
    reviewers drop out; a reviewer listed twice yields two rows. Clashing
    columns take the suffixes ``_final``/``_business``/``_user``. ``carry``
    names further review columns (such as ``date``) appended after the 18.
    """
    reviews = review.select(
        "review_id",
        "user_id",
        "business_id",
        parse_rating(F.col("stars")).alias("stars_review"),
        F.col("useful").alias("useful_final"),
        F.col("funny").alias("funny_final"),
        F.col("cool").alias("cool_final"),
        *carry,
    )
    places = catalog.select(
        "business_id",
        "categories",
        "city",
        "name",
        "postal_code",
        F.col("review_count").alias("review_count_final"),
        F.col("stars").alias("stars_business"),
    )
    people = users.select(
        "user_id",
        F.col("review_count").alias("review_count_user"),
        F.col("useful").alias("useful_user"),
        F.col("funny").alias("funny_user"),
        F.col("cool").alias("cool_user"),
        "fans",
    )
    with_place = join_profile(reviews, places, "business_id", salt_from=["review_id", "user_id"])
    joined = join_profile(with_place, people, "user_id", salt_from=["review_id", "business_id"])
    return joined.select(*TRAINING_COLUMNS, *carry)
