"""Integer encoding of ratings for matrix factorization, and the holdout split.

Codes follow SQL ``rank()`` over the id (1 + rows with a smaller id, so codes
have gaps) or ``dense_rank()`` (gap-free). Both come from
``ranking.key_codes``, which never funnels the table through one task. The
dictionaries from ids to codes are returned with the encoded rows because the
codes change whenever the data changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.operators.joins import join_profile
from forkcast.operators.ranking import key_codes
from forkcast.operators.views import sql_over_view
from forkcast.sources.schemas import ENCODED_COLUMNS
from forkcast.sources.workspace import materialize

SPLIT_SEED = 1992
TRAIN_PERCENT_BASIS_POINTS = 8000


@dataclass
class Encoded:
    """Encoded ratings plus the two dictionaries that produced them."""

    ratings: DataFrame
    item_ids: DataFrame  # business_id, business_id_int, rows
    user_ids: DataFrame  # user_id, user_id_int, rows


def encode_ratings(training: DataFrame, dense: bool = False, keep: tuple[str, ...] = ()) -> Encoded:
    """Encode ``business_id``/``user_id`` as integer codes and the rating as an integer.

    ``training`` may hold typed columns or the text read back from CSV; the
    rating is parsed either way. NULL ids keep NULL codes. ``keep`` names
    extra columns (such as ``review_id``) carried after the four standard ones.
    """
    code = "dense_code" if dense else "rank_code"
    # Each dictionary is computed once: its size check and the joins below both read it.
    items = materialize(
        key_codes(training, "business_id").select("business_id", F.col(code).alias("business_id_int"), "rows")
    )
    users = materialize(key_codes(training, "user_id").select("user_id", F.col(code).alias("user_id_int"), "rows"))
    rows = training.select(
        "business_id", "user_id", parse_rating(F.col("stars_review").cast("string")).alias("stars_review_int"),
        "name", *keep,
    )
    salt = ["user_id", "stars_review_int", *keep]
    with_items = join_profile(rows, items.drop("rows"), "business_id", how="left", salt_from=salt)
    with_users = join_profile(
        with_items, users.drop("rows"), "user_id", how="left", salt_from=["business_id", "stars_review_int", *keep]
    )
    return Encoded(with_users.select(*ENCODED_COLUMNS, *keep), items, users)


def complete_ratings(encoded: DataFrame) -> DataFrame:
    """Rows with a rating, an item and a user: what factorization can use."""
    return encoded.where(
        F.col("stars_review_int").isNotNull() & F.col("business_id_int").isNotNull() & F.col("user_id_int").isNotNull()
    )


NULL_AUDIT_QUERY = """
SELECT business_id_int, user_id_int, stars_review_int, name
FROM {view}
WHERE stars_review_int IS NULL OR business_id_int IS NULL OR user_id_int IS NULL
"""


def null_audit(encoded: DataFrame) -> DataFrame:
    """Rows that factorization drops: a NULL rating, item or user (SQL over a named view)."""
    return sql_over_view(encoded, NULL_AUDIT_QUERY)


def next_user_id(encoded: DataFrame) -> DataFrame:
    """One row: the code a new user receives, one more than the largest user code."""
    return encoded.agg((F.coalesce(F.max("user_id_int"), F.lit(0)) + 1).cast("int").alias("next_user_id"))


def item_name_dictionary(encoded: DataFrame) -> DataFrame:
    """Distinct (item code, name) pairs, for attaching names to recommendations."""
    return encoded.where(F.col("business_id_int").isNotNull()).select("business_id_int", "name").distinct()


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Spark's ``randomSplit``: fast, but which rows go where depends on partitioning."""
    train, validation = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train, validation


def split_side(review_id: F.Column, seed: int = SPLIT_SEED, train_bp: int = TRAIN_PERCENT_BASIS_POINTS) -> F.Column:
    """'train' or 'validation' from a keyed hash of the review id.

    The first 8 hex digits of md5('<seed>:' || review_id), as an unsigned
    number mod 10000, below ``train_bp`` go to training. Unlike
    ``randomSplit`` this does not depend on partitioning, and every row of a
    review lands on the same side.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), review_id)), 1, 8), 16, 10).cast("long")
    return F.when(F.pmod(h, F.lit(10000)) < train_bp, F.lit("train")).otherwise(F.lit("validation"))
