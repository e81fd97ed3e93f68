"""Rating trends over time: per place and month, and per reviewer (taste drift)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.timeparts import utc_month
from forkcast.operators.joins import join_profile

_MICROS_PER_DAY = 86_400_000_000


def monthly_ratings(rows: DataFrame) -> DataFrame:
    """Per (business_id, UTC month of ``date``): reviews, rated reviews and their mean rating."""
    return rows.where(F.col("business_id").isNotNull()).groupBy(
        "business_id", utc_month(F.col("date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars_review").alias("ratings"),
        F.avg("stars_review").alias("mean_rating"),
    )


def taste_drift(rows: DataFrame, window_days: int = 365) -> DataFrame:
    """Per reviewer: long-run mean rating next to the mean over their last ``window_days``.

    The window ends at the reviewer's own newest review. Two aggregations and
    a join replace a window partitioned by reviewer, so a reviewer with a
    huge share of the rows is combined map-side instead of sorted in one task.
    """
    rated = rows.where(F.col("user_id").isNotNull() & F.col("stars_review").isNotNull()).select(
        "user_id", "stars_review", F.unix_micros("date").alias("_at")
    )
    overall = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("stars_review").alias("mean_rating"),
        F.max("_at").alias("_newest"),
    )
    recent = (
        join_profile(rated, overall.select("user_id", "_newest"), "user_id", salt_from=["_at", "stars_review"])
        .where(F.col("_at") > F.col("_newest") - F.lit(window_days * _MICROS_PER_DAY))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_ratings"), F.avg("stars_review").alias("recent_mean_rating"))
    )
    return overall.join(recent, "user_id").select(
        "user_id",
        "ratings",
        "mean_rating",
        "recent_ratings",
        "recent_mean_rating",
        (F.col("recent_mean_rating") - F.col("mean_rating")).alias("drift"),
    )
