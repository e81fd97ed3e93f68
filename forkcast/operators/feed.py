"""Cleaning the review feed and reviewer profiles before they reach training data.

The feed holds exact re-deliveries and edits of a review (same ``review_id``,
later ``ingested_at``); reviewer profiles are sometimes exported twice. The
reductions below are aggregations keyed by id with map-side combining, so
repeats collapse before the shuffle and no window has to hold a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.functions.timeparts import MICROS_PER_HOUR, micros_between, utc_month
from forkcast.operators.joins import join_profile

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "ingested_at"]
FACT_COLUMNS = [c for c in REVIEW_COLUMNS if c not in ("text", "ingested_at")]
# Profiles tied on review_count are compared by these columns, in this order.
PROFILE_TIE_BREAK = ["member_since", "name", "useful", "funny", "cool", "fans", "average_stars", "elite"]
USER_COLUMNS = ["user_id", "name", "review_count", "member_since", "useful", "funny", "cool", "fans", "average_stars", "elite"]

# Validation outcomes in the order they are checked; 'valid' passes every check.
REASONS = ["null_business_id", "null_user_id", "bad_stars", "stars_out_of_range", "unknown_business", "unknown_user"]
OUTCOMES = REASONS + ["valid"]
LATE_AFTER_MICROS = 24 * MICROS_PER_HOUR


def latest_versions(review: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """One row per review_id: the delivery with the greatest ingested_at.

    Rows equal in (review_id, ingested_at) are identical, so there is never a
    tie to break. File order plays no part. All ``columns`` are shuffled, whether
    they are read later or not, so jobs that need no texts should leave them out.
    """
    latest = review.groupBy("review_id").agg(
        F.max_by(F.struct(*columns), F.col("ingested_at")).alias("row")
    )
    return latest.select("row.*")


def latest_profiles(users: DataFrame) -> DataFrame:
    """One row per user_id: the export with the largest review_count.

    Ties go to the row first in ascending order of ``PROFILE_TIE_BREAK``
    (NULLs first), taken as the minimum of a struct led by the negated count.
    """
    best = users.groupBy("user_id").agg(
        F.min(F.struct((-F.col("review_count")).alias("_neg_count"), *PROFILE_TIE_BREAK, "review_count")).alias("row")
    )
    return best.select("user_id", *[F.col(f"row.{c}").alias(c) for c in USER_COLUMNS if c != "user_id"])


def validate_reviews(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Every review row with ``rating`` and ``reason`` (NULL when the row is valid).

    Checks run in the order of ``REASONS`` and the first failure wins. Known
    ids come from distinct id lists joined with size-checked plans.
    """
    known_places = business.select("business_id").where(F.col("business_id").isNotNull()).distinct().withColumn(
        "_known_place", F.lit(True)
    )
    known_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn(
        "_known_user", F.lit(True)
    )
    rows = review.withColumn("rating", parse_rating(F.col("stars")))
    rows = join_profile(rows, known_places, "business_id", how="left", salt_from=["review_id", "ingested_at"])
    rows = join_profile(rows, known_users, "user_id", how="left", salt_from=["review_id", "ingested_at"])
    reason = (
        F.when(F.col("business_id").isNull(), F.lit("null_business_id"))
        .when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("rating").isNull(), F.lit("bad_stars"))
        .when(~F.col("rating").between(1, 5), F.lit("stars_out_of_range"))
        .when(F.col("_known_place").isNull(), F.lit("unknown_business"))
        .when(F.col("_known_user").isNull(), F.lit("unknown_user"))
    )
    return rows.withColumn("reason", reason).drop("_known_place", "_known_user")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(
        "review_id", "ingested_at", "business_id", "user_id", "stars", "reason"
    )


def clean_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def quality_report(validated: DataFrame) -> DataFrame:
    """Rows and distinct reviews per outcome; all seven outcomes always appear."""
    counts = (
        validated.withColumn("reason", F.coalesce(F.col("reason"), F.lit("valid")))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("review_id").alias("distinct_reviews"))
    )
    outcomes = validated.sparkSession.createDataFrame([(r,) for r in OUTCOMES], "reason string")
    return outcomes.join(F.broadcast(counts), "reason", "left").select(
        "reason",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("distinct_reviews"), F.lit(0)).cast("long").alias("distinct_reviews"),
    )


def late_arrival_report(review: DataFrame) -> DataFrame:
    """Per UTC month of arrival: rows, rows more than a day late, and the largest lag in hours."""
    lag = micros_between(F.col("ingested_at"), F.col("date"))
    return review.groupBy(utc_month(F.col("ingested_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > LATE_AFTER_MICROS, True)).alias("late_rows"),
        (F.max(lag) / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
    )


def key_skew(review: DataFrame, columns: tuple[str, ...] = ("business_id", "user_id"), top: int = 20) -> DataFrame:
    """The ``top`` most frequent values of each key column with their share of all rows.

    Counting is a partial aggregation; the top rows come from a bounded top-n,
    not a sort of all keys.
    """
    total = review.count()
    parts = []
    for c in columns:
        counts = review.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        top_rows = counts.orderBy(F.desc("rows"), F.asc("value")).limit(top)
        parts.append(top_rows.select(F.lit(c).alias("column_name"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value")))
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return out.select("column_name", "value", "rows", share.alias("share"), order.cast("int").alias("position"))
