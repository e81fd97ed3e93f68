"""Reviews that wait for their place and their reviewer, when the three feeds arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.sources.schemas import TABLE_SCHEMAS
from forkcast.sources.workspace import sub_path
from forkcast.streaming.feed import deduplicated, feed_stream, run_until_caught_up

# A place or reviewer is kept in this many copies, and its reviews are dealt out among them.
COPIES = 16
JOINED_COLUMNS = ["review_id", "ingested_at", "user_id", "business_id", "rating", "place_name", "city", "member_since"]


def _in_copies(profiles: DataFrame, copies: int) -> DataFrame:
    return profiles.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def joined_reviews(reviews: DataFrame, places: DataFrame, users: DataFrame, copies: int = COPIES) -> DataFrame:
    """Each review version with its place and reviewer, once all three have arrived.

    The arguments are streams of the source tables. What has no partner yet stays in the state store, with
    the few columns that are needed later and without a time limit. Reviews without an id of a place or
    reviewer match nothing and are not kept. A repeated review or profile joins again, and is dropped then.
    The reviews of one place are spread over ``copies`` keys, so no task holds all reviews of a popular one.
    """
    waiting = reviews.where("business_id IS NOT NULL AND user_id IS NOT NULL").select(
        "review_id", "ingested_at", "user_id", "business_id", parse_rating(F.col("stars")).alias("rating"),
        F.pmod(F.xxhash64("review_id"), F.lit(copies)).cast("int").alias("copy"),
    )
    places = _in_copies(places.select("business_id", F.col("name").alias("place_name"), "city"), copies)
    users = _in_copies(users.select("user_id", "member_since"), copies)
    joined = waiting.join(places, ["business_id", "copy"]).join(users, ["user_id", "copy"])
    return deduplicated(joined).select(*JOINED_COLUMNS)


def join_late_profiles(
    spark: SparkSession, review: str, business: str, users: str, out_dir: str, files_per_batch: int | None = None
) -> str:
    """Join what has arrived at the three locations so far; returns the folder of joined reviews.

    Called again with the same ``out_dir``, it goes on with what came since, and reviews still waiting then
    find profiles that arrived in between.
    """
    sources = {"review": review, "business": business, "users": users}
    streams = [feed_stream(spark, path, files_per_batch, TABLE_SCHEMAS[name]) for name, path in sources.items()]
    table = sub_path(out_dir, "joined")
    writer = joined_reviews(*streams).writeStream.format("parquet").option("path", table)
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return table
