"""Keeping the training table current from the arriving review feed.

Each arriving review version is joined to the (static) restaurant catalog and
to the latest reviewer profiles and appended to an entry log keyed by
(review_id, ingested_at): the full training row when it joins, a tombstone
when it does not. The current table is the newest entry per review_id that
is not a tombstone, i.e. an upsert by review_id that also deletes reviews
whose latest version no longer joins.

The log is append-only, so each micro-batch writes only its own rows and the
file sink commits them exactly once with the query's progress. Because the
table is a function of the set of entries (newest wins, equal entries are
identical), it is the same however the feed is cut into batches and whether
or not the job was restarted. ``compact`` materializes the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.operators.feed import latest_profiles
from forkcast.operators.joins import BROADCAST_ROW_LIMIT
from forkcast.operators.training import restaurant_catalog
from forkcast.sources.schemas import TRAINING_COLUMNS
from forkcast.sources.workspace import sub_path
from forkcast.streaming.feed import feed_stream, run_until_caught_up


def _static_side(df: DataFrame) -> DataFrame:
    """Broadcast a static lookup table when a count shows it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def training_entries(stream: DataFrame, business: DataFrame, users: DataFrame, state: str = "ON") -> DataFrame:
    """One entry per arriving version: training columns, ``ingested_at`` and ``present``."""
    places = restaurant_catalog(business, state).select(
        "business_id", "categories", "city", "name", "postal_code",
        F.col("review_count").alias("review_count_final"), F.col("stars").alias("stars_business"),
        F.lit(True).alias("_place"),
    )
    people = latest_profiles(users).select(
        "user_id",
        F.col("review_count").alias("review_count_user"),
        F.col("useful").alias("useful_user"),
        F.col("funny").alias("funny_user"),
        F.col("cool").alias("cool_user"),
        "fans",
        F.lit(True).alias("_user"),
    )
    versions = stream.select(
        "review_id", "user_id", "business_id", "ingested_at",
        parse_rating(F.col("stars")).alias("stars_review"),
        F.col("useful").alias("useful_final"), F.col("funny").alias("funny_final"), F.col("cool").alias("cool_final"),
    )
    joined = versions.join(_static_side(places), "business_id", "left").join(_static_side(people), "user_id", "left")
    present = F.col("_place").isNotNull() & F.col("_user").isNotNull()
    return joined.select(*TRAINING_COLUMNS, "ingested_at", present.alias("present"))


def upsert_training_stream(
    spark: SparkSession, source: str, business: DataFrame, users: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> str:
    """Run the upsert stream over what has arrived; returns the entry-log path."""
    entries = training_entries(feed_stream(spark, source, files_per_batch), business, users)
    log = sub_path(out_dir, "entries")
    writer = entries.writeStream.outputMode("append").format("parquet").option("path", log)
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return log


def current_table(entries: DataFrame) -> DataFrame:
    """The newest entry per review_id, without tombstones: the current training table."""
    newest = entries.groupBy("review_id").agg(
        F.max_by(F.struct(*TRAINING_COLUMNS, "present"), F.col("ingested_at")).alias("e")
    )
    return newest.where(F.col("e.present")).select(*[F.col(f"e.{c}").alias(c) for c in TRAINING_COLUMNS])


def compact(spark: SparkSession, log: str, table_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the current table from the entry log and return it.

    By default an existing ``table_path`` is an error; pass ``mode='overwrite'``
    to replace a snapshot this job wrote before.
    """
    current_table(spark.read.parquet(log)).write.mode(mode).parquet(table_path)
    return spark.read.parquet(table_path)
