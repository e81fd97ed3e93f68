"""Streaming jobs over the review feed, run until they have caught up with the input.

Each call uses a fresh job folder below the session's checkpoint root for its
progress, state and output; passing the same folder again resumes a stopped
job where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources import tables
from forkcast.sources.workspace import run_dir, sub_path
from forkcast.streaming import feed as fs
from forkcast.streaming import upsert
from forkcast.streaming.waiting import join_late_profiles


def review_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered review version exactly once, from the feed read as a stream."""
    path = fs.deduplicate_feed(spark, tables.table_path(data_dir, "review"), run_dir(spark, "review-dedup"))
    return spark.read.parquet(path).select(*fs.REVIEW_COLUMNS)


def review_stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-place review count and mean rating over the latest version of each review."""
    path = fs.item_stats_changes(spark, tables.table_path(data_dir, "review"), run_dir(spark, "item-stats"))
    return fs.item_stats_from_changes(spark.read.parquet(path))


def review_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery counts and mean rating by the day reviews were written, late rows included."""
    path = fs.daily_counts(spark, tables.table_path(data_dir, "review"), run_dir(spark, "daily-counts"))
    return fs.read_latest_snapshot(spark, path)


def review_stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts closed by a one-day watermark on the writing date; later rows are dropped."""
    path = fs.late_drop_daily_counts(spark, tables.table_path(data_dir, "review"), run_dir(spark, "late-drop"))
    return spark.read.parquet(path)


def incremental_training_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table kept current from the arriving feed, upserted by review_id."""
    out = run_dir(spark, "training-upsert")
    log = upsert.upsert_training_stream(
        spark,
        tables.table_path(data_dir, "review"),
        tables.business(spark, data_dir),
        tables.users(spark, data_dir),
        out,
    )
    return upsert.compact(spark, log, sub_path(out, "table"))


def review_stream_late_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving reviews with their place and reviewer, each held until both have arrived."""
    feeds = [tables.table_path(data_dir, name) for name in ("review", "business", "users")]
    return spark.read.parquet(join_late_profiles(spark, *feeds, run_dir(spark, "late-profiles")))
