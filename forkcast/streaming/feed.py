"""Structured Streaming over the review feed.

Every job reads the feed as a file stream with a declared schema, keeps its
progress (and any operator state) in a checkpoint folder, and writes through
a sink that commits each micro-batch exactly once, so a job stopped at any
point and started again with the same folders neither loses nor repeats rows.
``trigger(availableNow=True)`` processes what is there in bounded batches and
stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkcast.functions.ratings import parse_rating
from forkcast.functions.timeparts import utc_day
from forkcast.sources.schemas import REVIEW
from forkcast.sources.workspace import sub_path

REVIEW_COLUMNS = [f.name for f in REVIEW.fields]
LATE_DROP_DELAY = "1 day"
BATCH_BYTES = 64 << 30


def feed_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, schema: StructType = REVIEW
) -> DataFrame:
    """The review feed (or a table of another ``schema``) as a stream: a folder of Parquet files, or one file.

    Files are taken in order of modification time (arrival order for a
    landing folder). A micro-batch takes files up to ``BATCH_BYTES``, enough work
    for a whole cluster, or a fixed number of ``files_per_batch``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    if "://" not in source and os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each (review_id, ingested_at) once; a repeat is dropped however late it comes.

    Deliveries are not promised to arrive in ``ingested_at`` order, so no
    watermark may expire the dedup state: the state holds one key per
    delivered version, spread over the shuffle partitions of the state store
    (use the RocksDB state store provider when it outgrows executor memory).
    """
    return stream.dropDuplicates(["review_id", "ingested_at"])


# ---------------------------------------------------------------- deliveries, exactly once


def deduplicate_feed(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Stream the feed into a Parquet table holding each delivered version once."""
    table = sub_path(out_dir, "versions")
    writer = deduplicated(feed_stream(spark, source, files_per_batch)).writeStream.format("parquet").option("path", table)
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return table


# ---------------------------------------------------------------- daily counts


def _rating_stats(rating: F.Column) -> list:
    return [
        F.count(F.lit(1)).alias("deliveries"),
        F.count(rating).alias("ratings"),
        F.avg(rating).alias("mean_rating"),
    ]


def _write_snapshot(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result; a replayed batch rewrites its own partition.
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return write


def read_latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    snapshots = spark.read.parquet(out)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def daily_counts(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Per UTC day of ``date``: distinct deliveries, rated ones and the mean rating.

    Late rows count whatever their delay, so the per-day state is kept for
    every day (a bounded number: one row per calendar day).
    """
    rating = parse_rating(F.col("stars"))
    counts = (
        deduplicated(feed_stream(spark, source, files_per_batch))
        .withColumn("rating", rating)
        .groupBy(utc_day(F.col("date")).alias("day"))
        .agg(*_rating_stats(F.col("rating")))
    )
    out = sub_path(out_dir, "daily")
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_snapshot(out))
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return out


def late_drop_daily_counts(
    spark: SparkSession, source: str, out_dir: str, delay: str = LATE_DROP_DELAY, files_per_batch: int | None = None
) -> str:
    """Daily counts by ``date`` that close each day once the watermark passes it.

    Rows arriving after their day closed are dropped; each closed day is
    appended exactly once and never revised.
    """
    stream = feed_stream(spark, source, files_per_batch).withWatermark("date", delay)
    rating = parse_rating(F.col("stars"))
    windows = stream.withColumn("rating", rating).groupBy(F.window("date", "1 day")).agg(
        *_rating_stats(F.col("rating"))
    )
    days = windows.select(
        utc_day(F.col("window.start")).alias("day"), "deliveries", "ratings", "mean_rating"
    )
    table = sub_path(out_dir, "closed_days")
    writer = days.writeStream.outputMode("append").format("parquet").option("path", table)
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return table


# ---------------------------------------------------------------- per-place stats over latest versions


def append_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch rewrites only its own partition, so the log gets each batch once.
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return write


def item_stats_changes(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Stream the feed through keyed state holding each review's latest version.

    A streaming aggregation per review_id keeps the maximum of (version time,
    place, rating) in Spark's state store, so a newer version replaces an
    older one whatever the arrival order, and each micro-batch appends the
    latest versions of the reviews it touched to a log. Reading the log keeps
    the newest entry per review, so a review that moved to another place
    leaves the old place's statistics.
    """
    versions = feed_stream(spark, source, files_per_batch).select(
        "review_id",
        F.struct(
            F.unix_micros("ingested_at").alias("version_at"),
            F.col("business_id"),
            parse_rating(F.col("stars")).alias("rating"),
        ).alias("v"),
    )
    latest = versions.groupBy("review_id").agg(F.max("v").alias("v")).select(
        "review_id", "v.version_at", "v.business_id", "v.rating"
    )
    table = sub_path(out_dir, "latest_log")
    writer = latest.writeStream.outputMode("update").foreachBatch(append_batch(table))
    run_until_caught_up(writer, sub_path(out_dir, "checkpoint"))
    return table


def item_stats_from_changes(log: DataFrame) -> DataFrame:
    """Per place: latest versions counted, rated ones, mean rating and newest version time."""
    newest = log.groupBy("review_id").agg(F.max(F.struct("version_at", "business_id", "rating")).alias("v"))
    present = newest.select("v.version_at", "v.business_id", "v.rating")
    return present.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.timestamp_micros(F.max("version_at")).alias("last_ingested_at"),
    )
