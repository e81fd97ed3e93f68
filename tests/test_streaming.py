"""Streaming jobs over a feed cut into arrival-ordered files, stopped and restarted.

The final results must equal the batch answer over the whole table, whatever the
batching, and a restart must neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from forkcast.plans import streams_sql
from forkcast.sources import tables
from forkcast.streaming import feed as fs
from forkcast.streaming import upsert
from forkcast.streaming.waiting import join_late_profiles
from tests.conftest import assert_same_rows, data_dir

N_FILES = 4


@pytest.fixture(scope="module")
def feed_files(tmp_path_factory):
    """The sf0.01 review table in file order, cut into N_FILES files (oldest first)."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "review.parquet"))
    folder = tmp_path_factory.mktemp("feed-parts")
    step = -(-table.num_rows // N_FILES)
    paths = []
    for i in range(N_FILES):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


def _arrive(paths, feed_dir):
    feed_dir.mkdir(exist_ok=True)
    for p in paths:
        target = feed_dir / p.name
        target.write_bytes(p.read_bytes())
        os.utime(target, (os.path.getmtime(p),) * 2)


def test_dedup_survives_a_restart(spark, feed_files, duck_sf001, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "job")
    _arrive(feed_files[:2], feed)
    fs.deduplicate_feed(spark, str(feed), out)
    _arrive(feed_files[2:], feed)
    table = fs.deduplicate_feed(spark, str(feed), out)
    assert_same_rows(spark.read.parquet(table).select(*fs.REVIEW_COLUMNS), duck_sf001, streams_sql.REVIEW_STREAM_DEDUP_SQL)


def test_item_stats_survive_a_restart(spark, feed_files, duck_sf001, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "job")
    _arrive(feed_files[:3], feed)
    fs.item_stats_changes(spark, str(feed), out)
    _arrive(feed_files[3:], feed)
    changes = fs.item_stats_changes(spark, str(feed), out)
    stats = fs.item_stats_from_changes(spark.read.parquet(changes))
    assert_same_rows(stats, duck_sf001, streams_sql.REVIEW_STREAM_ITEM_STATS_SQL)


def test_daily_counts_survive_a_restart(spark, feed_files, duck_sf001, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "job")
    _arrive(feed_files[:1], feed)
    fs.daily_counts(spark, str(feed), out)
    _arrive(feed_files[1:], feed)
    result = fs.read_latest_snapshot(spark, fs.daily_counts(spark, str(feed), out))
    assert_same_rows(result, duck_sf001, streams_sql.REVIEW_STREAM_DAILY_COUNTS_SQL)


def test_upsert_is_independent_of_batching_and_restarts(spark, feed_files, duck_sf001, tmp_path):
    sf = data_dir("sf0.01")
    business, users = tables.business(spark, sf), tables.users(spark, sf)
    feed, out = tmp_path / "feed", str(tmp_path / "job")
    _arrive(feed_files[:2], feed)
    upsert.upsert_training_stream(spark, str(feed), business, users, out, files_per_batch=1)
    _arrive(feed_files[2:], feed)
    log = upsert.upsert_training_stream(spark, str(feed), business, users, out, files_per_batch=1)
    table = upsert.compact(spark, log, str(tmp_path / "table"))
    assert_same_rows(table, duck_sf001, streams_sql.INCREMENTAL_TRAINING_UPSERT_SQL)


def test_late_drop_closes_days_once(spark, duck_sf001, tmp_path):
    # Rows older than the previous batch's watermark are dropped, so use many small batches.
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "review.parquet"))
    feed, out = tmp_path / "feed", str(tmp_path / "job")
    feed.mkdir()
    step = -(-table.num_rows // 20)
    for i in range(20):
        path = feed / f"part-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    days = spark.read.parquet(fs.late_drop_daily_counts(spark, str(feed), out, files_per_batch=1)).collect()
    assert len({r.day for r in days}) == len(days) > 0
    assert all(r.ratings <= r.deliveries for r in days)
    full = dict(
        duck_sf001.execute(
            "SELECT DATE '1970-01-01' + CAST(floor(epoch_us(date) / 86400000000) AS INTEGER), count(*) "
            "FROM review GROUP BY 1"
        ).fetchall()
    )
    assert all(r.deliveries <= full[r.day] for r in days)
    # Rows written well before the newest date already seen arrive too late and are dropped.
    assert sum(r.deliveries for r in days) < sum(full[r.day] for r in days)


def test_dedup_does_not_depend_on_arrival_order(spark, tmp_path):
    """The odd feed delivers versions out of ingested_at order across files."""
    table = pq.read_table(os.path.join(data_dir("odd"), "review.parquet"))
    parts, feed = tmp_path / "parts", tmp_path / "feed"
    parts.mkdir()
    step = -(-table.num_rows // N_FILES)
    paths = []
    for i in range(N_FILES):
        path = parts / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    out = str(tmp_path / "job")
    _arrive(paths[:2], feed)
    fs.deduplicate_feed(spark, str(feed), out)
    _arrive(paths[2:], feed)
    result = spark.read.parquet(fs.deduplicate_feed(spark, str(feed), out)).select(*fs.REVIEW_COLUMNS)
    from tests.conftest import duck_views

    assert_same_rows(result, duck_views(data_dir("odd")), streams_sql.REVIEW_STREAM_DEDUP_SQL)


def test_reviews_wait_for_their_place_and_reviewer(spark, feed_files, duck_sf001, tmp_path):
    feeds = {name: tmp_path / name for name in ("review", "business", "users")}
    for folder in feeds.values():
        folder.mkdir()
    profiles = {name: pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet")) for name in ("business", "users")}
    run = lambda: join_late_profiles(spark, *map(str, feeds.values()), str(tmp_path / "job"))

    def half(name, part):
        middle = profiles[name].num_rows // 2
        pq.write_table(profiles[name].slice(part * middle, None if part else middle), feeds[name] / f"{part}.parquet")

    _arrive(feed_files[:2], feeds["review"])
    half("business", 0)
    assert spark.read.schema("review_id string").parquet(run()).count() == 0  # no reviewer is known yet
    half("users", 0)
    before = spark.read.parquet(run()).count()
    _arrive(feed_files[2:], feeds["review"])
    half("users", 1)
    half("business", 1)
    joined = spark.read.parquet(run())
    assert 0 < before < joined.count()
    assert_same_rows(joined, duck_sf001, streams_sql.REVIEW_STREAM_LATE_PROFILES_SQL)
