"""Keeping derived tables up to date as the review feed grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.feed import FACT_COLUMNS, latest_profiles, latest_versions
from forkcast.operators.history import earlier_ratings
from forkcast.operators.idcodes import append_codes, read_codes
from forkcast.operators.matrix import similarity_cells
from forkcast.operators.similarity import DECIMALS, best_candidates, nearest_items
from forkcast.operators.training import build_training_table
from forkcast.plans.inputs import TRAINING_TABLE_SQL, catalog
from forkcast.plans.models import TOP_N
from forkcast.plans.streams_sql import INCREMENTAL_TRAINING_UPSERT_SQL
from forkcast.sources import tables
from forkcast.sources.published import publish
from forkcast.sources.workspace import materialize, run_dir

LAST_RUN = dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc)
# The id dictionaries grow with what had arrived by these times, and at last with all reviews.
CODE_RUNS = (dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), None)


def changed_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items (``item``) whose cells (``item``, ``user``, ``value``) differ between two states of the ratings."""
    old, new = (cells.select("item", "user", F.col("value").alias(name)) for cells, name in ((before, "old"), (after, "new")))
    return old.join(new, ["item", "user"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("item").distinct()


def refresh_neighbors(lists: DataFrame, cells: DataFrame, changed: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The neighbour lists of :func:`nearest_items` for ``cells``, from earlier ``lists`` and what ``changed``.

    Lists are searched anew only for changed items and for items that had a changed one in their list: it may
    have moved away, and any item take its place. Every other list can only gain changed items, so it is
    compared with those alone. Returns the lists and the items that were searched anew (``item``).
    """
    lists = lists.select("query_item", "item", "distance")
    had_changed = lists.join(changed, "item", "left_semi").select(F.col("query_item").alias("item"))
    anew = materialize(changed.unionByName(had_changed).distinct())
    kept = lists.join(anew.select(F.col("item").alias("query_item")), "query_item", "left_anti")
    # A list shorter than k holds the whole catalog, so new items are all it can gain as well.
    others = kept.select(F.col("query_item").alias("item")).distinct()
    gained = nearest_items(cells, k, others, changed).select("query_item", "item", "distance")
    merged = kept.unionByName(gained).select(F.col("query_item").alias("a"), F.col("item").alias("b"), "distance")
    return nearest_items(cells, k, anew).unionByName(best_candidates(merged, k)), anew


def similar_items_incremental(spark: SparkSession, data_dir: str, last_run: dt.datetime = LAST_RUN, k: int = TOP_N) -> DataFrame:
    """The ten nearest restaurants of every restaurant, brought up to date from the lists of an earlier run.

    The earlier run saw the reviews that had arrived before ``last_run``. Readers who follow the published name
    ``similar-items`` see its lists until the refreshed ones are complete; the next run starts from those.
    """
    places, users = catalog(spark, data_dir), tables.users(spark, data_dir)
    rows = materialize(build_training_table(tables.review(spark, data_dir), places, users, carry=("ingested_at",)))
    before = materialize(similarity_cells(rows.where(F.col("ingested_at") < F.lit(last_run))))
    after = materialize(similarity_cells(rows))
    earlier = publish(spark, "similar-items", lambda out: nearest_items(before, k).write.parquet(out))

    changed = materialize(changed_items(before, after))
    lists, _ = refresh_neighbors(spark.read.parquet(earlier), after, changed, k)
    refreshed = publish(spark, "similar-items", lambda out: lists.write.parquet(out))
    marked = changed.select(F.col("item").alias("query_item"), F.lit(True).alias("changed"))
    return spark.read.parquet(refreshed).join(marked, "query_item", "left").select(
        F.col("query_item").alias("query_business_id"), "rank", F.col("item").alias("business_id"),
        F.round("distance", DECIMALS).alias("distance"), F.coalesce("changed", F.lit(False)).alias("vector_changed"),
    )


def stable_id_codes(spark: SparkSession, data_dir: str, runs: tuple[dt.datetime | None, ...] = CODE_RUNS) -> DataFrame:
    """Integer codes of places and reviewers, given in three runs over a growing feed and never changed.

    Models and tables that use a code stay valid when new places and reviewers come, unlike with ranks.
    """
    rows = build_training_table(tables.review(spark, data_dir), catalog(spark, data_dir), tables.users(spark, data_dir), carry=("ingested_at",))
    rows = materialize(rows.select("business_id", "user_id", "ingested_at"))
    path = run_dir(spark, "id-codes")
    for until in runs:
        seen = rows if until is None else rows.where(F.col("ingested_at") < F.lit(until))
        sides = {"item": "business_id", "user": "user_id"}
        append_codes(spark, path, {side: seen.select(F.col(column).alias("source_id")) for side, column in sides.items()})
    return read_codes(spark, path)


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current rating with what was known before it: earlier ratings of the place and by the reviewer.

    Models trained on these columns see nothing that was written at the same time or later.
    """
    latest, profiles = latest_versions(tables.review(spark, data_dir), FACT_COLUMNS), latest_profiles(tables.users(spark, data_dir))
    rows = build_training_table(latest, catalog(spark, data_dir), profiles, carry=("date",))
    rows = materialize(rows.select("review_id", "business_id", "user_id", "date", F.col("stars_review").alias("rating")))
    known = earlier_ratings(earlier_ratings(rows, "business_id", "place"), "user_id", "user")
    return known.select("review_id", "date", "rating", "place_ratings", "place_mean", "user_ratings", "user_mean")


# ---------------------------------------------------------------- result SQL (DuckDB)

RATING_HISTORY_FEATURES_SQL = f"""
WITH current_rows AS ({INCREMENTAL_TRAINING_UPSERT_SQL}),
dated AS (SELECT c.review_id, c.business_id, c.user_id, c.stars_review AS rating, r.date
          FROM current_rows c JOIN (SELECT review_id, arg_max(date, ingested_at) AS date FROM review GROUP BY 1) r USING (review_id))
SELECT review_id, date, rating,
       count(rating) OVER place AS place_ratings, avg(rating) OVER place AS place_mean,
       count(rating) OVER person AS user_ratings, avg(rating) OVER person AS user_mean
FROM dated
WINDOW place AS (PARTITION BY business_id ORDER BY date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       person AS (PARTITION BY user_id ORDER BY date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

_SEEN_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{side}' AS side, t.{column} AS source_id, min(r.ingested_at) AS first_seen "
    f"FROM training t JOIN review r ON r.review_id = t.review_id AND r.{column} = t.{column} GROUP BY t.{column}"
    for side, column in (("item", "business_id"), ("user", "user_id"))
)
STABLE_ID_CODES_SQL = TRAINING_TABLE_SQL + f"""
, seen AS ({_SEEN_IDS_SQL})
, runs AS (SELECT side, source_id, CASE WHEN first_seen < TIMESTAMP '2017-01-01' THEN 1
                                        WHEN first_seen < TIMESTAMP '2018-01-01' THEN 2 ELSE 3 END AS run FROM seen)
SELECT side, source_id, CAST(row_number() OVER (PARTITION BY side ORDER BY run, source_id) AS INTEGER) AS code, run FROM runs
"""
