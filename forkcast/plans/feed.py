"""Jobs over the raw review feed and reviewer profiles: cleanup, quality, skew, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import feed, sketches, trends
from forkcast.operators import training as tr
from forkcast.plans.inputs import RATING_SQL, catalog, training_rows
from forkcast.sources import tables
from forkcast.sources.workspace import run_dir, sub_path

# Weighting of reviews by age and usefulness.
HALF_LIFE_DAYS = 365.0
_MICROS_PER_DAY = 86_400_000_000


def review_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each review."""
    return feed.latest_versions(tables.review(spark, data_dir))


def users_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per reviewer, from the most recent export."""
    return feed.latest_profiles(tables.users(spark, data_dir))


def quarantine_reviews(
    spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists"
) -> tuple[str, str]:
    """Write passing review rows to a clean table and failing rows, with the reason, to a
    quarantine table. Every input row lands in exactly one of the two."""
    validated = feed.validate_reviews(
        tables.review(spark, data_dir), tables.business(spark, data_dir), tables.users(spark, data_dir)
    )
    clean_path, quarantine_path = sub_path(out_dir, "clean"), sub_path(out_dir, "quarantine")
    feed.clean_rows(validated).write.mode(mode).parquet(clean_path)
    feed.quarantine_rows(validated).write.mode(mode).parquet(quarantine_path)
    return clean_path, quarantine_path


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows that fail validation, with the first failing check."""
    _, quarantine_path = quarantine_reviews(spark, data_dir, run_dir(spark, "review-quarantine"))
    return spark.read.parquet(quarantine_path)


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and distinct reviews per validation outcome."""
    validated = feed.validate_reviews(
        tables.review(spark, data_dir), tables.business(spark, data_dir), tables.users(spark, data_dir)
    )
    return feed.quality_report(validated)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals and how many came more than a day after they were written."""
    return feed.late_arrival_report(tables.review(spark, data_dir))


def review_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent places and reviewers in the feed, with their share of rows."""
    return feed.key_skew(tables.review(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per place over the whole feed."""
    return sketches.approx_distinct_per_key(
        tables.review(spark, data_dir), "business_id", "user_id", "reviewers_est"
    )


def approx_item_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile rating per restaurant."""
    return sketches.approx_quantiles_per_key(
        training_rows(spark, data_dir), "business_id", "stars_review", {"median_est": 0.5, "p90_est": 0.9}
    ).select("business_id", F.col("median_est").cast("int"), F.col("p90_est").cast("int"))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quantiles of reviews per reviewer in the training table."""
    counts = (
        training_rows(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return sketches.approx_quantiles(counts, "reviews", [0.5, 0.9, 0.99, 0.999]).select(
        "p", F.col("value").cast("long")
    )


def weighted_item_ratings(spark: SparkSession, data_dir: str, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per restaurant: plain mean rating and a mean weighted by review age and usefulness.

    A review's weight halves every ``half_life_days`` of age, measured back
    from the newest review in the table (so the result does not depend on
    the clock), and grows with its usefulness votes as 1 + ln(1 + useful).
    Only the latest version of each review counts, joined to the restaurant
    catalog and reviewer profiles as the training table is.
    """
    rows = _latest_training_rows(spark, data_dir)
    newest = rows.agg(F.max(F.unix_micros("date")).alias("d")).first()["d"]
    rated = rows.where(F.col("stars_review").isNotNull())
    if newest is None:
        return spark.createDataFrame(
            [], "business_id string, reviews long, mean_rating double, weighted_rating double, weight_sum double"
        )
    age_days = (F.lit(newest) - F.unix_micros("date")) / F.lit(float(_MICROS_PER_DAY))
    recency = F.pow(F.lit(0.5), age_days / F.lit(half_life_days))
    usefulness = F.lit(1.0) + F.log1p(F.greatest(F.coalesce(F.col("useful_final"), F.lit(0)), F.lit(0)).cast("double"))
    weight = recency * usefulness
    return rated.withColumn("_w", weight).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars_review").alias("mean_rating"),
        (F.sum(F.col("_w") * F.col("stars_review")) / F.sum("_w")).alias("weighted_rating"),
        F.sum("_w").alias("weight_sum"),
    )



def _latest_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows built from the latest version of each review, with its writing date."""
    latest = feed.latest_versions(tables.review(spark, data_dir))
    # One profile per reviewer, or reviews of reviewers exported twice would count twice.
    profiles = feed.latest_profiles(tables.users(spark, data_dir))
    return tr.build_training_table(latest, catalog(spark, data_dir), profiles, carry=("date",))


def place_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant and UTC month of writing: reviews, rated reviews and mean rating."""
    return trends.monthly_ratings(_latest_training_rows(spark, data_dir))


def user_taste_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: long-run mean rating, mean over their last year of reviews, and the drift."""
    return trends.taste_drift(_latest_training_rows(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB)

REVIEW_LATEST_VERSION_SQL = """
SELECT DISTINCT * FROM review QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY review_id)
"""

USERS_LATEST_PROFILE_SQL = """
SELECT user_id, name, review_count, member_since, useful, funny, cool, fans, average_stars, elite FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_count DESC, member_since NULLS FIRST,
    name NULLS FIRST, useful NULLS FIRST, funny NULLS FIRST, cool NULLS FIRST, fans NULLS FIRST,
    average_stars NULLS FIRST, elite NULLS FIRST) = 1
"""

_VALIDATED_SQL = f"""
WITH checked AS (
  SELECT r.*, {RATING_SQL.format(col="r.stars")} AS rating,
         r.business_id IN (SELECT business_id FROM business) AS known_place,
         r.user_id IN (SELECT user_id FROM users) AS known_user
  FROM review r
), validated AS (
  SELECT *, CASE WHEN business_id IS NULL THEN 'null_business_id'
                 WHEN user_id IS NULL THEN 'null_user_id'
                 WHEN rating IS NULL THEN 'bad_stars'
                 WHEN rating NOT BETWEEN 1 AND 5 THEN 'stars_out_of_range'
                 WHEN NOT known_place THEN 'unknown_business'
                 WHEN NOT known_user THEN 'unknown_user' END AS reason
  FROM checked
)
"""

REVIEW_QUARANTINE_SQL = _VALIDATED_SQL + """
SELECT review_id, ingested_at, business_id, user_id, stars, reason FROM validated WHERE reason IS NOT NULL
"""

REVIEW_QUALITY_REPORT_SQL = _VALIDATED_SQL + """
SELECT o.reason, coalesce(rows, 0) AS rows, coalesce(distinct_reviews, 0) AS distinct_reviews
FROM (VALUES ('null_business_id'), ('null_user_id'), ('bad_stars'), ('stars_out_of_range'),
             ('unknown_business'), ('unknown_user'), ('valid')) o(reason)
LEFT JOIN (SELECT coalesce(reason, 'valid') AS reason, count(*) AS rows, count(DISTINCT review_id) AS distinct_reviews
           FROM validated GROUP BY 1) c USING (reason)
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER))::DATE AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(date) > 86400000000) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(date)) / 3600000000.0 AS max_lag_hours
FROM review GROUP BY 1
"""

REVIEW_KEY_SKEW_SQL = """
WITH total AS (SELECT count(*) AS n FROM review), counts AS (
  SELECT 'business_id' AS column_name, business_id AS value, count(*) AS rows FROM review
  WHERE business_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'user_id', user_id, count(*) FROM review WHERE user_id IS NOT NULL GROUP BY 2
)
SELECT column_name, value, rows, rows / n AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS position
FROM counts, total QUALIFY position <= 20
"""

_LATEST_TRAINING_SQL = f"""
WITH latest AS (SELECT DISTINCT * FROM review QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY review_id))
, restaurants AS (SELECT * FROM business WHERE contains(categories, 'Restaurant') AND state = 'ON')
, rows AS (
  SELECT r.user_id, r.business_id, r.date, {RATING_SQL.format(col="r.stars")} AS stars_review
  FROM latest r JOIN restaurants b ON r.business_id = b.business_id JOIN (SELECT DISTINCT user_id FROM users) u ON r.user_id = u.user_id
)
"""

PLACE_MONTHLY_RATINGS_SQL = _LATEST_TRAINING_SQL + """
SELECT business_id,
       date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(date) / 86400000000) AS INTEGER))::DATE AS month,
       count(*) AS reviews, count(stars_review) AS ratings, avg(stars_review) AS mean_rating
FROM rows GROUP BY 1, 2
"""

USER_TASTE_DRIFT_SQL = _LATEST_TRAINING_SQL + """
, rated AS (SELECT user_id, stars_review, epoch_us(date) AS written_us FROM rows WHERE stars_review IS NOT NULL)
, overall AS (SELECT user_id, count(*) AS ratings, avg(stars_review) AS mean_rating, max(written_us) AS newest
              FROM rated GROUP BY user_id)
, recent AS (SELECT r.user_id, count(*) AS recent_ratings, avg(r.stars_review) AS recent_mean_rating
             FROM rated r JOIN overall o USING (user_id) WHERE r.written_us > o.newest - 365 * 86400000000
             GROUP BY r.user_id)
SELECT user_id, ratings, mean_rating, recent_ratings, recent_mean_rating, recent_mean_rating - mean_rating AS drift
FROM overall JOIN recent USING (user_id)
"""
