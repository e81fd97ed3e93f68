"""Jobs that describe the catalog and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import matrix, profile
from forkcast.operators import training as tr
from forkcast.plans.inputs import CATEGORY, TRAINING_TABLE_SQL, catalog, training_rows
from forkcast.sources import tables
from forkcast.sources.schemas import TRAINING_COLUMNS


def restaurant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ontario restaurants with the seven columns the similarity jobs use."""
    return catalog(spark, data_dir)


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose categories mention Restaurant, per exact state, largest first."""
    places = tr.mentions_category(tables.business(spark, data_dir), CATEGORY)
    return profile.count_by_state(places)


def describe_catalog_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the restaurant catalog's stars and review_count."""
    return profile.describe_numeric(catalog(spark, data_dir), ["stars", "review_count"])


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training reviews per star rating."""
    return profile.rating_distribution(training_rows(spark, data_dir))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating over the training reviews."""
    return profile.global_mean_rating(training_rows(spark, data_dir))


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review rating of each restaurant in the training table."""
    return profile.item_mean_rating(training_rows(spark, data_dir))


def item_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of restaurants' mean ratings."""
    means = profile.item_mean_rating(training_rows(spark, data_dir))
    return profile.equal_width_histogram(means, "mean_rating", bins, "items")


def user_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training reviews per reviewer, most active first."""
    return profile.user_review_counts(training_rows(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Histogram of reviews per reviewer."""
    counts = (
        training_rows(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return profile.equal_width_histogram(counts, "reviews", bins, "users")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten training rows in a stable order."""
    return profile.preview_rows(training_rows(spark, data_dir), 10)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse item-by-user matrix in long form."""
    return matrix.rating_cells(training_rows(spark, data_dir))


def rating_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide matrix for the twenty most active reviewers."""
    return matrix.wide_matrix(training_rows(spark, data_dir), 20)


def duplicate_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-user pairs rated more than once."""
    return matrix.duplicate_rating_cells(training_rows(spark, data_dir))


def user_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs each reviewer would add to a reviewer-keyed self-join."""
    return matrix.user_pair_load(training_rows(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB)

RESTAURANT_CATALOG_SQL = TRAINING_TABLE_SQL + "SELECT * FROM restaurants"

COUNT_BY_STATE_SQL = """
SELECT state, places, CAST(row_number() OVER (ORDER BY places DESC, state) AS INTEGER) AS position
FROM (SELECT state, count(*) AS places FROM business
      WHERE contains(categories, 'Restaurant') AND state IS NOT NULL GROUP BY state)
"""

DESCRIBE_CATALOG_NUMERIC_SQL = TRAINING_TABLE_SQL + """
SELECT 'stars' AS column_name, count(stars) AS n, avg(stars) AS mean, stddev_samp(stars) AS stddev,
       min(stars) AS min, quantile_cont(stars, 0.25) AS q25, quantile_cont(stars, 0.5) AS q50,
       quantile_cont(stars, 0.75) AS q75, max(stars) AS max FROM restaurants
UNION ALL
SELECT 'review_count', count(review_count), avg(review_count), stddev_samp(review_count),
       min(review_count)::DOUBLE, quantile_cont(review_count, 0.25), quantile_cont(review_count, 0.5),
       quantile_cont(review_count, 0.75), max(review_count)::DOUBLE FROM restaurants
"""

RATING_DISTRIBUTION_SQL = TRAINING_TABLE_SQL + """
SELECT stars_review AS rating, count(user_id) AS reviews FROM training
WHERE stars_review IS NOT NULL GROUP BY stars_review
"""

GLOBAL_MEAN_RATING_SQL = TRAINING_TABLE_SQL + """
SELECT count(stars_review) AS ratings, round_even(avg(stars_review), 2) AS mean_rating,
       avg(stars_review) AS mean_exact FROM training
"""

ITEM_MEAN_RATING_SQL = TRAINING_TABLE_SQL + """
SELECT business_id, count(stars_review) AS ratings, avg(stars_review) AS mean_rating
FROM training GROUP BY business_id
"""

_HISTOGRAM_SQL = """
, vals AS ({values}), b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals
), counts AS (
  SELECT least(CAST(floor((x - lo) / ((hi - lo) / {bins})) AS INTEGER), {bins} - 1) AS bin, count(*) AS c
  FROM vals, b WHERE x IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / {bins}) AS bin_lo,
       lo + (g.bin + 1) * ((hi - lo) / {bins}) AS bin_hi, coalesce(c, 0) AS {name}
FROM (SELECT range AS bin FROM range({bins})) g CROSS JOIN b LEFT JOIN counts USING (bin)
WHERE b.lo IS NOT NULL
"""

ITEM_MEAN_HISTOGRAM_SQL = TRAINING_TABLE_SQL + _HISTOGRAM_SQL.format(
    values="SELECT avg(stars_review)::DOUBLE AS x FROM training GROUP BY business_id HAVING count(stars_review) > 0",
    bins=20,
    name="items",
)

USER_REVIEW_COUNTS_SQL = TRAINING_TABLE_SQL + """
SELECT user_id, count(*) AS reviews,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS position
FROM training GROUP BY user_id
"""

USER_ACTIVITY_HISTOGRAM_SQL = TRAINING_TABLE_SQL + _HISTOGRAM_SQL.format(
    values="SELECT count(*)::DOUBLE AS x FROM training GROUP BY user_id", bins=100, name="users"
)

_ALL_COLUMNS_ORDER = ", ".join(f"{c} NULLS FIRST" for c in TRAINING_COLUMNS)
PREVIEW_ROWS_SQL = TRAINING_TABLE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY {_ALL_COLUMNS_ORDER}) AS INTEGER) AS position, *
FROM (SELECT * FROM training ORDER BY {_ALL_COLUMNS_ORDER} LIMIT 10)
"""

RATING_MATRIX_SQL = TRAINING_TABLE_SQL + """
SELECT business_id, user_id, avg(stars_review) AS rating, count(*) AS reviews
FROM training WHERE stars_review IS NOT NULL GROUP BY business_id, user_id
"""

DUPLICATE_RATING_CELLS_SQL = TRAINING_TABLE_SQL + """
SELECT business_id, user_id, count(*) AS reviews, min(stars_review) AS min_rating,
       max(stars_review) AS max_rating, avg(stars_review) AS mean_rating
FROM training WHERE stars_review IS NOT NULL GROUP BY business_id, user_id HAVING count(*) >= 2
"""

USER_PAIR_LOAD_SQL = TRAINING_TABLE_SQL + """
, per_user AS (
  SELECT user_id, count(*) AS items, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pairs
  FROM (SELECT DISTINCT business_id, user_id FROM training WHERE stars_review IS NOT NULL) GROUP BY user_id
)
SELECT user_id, items, pairs,
       CASE WHEN sum(pairs) OVER () = 0 THEN 0.0 ELSE pairs / sum(pairs) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY pairs DESC, user_id) AS INTEGER) AS position
FROM per_user
"""

_WIDE_COLUMNS = ",\n       ".join(
    f"CASE WHEN {i} <= k THEN coalesce(max(c.rating) FILTER (WHERE c.slot = {i}), 0) END AS u{i:02d}"
    for i in range(1, 21)
)

RATING_MATRIX_WIDE_SQL = TRAINING_TABLE_SQL + f"""
, cells AS (SELECT business_id, user_id, avg(stars_review) AS rating FROM training
            WHERE stars_review IS NOT NULL GROUP BY business_id, user_id)
, chosen AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS slot
             FROM cells GROUP BY user_id QUALIFY slot <= 20)
, n AS (SELECT count(*) AS k FROM chosen)
, picked AS (SELECT business_id, slot, rating FROM cells JOIN chosen USING (user_id))
SELECT b.business_id,
       {_WIDE_COLUMNS}
FROM (SELECT DISTINCT business_id FROM cells) b CROSS JOIN n LEFT JOIN picked c USING (business_id)
GROUP BY b.business_id, k
"""
