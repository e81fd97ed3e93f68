"""Inputs shared by the jobs: the restaurant catalog and the training rows.

Each job takes the folder that holds the source tables and builds these
lazily, so Catalyst sees one plan from the Parquet scans to the result and
prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import training as tr
from forkcast.sources import tables

# The catalog the similarity and factor-model jobs work on: Ontario restaurants.
STATE = "ON"
CATEGORY = "Restaurant"


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.restaurant_catalog(tables.business(spark, data_dir), STATE, CATEGORY)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-column training table, as a lazy DataFrame."""
    return tr.build_training_table(
        tables.review(spark, data_dir), catalog(spark, data_dir), tables.users(spark, data_dir)
    )


# Result SQL (DuckDB dialect) for the shared inputs, used by the tests as the
# common prefix of each query's result SQL. Views business, review, users,
# tip and preferences name the source tables.
RATING_SQL = """CASE WHEN regexp_full_match(trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                         '[+-]?[0-9]+([.][0-9]+)?')
     THEN TRY_CAST(regexp_extract(trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                  '^([+-]?[0-9]+)', 1) AS INTEGER) END"""

TRAINING_TABLE_SQL = f"""
WITH restaurants AS (
  SELECT business_id, categories, city, name, postal_code, review_count, stars
  FROM business WHERE contains(categories, 'Restaurant') AND state = 'ON'
), training AS (
  SELECT r.review_id, r.user_id, r.business_id,
         {RATING_SQL.format(col="r.stars")} AS stars_review,
         r.useful AS useful_final, r.funny AS funny_final, r.cool AS cool_final,
         b.categories, b.city, b.name, b.postal_code, b.review_count AS review_count_final, b.stars AS stars_business,
         u.review_count AS review_count_user, u.useful AS useful_user, u.funny AS funny_user, u.cool AS cool_user, u.fans
  FROM review r JOIN restaurants b ON r.business_id = b.business_id JOIN users u ON r.user_id = u.user_id
)
"""
