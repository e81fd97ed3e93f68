"""Jobs that write the training table and turn it into factorization input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating
from forkcast.operators import encode as enc
from forkcast.operators.ranking import key_codes
from forkcast.plans.inputs import RATING_SQL, TRAINING_TABLE_SQL, training_rows
from forkcast.sources import files, tables
from forkcast.sources.published import publish
from forkcast.sources.schemas import TRAINING, TRAINING_COLUMNS
from forkcast.sources.workspace import materialize, run_dir, sub_path


def write_training_csv(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Build the training table and write it as CSV with a header (no index column).

    ``out_dir`` is a folder the calling job made for this run, so the CSV
    replaces only output of the same run.
    """
    path = sub_path(out_dir, "training_csv")
    files.write_csv(training_rows(spark, data_dir), path, mode="overwrite")
    return path


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV and return it as read back with its declared types.

    Readers who follow the published name ``training-table`` get this version from now on.
    """
    path = publish(spark, "training-table", lambda out: files.write_csv(training_rows(spark, data_dir), out))
    return files.read_csv_typed(spark, path, TRAINING)


def training_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training CSV read back with every column as text, as the factor-model job gets it."""
    path = write_training_csv(spark, data_dir, run_dir(spark, "training"))
    return files.read_csv_text(spark, path, TRAINING_COLUMNS)


def encode_from_csv(
    spark: SparkSession, data_dir: str, dense: bool = False, keep_dictionaries: bool = True
) -> tuple[enc.Encoded, str]:
    """Write the training CSV, read it back as text and encode it.

    With ``keep_dictionaries`` the encoded ratings and both id dictionaries
    are written together under one job folder, so a model fitted on the codes
    can always be traced back to the original ids; otherwise the encoded
    ratings are only checkpointed for the rest of the job.
    """
    out = run_dir(spark, "encoded")
    # Parsed once: the boundary sample, the dictionary size checks and the encoding all read it.
    text = materialize(files.read_csv_text(spark, write_training_csv(spark, data_dir, out), TRAINING_COLUMNS))
    encoded = enc.encode_ratings(text, dense=dense)
    if not keep_dictionaries:
        return enc.Encoded(materialize(encoded.ratings), encoded.item_ids, encoded.user_ids), out
    encoded.ratings.write.mode("overwrite").parquet(sub_path(out, "ratings"))
    encoded.item_ids.write.mode("overwrite").parquet(sub_path(out, "item_ids"))
    encoded.user_ids.write.mode("overwrite").parquet(sub_path(out, "user_ids"))
    saved = enc.Encoded(
        spark.read.parquet(sub_path(out, "ratings")),
        spark.read.parquet(sub_path(out, "item_ids")),
        spark.read.parquet(sub_path(out, "user_ids")),
    )
    return saved, out


def encoded_ratings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> enc.Encoded:
    """Encoded ratings from the training table (no file round trip).

    The training rows and the encoded rows are each computed once into the
    checkpoint folder, because the dictionaries, size checks and model fits
    all read them again.
    """
    training = materialize(training_rows(spark, data_dir))
    encoded = enc.encode_ratings(training, keep=keep)
    return enc.Encoded(materialize(encoded.ratings), encoded.item_ids, encoded.user_ids)


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer item, user and rating columns from the training CSV read as text."""
    return encode_from_csv(spark, data_dir)[0].ratings


def dense_encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``encode_ratings`` with gap-free codes (SQL ``dense_rank``)."""
    return enc.encode_ratings(training_rows(spark, data_dir), dense=True).ratings


def rank_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary from place id to its code in the encoded ratings."""
    return _id_dictionary(spark, data_dir, "business_id")


def rank_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary from reviewer id to its code in the encoded ratings."""
    return _id_dictionary(spark, data_dir, "user_id")


def _id_dictionary(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Codes of one id column, without encoding the ratings."""
    ids = materialize(training_rows(spark, data_dir).select(key))
    return key_codes(ids, key).select(key, F.col("rank_code").alias(f"{key}_int"), "rows")


def cast_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's typed star text next to its integer rating."""
    return tables.review(spark, data_dir).select(
        "review_id", "ingested_at", "stars", parse_rating(F.col("stars")).alias("rating")
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows with a missing rating, item or user."""
    return enc.null_audit(encoded_ratings(spark, data_dir).ratings)


def next_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code a newly added user receives."""
    return enc.next_user_id(encoded_ratings(spark, data_dir).ratings)


def item_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct item codes with their names."""
    return enc.item_name_dictionary(encoded_ratings(spark, data_dir).ratings)


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with its side of the reproducible 80/20 split."""
    return training_rows(spark, data_dir).select(
        "review_id", "user_id", "business_id", "stars_review", enc.split_side(F.col("review_id")).alias("side")
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

BUILD_TRAINING_TABLE_SQL = TRAINING_TABLE_SQL + "SELECT * FROM training"

TRAINING_CSV_ROUNDTRIP_SQL = TRAINING_TABLE_SQL + """
SELECT review_id, user_id, business_id, CAST(stars_review AS VARCHAR) AS stars_review,
       CAST(useful_final AS VARCHAR) AS useful_final, CAST(funny_final AS VARCHAR) AS funny_final,
       CAST(cool_final AS VARCHAR) AS cool_final, categories, city, name, postal_code,
       CAST(review_count_final AS VARCHAR) AS review_count_final, CAST(stars_business AS VARCHAR) AS stars_business,
       CAST(review_count_user AS VARCHAR) AS review_count_user, CAST(useful_user AS VARCHAR) AS useful_user,
       CAST(funny_user AS VARCHAR) AS funny_user, CAST(cool_user AS VARCHAR) AS cool_user,
       CAST(fans AS VARCHAR) AS fans
FROM training
"""

_CODES_SQL = """
, coded AS (
  SELECT CAST({fn}() OVER (ORDER BY business_id) AS INTEGER) AS business_id_int,
         CAST({fn}() OVER (ORDER BY user_id) AS INTEGER) AS user_id_int,
         stars_review AS stars_review_int, name, business_id, user_id, review_id
  FROM training
)
"""

ENCODE_RATINGS_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT business_id_int, user_id_int, stars_review_int, name FROM coded
"""

DENSE_ENCODE_RATINGS_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="dense_rank") + """
SELECT business_id_int, user_id_int, stars_review_int, name FROM coded
"""

RANK_ITEM_IDS_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT business_id, min(business_id_int) AS business_id_int, count(*) AS rows FROM coded GROUP BY business_id
"""

RANK_USER_IDS_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT user_id, min(user_id_int) AS user_id_int, count(*) AS rows FROM coded GROUP BY user_id
"""

NULL_AUDIT_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT business_id_int, user_id_int, stars_review_int, name FROM coded
WHERE stars_review_int IS NULL OR business_id_int IS NULL OR user_id_int IS NULL
"""

NEXT_USER_ID_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT CAST(coalesce(max(user_id_int), 0) + 1 AS INTEGER) AS next_user_id FROM coded
"""

ITEM_NAME_DICTIONARY_SQL = TRAINING_TABLE_SQL + _CODES_SQL.format(fn="rank") + """
SELECT DISTINCT business_id_int, name FROM coded
"""

CAST_RATING_SQL = f"""
SELECT review_id, ingested_at, stars, {RATING_SQL.format(col="stars")} AS rating FROM review
"""

SPLIT_TRAIN_VALIDATION_SQL = TRAINING_TABLE_SQL + """
SELECT review_id, user_id, business_id, stars_review,
       CASE WHEN ('0x' || substr(md5('1992:' || review_id), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'validation' END AS side
FROM training
"""
