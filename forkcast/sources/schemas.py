"""Declared schemas of the input tables and of the tables the jobs produce.

Every reader in the library applies one of these schemas instead of inferring
types, so a job fails fast on a changed upstream file and Spark never has to
scan data just to learn its shape.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ATTRIBUTES = _struct(
    ("price_range", IntegerType()),
    ("takes_reservations", BooleanType()),
    ("wifi", StringType()),
    ("noise_level", StringType()),
)

BUSINESS = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("categories", StringType()),
    ("attributes", ATTRIBUTES),
)

USERS = _struct(
    ("user_id", StringType()),
    ("name", StringType()),
    ("review_count", LongType()),
    ("member_since", TimestampType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("fans", LongType()),
    ("average_stars", DoubleType()),
    ("elite", StringType()),
)

REVIEW = _struct(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", StringType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("text", StringType()),
    ("date", TimestampType()),
    ("ingested_at", TimestampType()),
)

TIP = _struct(
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("text", StringType()),
    ("date", TimestampType()),
    ("compliment_count", LongType()),
)

PREFERENCES = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("liked", ArrayType(StringType())),
    ("disliked", ArrayType(StringType())),
)

TABLE_SCHEMAS = {
    "business": BUSINESS,
    "users": USERS,
    "review": REVIEW,
    "tip": TIP,
    "preferences": PREFERENCES,
}

# The 18-column training table: review facts, restaurant profile, reviewer profile.
TRAINING = _struct(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars_review", IntegerType()),
    ("useful_final", LongType()),
    ("funny_final", LongType()),
    ("cool_final", LongType()),
    ("categories", StringType()),
    ("city", StringType()),
    ("name", StringType()),
    ("postal_code", StringType()),
    ("review_count_final", LongType()),
    ("stars_business", DoubleType()),
    ("review_count_user", LongType()),
    ("useful_user", LongType()),
    ("funny_user", LongType()),
    ("cool_user", LongType()),
    ("fans", LongType()),
)

TRAINING_COLUMNS = [f.name for f in TRAINING.fields]

# Input of matrix factorization: integer codes, an integer rating and the item name.
ENCODED = _struct(
    ("business_id_int", IntegerType()),
    ("user_id_int", IntegerType()),
    ("stars_review_int", IntegerType()),
    ("name", StringType()),
)

ENCODED_COLUMNS = [f.name for f in ENCODED.fields]

FACTORS = _struct(("id", IntegerType()), ("features", ArrayType(FloatType())))
