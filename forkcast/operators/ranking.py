"""Global ranks and positions without a single-partition window.

``rank() OVER (ORDER BY key)`` over a whole table makes Spark move every row to
one task. Here the rank is built in three distributed steps:

1. rows are counted per distinct key (a partial aggregation, so a hot key is
   one row afterwards);
2. the key space is cut into buckets at boundaries taken from a sample, so each
   bucket holds about the same number of distinct keys, and the per-bucket
   totals (one row per bucket) are turned into offsets;
3. inside each bucket a window orders the keys and adds the offset.

The boundaries are computed once on the driver from a bounded sample and then
used as literals, so re-running any stage gives the same codes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct keys per bucket that one window task handles comfortably.
KEYS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
SAMPLES_PER_BUCKET = 64
_SEED = 1992
_LONG_MAX = 9223372036854775807


def _bucket_of(value: Column, bounds: list, offset: int = 0) -> Column:
    """Number of ``bounds`` (sorted) that are <= value, as a balanced CASE tree."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    return F.when(value < F.lit(bounds[mid]), _bucket_of(value, bounds[:mid], offset)).otherwise(
        _bucket_of(value, bounds[mid + 1 :], offset + mid + 1)
    )


def _boundaries(df: DataFrame, key: str) -> list:
    stats = df.agg(F.count(F.col(key)).alias("rows"), F.approx_count_distinct(key).alias("keys")).first()
    rows, keys = stats["rows"], stats["keys"]
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(keys / KEYS_PER_BUCKET)))
    if n_buckets == 1 or rows == 0:
        return []
    fraction = min(1.0, SAMPLES_PER_BUCKET * n_buckets / rows)
    sample = sorted(
        {r[0] for r in df.where(F.col(key).isNotNull()).select(key).sample(False, fraction, _SEED).collect()}
    )
    if not sample:
        return []
    picks = {sample[(i * len(sample)) // n_buckets] for i in range(1, n_buckets)}
    return sorted(picks)


def key_codes(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Per distinct non-NULL ``key``: row count, rank code and dense code.

    ``rank_code`` = 1 + rows of ``df`` with a smaller key (SQL ``rank()``);
    ``dense_code`` = 1 + distinct keys smaller (SQL ``dense_rank()``). Keys
    compare as Spark strings, i.e. by code point.
    """
    bounds = _boundaries(df, key)
    counted = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .withColumn("_bucket", _bucket_of(F.col(key), bounds))
    )
    per_bucket = counted.groupBy("_bucket").agg(
        F.sum(count_name).alias("_bucket_rows"), F.count(F.lit(1)).alias("_bucket_keys")
    )
    # One row per bucket (at most MAX_BUCKETS), so this window is tiny.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_bucket_keys").over(earlier), F.lit(0)).alias("_key_offset"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(key)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.join(F.broadcast(offsets), "_bucket")
        .select(
            key,
            count_name,
            (F.col("_row_offset") + F.coalesce(F.sum(count_name).over(before), F.lit(0)) + 1)
            .cast("int")
            .alias("rank_code"),
            (F.col("_key_offset") + F.row_number().over(in_bucket)).cast("int").alias("dense_code"),
        )
    )


def descending_count_key(count: Column, tie: Column) -> Column:
    """A string that sorts like (count descending, tie ascending) for counts >= 0."""
    return F.concat(F.lpad((F.lit(_LONG_MAX) - count).cast("string"), 19, "0"), tie)


def positions(df: DataFrame, order_key: Column, name: str = "position") -> DataFrame:
    """Adds 1-based ``name`` by ascending ``order_key`` (unique per row), distributed."""
    keyed = df.withColumn("_order_key", order_key)
    codes = key_codes(keyed.select("_order_key"), "_order_key", "_n")
    return (
        keyed.join(codes.select("_order_key", F.col("dense_code").alias(name)), "_order_key")
        .drop("_order_key")
    )
