"""Joins of a large fact table to a keyed profile table, safe under key skew.

A review feed can hold one place or one reviewer with a third of all rows.
A plain shuffle join sends every row of such a key to a single task, so
``join_profile`` picks one of two plans:

* the profile side is broadcast when a count shows it is small enough;
* otherwise the keys that are hot on the fact side are found with a partial
  aggregation (a bounded number of keys, since each holds a fixed share of the
  rows), fact rows of hot keys are spread over ``salt_buckets`` sub-keys and the
  matching profile rows are copied to every sub-key. Cold keys join as usual. Rows
  without a key match nothing, and are spread in the same way where they are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A profile table with at most this many rows (tens of MB) is broadcast to every task.
BROADCAST_ROW_LIMIT = 500_000
# A key holding more than this share of the fact rows is treated as hot.
HOT_KEY_SHARE = 0.001
# Hot keys are spread over this many sub-keys.
SALT_BUCKETS = 64


def join_profile(
    fact: DataFrame,
    profile: DataFrame,
    key: str,
    *,
    how: str = "inner",
    salt_from: list[str] | None = None,
    broadcast_row_limit: int | None = None,
    hot_key_share: float | None = None,
    salt_buckets: int | None = None,
    profile_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``profile`` on ``key`` with a plan chosen by size.

    ``how`` is 'inner' or 'left' (fact rows are kept). ``salt_from`` names fact
    columns whose hash spreads the rows of a hot key; by default all fact
    columns are used. ``profile_rows`` is a known upper bound on the profile's
    row count; without it the profile is counted.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_profile supports inner and left joins")
    broadcast_row_limit = BROADCAST_ROW_LIMIT if broadcast_row_limit is None else broadcast_row_limit
    hot_key_share = HOT_KEY_SHARE if hot_key_share is None else hot_key_share
    salt_buckets = SALT_BUCKETS if salt_buckets is None else salt_buckets
    if profile_rows is None or profile_rows > broadcast_row_limit:
        profile_rows = profile.count()
    if profile_rows <= broadcast_row_limit:
        return fact.join(F.broadcast(profile), key, how)
    return salted_join(fact, profile, key, how, salt_from, hot_key_share, salt_buckets)


def salted_join(
    fact: DataFrame,
    profile: DataFrame,
    key: str,
    how: str = "inner",
    salt_from: list[str] | None = None,
    hot_key_share: float = HOT_KEY_SHARE,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """The second plan of :func:`join_profile`, for profiles with wide rows that are never broadcast.

    ``fact`` is read several times, so it should be a stored table or cheap to compute.
    """
    total = fact.count()
    threshold = max(1, int(total * hot_key_share))
    # Partial aggregation keeps this cheap; at most 1 / hot_key_share keys qualify.
    hot_keys = [
        r[0]
        for r in fact.groupBy(key)
        .count()
        .where(F.col("count") > threshold)
        .select(key)
        .collect()
    ]
    if not hot_keys:
        return fact.join(profile, key, how)
    is_hot: Column = F.col(key).isin([k for k in hot_keys if k is not None])
    spread = [F.col(c) for c in (salt_from or fact.columns)]
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(*spread), F.lit(salt_buckets))).otherwise(F.lit(0))
    )
    salted_profile = profile.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return salted_fact.join(salted_profile, [key, "_salt"], how).drop("_salt")
