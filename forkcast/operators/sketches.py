"""Approximate aggregates: distinct counts and quantiles with bounded memory.

HyperLogLog sketches (``hll_sketch_agg``) and Greenwald-Khanna
(``percentile_approx``) keep a sketch of bounded size per group, merge partial
sketches across tasks and never hold a group's values in one place. A distinct-count
sketch starts as a short list, so the many groups with few values stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the distinct-count sketch's cells; 12 gives a relative standard deviation below 2%.
DISTINCT_LOG_CELLS = 12
# Rank error of a quantile is at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_distinct_per_key(df: DataFrame, key: str, counted: str, name: str, log_cells: int = DISTINCT_LOG_CELLS) -> DataFrame:
    """Estimated distinct non-NULL ``counted`` values per non-NULL ``key``."""
    # The sketch would ignore empty strings; their hash counts like any other.
    value = F.when(F.col(counted).isNotNull(), F.xxhash64(counted))
    sketch = F.hll_sketch_agg(value, F.lit(log_cells))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("long").alias(name))


def approx_quantiles_per_key(
    df: DataFrame, key: str, value: str, probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per key, one column per name in ``probs`` holding an actual value near that quantile."""
    sketch = F.percentile_approx(value, [float(p) for p in probs.values()], accuracy)
    per_key = df.where(F.col(value).isNotNull()).groupBy(key).agg(sketch.alias("_q"))
    return per_key.select(key, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def approx_quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability p: p and an actual value near the p-quantile. No values, no rows."""
    sketch = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_q"), F.count(value).alias("_n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return sketch.where(F.col("_n") > 0).select(F.inline(pairs)).select("p", "value")
