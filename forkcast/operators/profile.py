"""Profiles of the catalog and the training table: counts, summaries, histograms.

All of them are single aggregations with map-side combining, so a hot key is
reduced to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.ranking import descending_count_key, positions


def count_by_state(places: DataFrame) -> DataFrame:
    """Places per exact state value, largest first; NULL states are left out.

    Positions come from the distributed ranking helper, so nothing depends on
    the number of distinct state texts staying small.
    """
    counts = places.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("places"))
    ranked = positions(counts, descending_count_key(F.col("places"), F.col("state")))
    return ranked.select("state", "places", F.col("position").cast("int"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per column.

    One pass computes every statistic of every column; ``percentile`` uses
    linear interpolation at position p * (n - 1). The wide row is turned into
    one row per column with ``inline``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def rating_distribution(training: DataFrame) -> DataFrame:
    """Training rows with a reviewer per non-NULL rating value."""
    return (
        training.where(F.col("stars_review").isNotNull())
        .groupBy(F.col("stars_review").alias("rating"))
        .agg(F.count("user_id").alias("reviews"))
    )


def global_mean_rating(training: DataFrame) -> DataFrame:
    """Number of rated rows, their mean rounded half-to-even to 2 places, and the exact mean."""
    stats = training.agg(F.count("stars_review").alias("ratings"), F.avg("stars_review").alias("mean_exact"))
    return stats.select("ratings", F.bround("mean_exact", 2).alias("mean_rating"), "mean_exact")


def item_mean_rating(training: DataFrame) -> DataFrame:
    """Per place in the training rows: rated rows and their mean rating."""
    return training.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count("stars_review").alias("ratings"), F.avg("stars_review").alias("mean_rating")
    )


def user_review_counts(training: DataFrame) -> DataFrame:
    """Training rows per reviewer, with a 1-based position (most active first, ties by id)."""
    counts = (
        training.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    ranked = positions(counts, descending_count_key(F.col("reviews"), F.col("user_id")))
    return ranked.select("user_id", "reviews", F.col("position").cast("int"))


def equal_width_histogram(values: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from its min to its max.

    The last bin includes the maximum; a zero-width range is widened by 0.5 on
    each side. Every bin appears, empty ones with 0. No values give no rows.
    The two bounds are one aggregated row read back on the driver.
    """
    x = F.col(column).cast("double")
    bounds = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = values.sparkSession
    schema = f"bin int, bin_lo double, bin_hi double, {count_name} long"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of: Column = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    )


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ascending order of every column (NULLs first), numbered.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of
    ``n`` rows per task, never a full sort.
    """
    cols = df.columns
    top = df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)
    order = Window.orderBy(*[F.asc_nulls_first(c) for c in cols])
    return top.select(F.row_number().over(order).cast("int").alias("position"), *cols)
