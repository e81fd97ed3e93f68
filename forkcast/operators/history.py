"""What was known about a place or reviewer before each rating was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.timeparts import utc_day


def earlier_ratings(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add the number and mean of the non-null ratings with the same ``key`` and an earlier ``date``.

    ``rows`` has ``key``, ``date`` and ``rating``; the columns are ``<prefix>_ratings`` and ``<prefix>_mean``
    (null without a rating). Rows without ``key`` or ``date`` are left out, but a rating without a date counts as
    earlier than all others. Ratings are added up within a day, and then over the days before it. So a place with
    a third of all ratings is spread over its days, and no window holds all of them.
    """
    number, total = F.count("rating"), F.sum("rating")
    rows = rows.withColumn("_day", utc_day(F.col("date")))
    days = rows.groupBy(key, "_day").agg(number.alias("_n"), total.alias("_sum"))
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(key, "_day", F.sum("_n").over(days_before).alias("_past_n"), F.sum("_sum").over(days_before).alias("_past_sum"))
    same_day = Window.partitionBy(key, "_day").orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    dated = rows.where(F.col(key).isNotNull() & F.col("date").isNotNull())
    # Every row has its day in ``past``. As a left join keeps all rows, Spark skips it where only other columns are read.
    known = dated.withColumns({"_n": number.over(same_day), "_sum": total.over(same_day)}).join(past, [key, "_day"], "left")
    both = lambda column: F.coalesce(column, F.lit(0)) + F.coalesce(f"_past{column}", F.lit(0))
    return (
        known.withColumns({"_n": both("_n"), "_sum": both("_sum")})
        .withColumn(f"{prefix}_ratings", F.col("_n"))
        .withColumn(f"{prefix}_mean", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")))
        .drop("_day", "_n", "_sum", "_past_n", "_past_sum")
    )
