"""The item-by-user rating matrix, kept in long (sparse) form.

A dense pivot needs one column per reviewer and cannot grow with the data, so
the matrix is a table of non-empty cells. Repeated ratings of one pair (re-
deliveries, edits, a reviewer profile exported twice) are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.ranking import descending_count_key, positions


def rating_cells(training: DataFrame, on_duplicate: str = "mean") -> DataFrame:
    """One row per (business_id, user_id) with a non-NULL rating: mean rating and row count.

    ``on_duplicate='error'`` builds the matrix strictly: it raises when any
    pair was rated more than once instead of averaging the ratings.
    """
    cells = (
        training.where(F.col("stars_review").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(
            F.avg("stars_review").alias("rating"),
            F.count(F.lit(1)).alias("reviews"),
        )
    )
    if on_duplicate == "error":
        repeated = cells.where(F.col("reviews") > 1).limit(1).collect()
        if repeated:
            r = repeated[0]
            raise ValueError(f"pair ({r.business_id}, {r.user_id}) is rated {r.reviews} times")
    elif on_duplicate != "mean":
        raise ValueError("on_duplicate must be 'mean' or 'error'")
    return cells


def similarity_cells(training: DataFrame) -> DataFrame:
    """Cells in the generic (item, user, value) shape the similarity engine takes."""
    return rating_cells(training).select(
        F.col("business_id").alias("item"), F.col("user_id").alias("user"), F.col("rating").alias("value")
    )


def duplicate_rating_cells(training: DataFrame) -> DataFrame:
    """Pairs rated more than once, which a strict pivot would reject."""
    return (
        training.where(F.col("stars_review").isNotNull())
        .groupBy("business_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("stars_review").alias("min_rating"),
            F.max("stars_review").alias("max_rating"),
            F.avg("stars_review").alias("mean_rating"),
        )
        .where(F.col("reviews") >= 2)
    )


def wide_matrix(training: DataFrame, n_users: int = 20) -> DataFrame:
    """Item rows by the ``n_users`` reviewers with most cells, 0 for unrated cells.

    Column ``uNN`` holds the NN-th chosen reviewer (most cells first, ties by
    id); a column with no reviewer behind it is NULL. Only a bounded number of
    reviewers becomes columns, so the pivot never depends on the data size.
    """
    cells = rating_cells(training)
    chosen = (
        cells.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("cells"))
        .orderBy(F.desc("cells"), F.asc("user_id"))
        .limit(n_users)
        .collect()
    )
    slot_of = {row["user_id"]: i + 1 for i, row in enumerate(chosen)}
    slots = cells.sparkSession.createDataFrame(list(slot_of.items()), "user_id string, slot int")
    slot_names = [f"u{i:02d}" for i in range(1, n_users + 1)]
    picked = (
        cells.join(F.broadcast(slots), "user_id")
        .groupBy("business_id")
        .pivot("slot", list(range(1, n_users + 1)))
        .agg(F.first("rating"))
    )
    items = cells.select("business_id").distinct()
    wide = items.join(picked, "business_id", "left")
    out = [F.col("business_id")]
    for i, name in enumerate(slot_names, start=1):
        if i <= len(chosen):
            out.append(F.coalesce(F.col(str(i)), F.lit(0.0)).cast("double").alias(name))
        else:
            out.append(F.lit(None).cast("double").alias(name))
    return wide.select(*out)


def user_pair_load(training: DataFrame) -> DataFrame:
    """Item pairs each reviewer adds to a reviewer-keyed self-join, with its share and position."""
    per_user = (
        rating_cells(training)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("items"))
        .withColumn("pairs", (F.col("items") * (F.col("items") - 1) / 2).cast("long"))
    )
    total_pairs = per_user.agg(F.sum("pairs").alias("total")).first()["total"] or 0
    with_share = per_user.withColumn(
        "share",
        F.lit(0.0) if total_pairs == 0 else F.col("pairs") / F.lit(float(total_pairs)),
    )
    ranked = positions(with_share, descending_count_key(F.col("pairs"), F.col("user_id")))
    return ranked.select("user_id", "items", "pairs", "share", F.col("position").cast("int"))
