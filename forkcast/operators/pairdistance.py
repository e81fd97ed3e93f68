"""Distances between given pairs of items, without comparing any others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import join_profile


def pair_distances(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine distance of every pair (``a``, ``b``) of items that share a user: ``a``, ``b``, ``distance``.

    ``cells`` has one row per (``item``, ``user``) with a ``value``. Each pair is followed through the users of
    its less rated item, so a popular item costs no more than what it is compared with.
    """
    items = cells.groupBy("item").agg(F.count("*").alias("n"), F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    side = lambda name: items.select(F.col("item").alias(name), F.struct("n", "norm").alias(f"of_{name}"))
    known = join_profile(join_profile(pairs.select("a", "b").distinct(), side("a"), "a"), side("b"), "b")
    swap = F.struct("of_a.n", "a") > F.struct("of_b.n", "b")
    known = known.select(
        "a", "b", (F.col("of_a.norm") * F.col("of_b.norm")).alias("norms"),
        F.when(swap, F.col("b")).otherwise(F.col("a")).alias("item"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("other"),
    )
    followed = known.join(cells, "item").select("a", "b", "norms", "user", F.col("other").alias("item"), F.col("value").alias("one"))
    shared = followed.join(cells, ["item", "user"]).groupBy("a", "b", "norms").agg(F.sum(F.col("one") * F.col("value")).alias("dot"))
    return shared.where("norms > 0").select("a", "b", (1 - F.col("dot") / F.col("norms")).alias("distance"))
