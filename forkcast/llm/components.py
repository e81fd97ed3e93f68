"""Connected components of links between documents, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.sources.workspace import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: rows (``id``, ``component``).

    ``links`` has the integer columns ``a`` and ``b``. In turns, every id hands its larger neighbours,
    then its smaller ones, to the smallest id it knows. Each turn is two aggregations and joins over the
    links, which shrink to a star around each component's smallest id, however long its chains are.
    Null ids and links of an id to itself are ignored.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
        .where("real")
        .drop("real")
        .distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Ids without a larger neighbour are covered by their own smaller ones.
        larger = larger.where("a != b").distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = materialize(smaller.unionByName(down.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
