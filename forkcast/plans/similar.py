"""Jobs that find restaurants similar to a given one by cosine distance of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.operators.encode import item_name_dictionary
from forkcast.operators.joins import join_profile
from forkcast.operators.lookup import match_patterns, resolve_exact
from forkcast.operators.matrix import similarity_cells
from forkcast.operators.similarity import approximate_nearest_items, nearest_items
from forkcast.plans.encoding import encoded_ratings
from forkcast.plans.inputs import TRAINING_TABLE_SQL, catalog, training_rows
from forkcast.sources import tables
from forkcast.sources.workspace import materialize

# Example lookups: a chain name in two cases, punctuation, accents, quotes, an unknown name.
EXAMPLE_NAMES = [
    "Burger Stop",
    "burger stop",
    "Sam's Fish & Chips",
    "Harbourfront Food Hall",
    "Café Lumière",
    '"The Grill"',
    "Pots, Pans & Plates",
    "No Such Place",
]
EXAMPLE_QUERY = "Harbourfront Food Hall"
# Example LIKE patterns: prefix, plain name, suffix, apostrophe, single-character wildcards.
EXAMPLE_PATTERNS = ["Burger%", "Burger", "%Fish & Chips", "Sam's Fish & Chips", "Caf_ Lumi_re", "%Food Hall", "_"]


def lookup_item_exact(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Resolve names to one restaurant id each (the smallest id with exactly that name)."""
    wanted = spark.createDataFrame([(n,) for n in (names or EXAMPLE_NAMES)], "name string")
    return resolve_exact(wanted, catalog(spark, data_dir)).select("name", "business_id")


def similar_items(
    spark: SparkSession, data_dir: str, query_name: str = EXAMPLE_QUERY, k: int = 10, farthest_first: bool = False
) -> DataFrame:
    """The ``k`` restaurants nearest to the one named ``query_name``, with names and distances.

    Rank 1 is the nearest; ``farthest_first`` numbers the same rows from the
    farthest instead, as a list printed in reverse would.
    """
    places = catalog(spark, data_dir)
    query = resolve_exact(spark.createDataFrame([(query_name,)], "name string"), places)
    cells = similarity_cells(training_rows(spark, data_dir))
    found = nearest_items(cells, k, query.select(F.col("business_id").alias("item")))
    names = places.select(F.col("business_id").alias("item"), "name")
    if farthest_first:
        size = Window.partitionBy("query_item")
        found = found.withColumn("rank", (F.count(F.lit(1)).over(size) + 1 - F.col("rank")).cast("int"))
    return (
        F.broadcast(found)
        .join(names, "item", "left")
        .select("rank", F.col("item").alias("business_id"), "name", "distance")
    )


def similar_items_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every restaurant with ratings, its ``k`` nearest restaurants."""
    cells = similarity_cells(training_rows(spark, data_dir))
    return nearest_items(cells, k).select(
        F.col("query_item").alias("query_business_id"), "rank", F.col("item").alias("business_id"), "distance"
    )


def batch_similar_items_for_preferences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every liked name in the taste forms, the ``k`` most similar restaurants.

    Distinct resolved places are searched once, whatever the number of forms
    naming them, and the answers are joined back to each (form, name).
    """
    forms = tables.preferences(spark, data_dir)
    liked = (
        forms.select("request_id", F.explode(F.array_distinct("liked")).alias("liked_name"))
        .where(F.col("liked_name").isNotNull())
    )
    resolved = resolve_exact(
        liked.select(F.col("liked_name").alias("name")).distinct(), catalog(spark, data_dir)
    )
    cells = similarity_cells(training_rows(spark, data_dir))
    # Computed once: the size check of the join below and the join itself both read it.
    found = materialize(nearest_items(cells, k, resolved.select(F.col("business_id").alias("item")).distinct()))
    by_name = resolved.select(F.col("name").alias("liked_name"), F.col("business_id").alias("query_item"))
    # Many forms can name the same popular place, so both joins are size-checked and salted.
    with_item = join_profile(liked, by_name, "liked_name")
    return join_profile(with_item, found, "query_item").select(
        "request_id", "liked_name", "rank", F.col("item").alias("business_id"), "distance"
    )


def lookup_items_like(spark: SparkSession, data_dir: str, patterns: list[str] | None = None) -> DataFrame:
    """Encoded ids of restaurants whose names match each SQL LIKE pattern."""
    wanted = spark.createDataFrame([(p,) for p in (patterns or EXAMPLE_PATTERNS)], "pattern string")
    items = item_name_dictionary(encoded_ratings(spark, data_dir).ratings)
    return match_patterns(wanted, items).select("pattern", "business_id_int", "name").distinct()


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest restaurants for every restaurant, with exact distances."""
    cells = similarity_cells(training_rows(spark, data_dir))
    return approximate_nearest_items(cells, k).select(
        F.col("query_item").alias("query_business_id"), "rank", F.col("item").alias("business_id"), "distance"
    )


# ---------------------------------------------------------------- result SQL (DuckDB)

_CELLS_SQL = """
, cells AS (SELECT business_id AS item, user_id AS u, avg(stars_review) AS v FROM training
            WHERE stars_review IS NOT NULL GROUP BY business_id, user_id)
, norms AS (SELECT item, sqrt(sum(v * v)) AS n FROM cells GROUP BY item)
"""

_PAIR_DISTANCES_SQL = """
, dots AS (SELECT a.item AS qa, b.item AS qb, sum(a.v * b.v) AS dot
           FROM cells a JOIN cells b ON a.u = b.u AND a.item <> b.item {query_filter} GROUP BY 1, 2)
, dist AS (SELECT x.item AS qa, y.item AS qb,
                  CASE WHEN x.n * y.n > 0 THEN 1 - coalesce(dot, 0) / (x.n * y.n) ELSE 1.0 END AS distance
           FROM norms x JOIN norms y ON x.item <> y.item {pair_filter}
           LEFT JOIN dots ON dots.qa = x.item AND dots.qb = y.item)
, ranked AS (SELECT qa, qb, distance,
                    CAST(row_number() OVER (PARTITION BY qa ORDER BY round(distance, 9), qb) AS INTEGER) AS rank
             FROM dist)
"""

SIMILAR_ITEMS_SQL = (
    TRAINING_TABLE_SQL
    + _CELLS_SQL
    + f", q AS (SELECT min(business_id) AS item FROM restaurants WHERE name = '{EXAMPLE_QUERY}')"
    + _PAIR_DISTANCES_SQL.format(
        query_filter="AND a.item IN (SELECT item FROM q)", pair_filter="AND x.item IN (SELECT item FROM q)"
    )
    + """
SELECT rank, qb AS business_id, r.name, distance FROM ranked JOIN restaurants r ON r.business_id = qb
WHERE rank <= 10
"""
)

SIMILAR_ITEMS_ALL_SQL = (
    TRAINING_TABLE_SQL
    + _CELLS_SQL
    + _PAIR_DISTANCES_SQL.format(query_filter="", pair_filter="")
    + "SELECT qa AS query_business_id, rank, qb AS business_id, distance FROM ranked WHERE rank <= 10"
)

BATCH_SIMILAR_ITEMS_FOR_PREFERENCES_SQL = (
    TRAINING_TABLE_SQL
    + _CELLS_SQL
    + """
, liked AS (SELECT DISTINCT request_id, unnest(liked) AS liked_name FROM preferences)
, resolved AS (SELECT name, min(business_id) AS item FROM restaurants GROUP BY name)
"""
    + _PAIR_DISTANCES_SQL.format(
        query_filter="AND a.item IN (SELECT item FROM resolved)", pair_filter="AND x.item IN (SELECT item FROM resolved)"
    )
    + """
SELECT l.request_id, l.liked_name, k.rank, k.qb AS business_id, k.distance
FROM liked l JOIN resolved r ON r.name = l.liked_name JOIN ranked k ON k.qa = r.item
WHERE l.liked_name IS NOT NULL AND k.rank <= 10
"""
)


def _values(items: list[str]) -> str:
    return ", ".join("(" + "'" + s.replace("'", "''") + "')" for s in items)


LOOKUP_ITEM_EXACT_SQL = (
    TRAINING_TABLE_SQL
    + f"""
SELECT w.name, min(r.business_id) AS business_id
FROM (VALUES {_values(EXAMPLE_NAMES)}) w(name) JOIN restaurants r ON r.name = w.name GROUP BY w.name
"""
)

LOOKUP_ITEMS_LIKE_SQL = (
    TRAINING_TABLE_SQL
    + f"""
, coded AS (SELECT DISTINCT CAST(rank() OVER (ORDER BY business_id) AS INTEGER) AS business_id_int, name FROM training)
SELECT DISTINCT p.pattern, c.business_id_int, c.name
FROM (VALUES {_values(EXAMPLE_PATTERNS)}) p(pattern) JOIN coded c ON c.name LIKE p.pattern
"""
)
