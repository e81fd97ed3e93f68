"""Names that are spelled almost alike, found without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import join_profile


def comparable(name: Column) -> Column:
    """``name`` in lower case, without white space at its ends and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _cut(length: Column, part: Column, parts: int) -> Column:
    """Where part number ``part`` begins when ``length`` characters are cut into ``parts`` even parts."""
    return F.floor(length * part / parts).cast("int")


def similar_names(typed: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of names at most ``max_edits`` insertions, deletions or replacements of a character apart.

    ``typed`` and ``known`` have the column ``name``; returns ``typed``, ``known`` and ``distance``, each pair
    once. Nulls match nothing.

    A known name is cut into one part more than edits are allowed, so one part survives them all. It then
    stands in the typed name, moved by ``max_edits`` characters at most. Names meet only where such a part is
    equal, which is an ordinary join, and only those pairs are compared in full.
    """
    parts = max_edits + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    bounds = [_cut(F.col("length"), F.col("part") + step, parts) for step in (0, 1)]
    key = lambda piece: F.concat_ws("|", "length", "part", piece).alias("key")

    names = known.select(F.col("name").alias("known")).where("known IS NOT NULL").distinct()
    pieces = names.select("known", F.length("known").alias("length"), part)
    pieces = pieces.select("known", key(F.col("known").substr(bounds[0] + 1, bounds[1] - bounds[0])))

    size = F.length("typed")
    lengths = F.explode(F.sequence(F.greatest(size - max_edits, F.lit(0)), size + max_edits)).alias("length")
    sought = typed.select(F.col("name").alias("typed")).where("typed IS NOT NULL").distinct().select("typed", lengths)
    sought = sought.select("typed", "length", part).select("*", bounds[0].alias("start"), bounds[1].alias("end"))
    sought = sought.withColumn("moved", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
    sought = sought.where((F.col("start") + F.col("moved") >= 0) & (F.col("end") + F.col("moved") <= size))
    piece = F.col("typed").substr(F.col("start") + F.col("moved") + 1, F.col("end") - F.col("start"))
    sought = sought.select("typed", key(piece)).distinct()

    met = join_profile(sought, pieces, "key").withColumn("distance", F.levenshtein("typed", "known"))
    return met.where(F.col("distance") <= max_edits).select("typed", "known", "distance").distinct()
