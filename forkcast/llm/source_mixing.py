"""Mixing sources by temperature.

A corpus is rarely balanced: one source may hold a third of all tokens. Temperature mixing raises
each source's token share to an exponent below 1, which lifts small sources. The exponent is found
by bisection, so that the mix reaches a wanted entropy or repeats no source more often than allowed.
Each source is then read in passes over its blocks of documents, each pass in an order of its own,
until its token budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.operators.joins import join_profile
from forkcast.sources.tables import table_path
from forkcast.sources.workspace import materialize

BISECTION_STEPS = 50


def _exponent(totals: Column, max_repeats: float, target_entropy: float | None) -> Column:
    """The exponent in [0, 1] that meets the target, from the array of all sources' token counts.

    Both measures fall as the exponent grows: at 0 all sources weigh the same, at 1 each weighs what
    it holds and is read once.
    """
    largest, smallest = F.array_max(totals), F.array_min(totals)

    def too_flat(exponent: Column) -> Column:
        if target_entropy is None:
            return F.pow(largest / smallest, 1 - exponent) > max_repeats
        plus = lambda acc, x: acc + x
        mass = lambda t: F.pow(t / largest, exponent)
        total = F.aggregate(totals, F.lit(0.0), lambda acc, t: plus(acc, mass(t)))
        weighted = F.aggregate(totals, F.lit(0.0), lambda acc, t: plus(acc, mass(t) * F.log(mass(t))))
        entropy = F.log(total) - weighted / total
        return entropy > target_entropy * F.log(F.size(totals).cast("double"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        flat = too_flat(middle)
        return F.struct(
            F.when(flat, middle).otherwise(bounds["low"]).alias("low"),
            F.when(flat, bounds["high"]).otherwise(middle).alias("high"),
        )

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), start, halve, lambda bounds: bounds["high"])


def mix_sources(
    docs: DataFrame,
    *,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    blocks: int = 256,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Repeat documents so that the sources reach their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are passed through. Added is
    the struct column ``into``: ``copy`` (which pass over the source, from 1), ``position`` (0 to 1; reading
    in this order keeps the weights at every point of the stream), ``n_tokens`` (words between spaces) and
    ``weight`` (of the source). A column already called that is replaced.

    The largest source is read once and no source more than ``max_repeats`` times, so no document is
    lost. With ``target_entropy``, a share of the highest possible entropy, the exponent is set to
    reach that entropy instead. A source's last pass stops at the block that meets its budget.

    Null sources form one source of their own. Empty texts count as one token. Repeated rows
    are separate documents that always travel together. An empty table gives an empty mix. The
    exponent is computed from one number per source; block sums are ``blocks`` rows per source.
    """
    names = [c for c in docs.columns if c != into]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")
    slot = lambda source, number: F.concat_ws("|", number, source).alias("slot")
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        source_key.alias("source_key"),
        block.alias("block"),
        slot(source_key, block),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_tokens"),
    )
    sums = keyed.groupBy("source_key", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    sources = sums.groupBy("source_key").agg(F.sum("block_tokens").cast("double").alias("tokens"))
    target = (
        sources.agg(F.collect_list("tokens").alias("totals"))
        .select("totals", F.array_max("totals").alias("largest"), _exponent(F.col("totals"), max_repeats, target_entropy).alias("exponent"))
        .withColumn("mass", F.aggregate("totals", F.lit(0.0), lambda acc, t: acc + F.pow(t / F.col("largest"), F.col("exponent"))))
        .drop("totals")
    )
    budgets = sources.join(F.broadcast(target)).select(
        "source_key",
        "tokens",
        F.pow(F.col("tokens") / F.col("largest"), F.col("exponent") - 1).alias("passes"),
        (F.pow(F.col("tokens") / F.col("largest"), F.col("exponent")) / F.col("mass")).alias("weight"),
    )
    # Only the last pass is partial, so only its order decides which blocks are read once more.
    last = F.floor("passes").cast("int") + 1
    in_last_pass = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), last, "block"), "block")
    read = F.sum("block_tokens").over(in_last_pass) - F.col("block_tokens") / 2
    plan = (
        sums.join(budgets, "source_key")
        .withColumn("again", (read <= (F.col("passes") - F.floor("passes")) * F.col("tokens")).cast("int"))
        .select(slot(F.col("source_key"), F.col("block")), "passes", "weight", (F.floor("passes").cast("int") + F.col("again")).alias("copies"))
    )
    # The plan goes to the documents, unless there are very many sources.
    mixed = join_profile(keyed, materialize(plan), "slot").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    unit = lambda *parts: F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 30)) / float(1 << 30)
    within = (F.floor(unit("copy", "block") * blocks) + unit("copy", "row.doc_id")) / blocks
    return mixed.select(
        "row.*",
        F.struct(
            "copy",
            ((F.col("copy") - 1 + within) / F.ceil("passes")).alias("position"),
            "n_tokens",
            "weight",
        ).alias(into),
    )


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by :func:`mix_sources` and sorted by position, with the same columns as before.

    Written to files, the rows stand in the order in which a training job should read them.
    """
    mixed = mix_sources(docs, into="mixed_copy")
    mixed = mixed.repartitionByRange("mixed_copy.position", "doc_id").sortWithinPartitions("mixed_copy.position", "doc_id")
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan of the whole corpus: every document with its copies and their positions."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(docs.select("doc_id", "text", "source")).select("doc_id", "source", "mix.*")
