"""Finding license notices in documents by diagonal voting.

All rolling two-word hashes of a document are joined to the positions of the same word pairs in a
small table of notices. A pair found at word 120 of the document and word 3 of a notice votes for
the diagonal 117: the notice would start there. Votes are counted per diagonal, neighbouring
diagonals are merged (a word added or dropped inside a notice shifts the rest by one), and the words of
such a span are held against the notice: what counts are the notice's words that stand there in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.sources.tables import table_path

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short names of licenses. They count only where all their words stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences that grant or name a license. They count where most of their words are found in order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hashes of all two-word sequences; none for a text of fewer words."""
    starts = F.when(F.size(words) >= 2, F.sequence(F.lit(0), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))


def notice_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every phrase and notice: its hash and where it stands."""
    known = [(text, label, True) for text, label in phrases.items()]
    known += [(text, label, False) for text, label in notices.items()]
    rows = [
        F.struct(
            F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text")
        )
        for i, (text, label, exact) in enumerate(known)
    ]
    words = spark.range(1).select(F.explode(F.array(*rows)).alias("n")).select("n.*", _words(F.col("n.text")).alias("words"))
    return words.select(
        "notice", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs(F.col("words"))).alias("place", "gram")
    )


def _words_in_order(hits: Column, pairs: Column, slack: int) -> Column:
    """How many words of a notice stand in order at its ``hits`` (``at``, ``place``), less the words added.

    For every place of the notice, the best chain of hits that ends there is kept, with its diagonal.
    """
    chain = lambda words, start: F.struct(words.cast("int").alias("words"), start.cast("int").alias("start"))

    def extend(chains: Column, hit: Column) -> Column:
        start = hit["at"] - hit["place"]
        joined = lambda c, i: F.when(
            (c["words"] > 0) & (F.abs(start - c["start"]) <= slack),
            # The pair after the last one adds a word, a later one two.
            c["words"] + F.when(i == hit["place"] - 1, 1).otherwise(2) - F.greatest(start - c["start"], F.lit(0)),
        )
        words = F.greatest(F.lit(2), F.array_max(F.transform(F.slice(chains, F.lit(1), hit["place"]), joined)))
        better = lambda c, i: F.when((i == hit["place"]) & (words >= c["words"]), chain(words, start)).otherwise(c)
        return F.transform(chains, better)

    none = F.array_repeat(chain(F.lit(0), F.lit(0)), pairs)
    return F.aggregate(F.array_sort(hits), none, extend, lambda chains: F.array_max(F.transform(chains, lambda c: c["words"])))


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    slack: int = 2,
    min_coverage: float = 0.86,
) -> DataFrame:
    """License labels of every document, with the places of the phrases.

    Words are lower-cased runs of letters, digits and non-ASCII characters. Returns one row per
    ``doc_id``: ``n_words``, ``n_base`` (places where a phrase stands in full), ``first_word`` and
    ``last_word`` (smallest and largest such start, null without one), ``base_labels`` (of phrases),
    ``labels`` (of phrases and notices), both sorted and comma-joined, and ``score``, the largest
    share of a notice's words found (1 for a phrase, 0 for nothing). ``slack`` is how many words may be added
    or dropped in one place. With the default ``min_coverage``, long notices are found with one word more or
    less, and those of seven words or fewer only as they are.

    A null or empty text has no words and no labels. Repeated rows of a document count once. Columns
    other than ``doc_id`` and ``text`` are ignored. The notices are constants of a few hundred word
    pairs, so the join broadcasts them whatever the size of the corpus.
    """
    table = notice_table(docs.sparkSession, phrases, notices)
    words = docs.select("doc_id", _words(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("words"))
    # The pairs are a column before they are exploded, or each of their rows would carry all words.
    pairs = words.select("doc_id", F.size("words").cast("long").alias("n_words"), _pairs(F.col("words")).alias("pairs"))
    grams = pairs.select("doc_id", "n_words", F.posexplode_outer("pairs").alias("at", "gram"))
    # The first pair of a document stays without a match too: it carries the word count.
    found = grams.join(F.broadcast(table), "gram", "left").where(
        F.col("notice").isNotNull() | F.coalesce(F.col("at") == 0, F.lit(True))
    )
    diagonals = (
        found.withColumn("start", F.col("at") - F.col("place"))
        .groupBy("doc_id", "notice", "label", "exact", "pairs", "start")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("place").alias("places"))
    )
    by_start = Window.partitionBy("doc_id", "notice").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(by_start) > slack)
    hits = F.transform("places", lambda place: F.struct((F.col("start") + place).alias("at"), place.alias("place")))
    spans = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("hits", hits)
        .withColumn("span", F.sum("opens").over(by_start))
        .groupBy("doc_id", "notice", "label", "exact", "pairs", "span")
        .agg(F.max("n_words").alias("n_words"), F.min("start").alias("start"), F.flatten(F.collect_list("hits")).alias("hits"))
        .withColumn("votes", F.size(F.array_distinct("hits.place")))
    )
    # A pair holds two words, so fewer pairs can't be enough.
    enough = ~F.col("exact") & (F.col("votes") * 2 >= (F.col("pairs") + 1) * min_coverage)
    in_order = F.when(enough, _words_in_order(F.col("hits"), F.col("pairs"), slack) / (F.col("pairs") + 1)).otherwise(0.0)
    spans = spans.withColumn("covered", F.when(F.col("exact"), F.col("votes") / F.col("pairs")).otherwise(in_order))
    whole = F.col("exact") & (F.col("votes") >= F.col("pairs"))
    held = F.coalesce(whole | (~F.col("exact") & (F.col("covered") >= min_coverage)), F.lit(False))
    joined = lambda found_when: F.array_join(F.sort_array(F.collect_set(F.when(found_when, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        joined(whole).alias("base_labels"),
        joined(held).alias("labels"),
        F.coalesce(F.max(F.when(held, F.col("covered"))), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document of the corpus."""
    return scan_licenses(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
