"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are put together first. The others meet in tiles: documents of
similar size that agree in a group of minimum hashes. In a tile, a short bitmap of each document bounds
from above how many shingles two of them can share, and only pairs that pass are compared exactly, as
sorted arrays.

A tile of many copies is not compared pair by pair. First every document is compared with the best
connected one it meets, which joins most copies; then only documents that are still apart are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.components import connected
from forkcast.llm.word_arrays import WHITE_SPACE, mix, small_batches, text_bytes, window_hashes, word_bounds, word_hashes
from forkcast.operators.joins import join_profile, salted_join
from forkcast.sources.tables import table_path
from forkcast.sources.workspace import materialize

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
# Documents meet in a tile if all minima of one band agree. At a similarity of 0.8 one band of four
# agrees with probability 0.41, so all 48 miss a pair once in 100 billion.
BANDS, MINIMA_PER_BAND = 48, 4
# Documents of a tile are compared in squares of about this many by as many.
SQUARE = 512
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, tiles array<long>, bitmap array<long>"


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, BANDS * MINIMA_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_bounds(data, offsets, WHITE_SPACE)
    hashes = word_hashes(data, starts, ends, lower=True)
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    for first, end in zip(before[:-1], before[1:], strict=True):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(shingles[first : end - SHINGLE_WORDS + 1])
        elif end > first:  # a short text is one shingle; its length keeps it apart from longer ones
            yield mix(window_hashes(hashes[first:end], end - first) + np.uint64(end - first))
        else:
            yield np.zeros(0, np.uint64)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit per possible hash remainder, set where an odd number of shingles fall on it."""
    bits = max(64, 1 << int(len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    smallest = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(shingles), 512):
        np.minimum(smallest, (shingles[first : first + 512, None] * multipliers).min(axis=0), out=smallest)
    return smallest


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = _multipliers()
    band_keys = np.arange(BANDS, dtype=np.uint64)
    for batch in small_batches(batches):
        sizes, sums, others, tiles, bitmaps = [], [], [], [], []
        for shingles in _shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            others.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            key = band_keys
            if len(shingles):
                for column in _minima(shingles, multipliers).reshape(BANDS, MINIMA_PER_BAND).T:
                    key = mix(key * multipliers[0] + column)
            tiles.append(key.view(np.int64))
            bitmaps.append(_bitmap(shingles))
        flat = np.concatenate([np.zeros(0, np.int64), *tiles])
        ends = np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(others, pa.int64())]
        columns += [pa.ListArray.from_arrays(ends, flat), pa.array(bitmaps, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "tiles", "bitmap"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s.tobytes() for s in _shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _similar_enough(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps allow enough shared shingles, for the structs ``a`` and ``b``.

    Every bit in which two bitmaps differ is a shingle that only one document has. Sizes that fit are so
    close that one bitmap is at most twice as long; it is folded, as parities add up.
    """
    n_a, n_b, bits_a, bits_b = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.bitmap"), F.col(f"{b}.bitmap")
    either = lambda x, y: x.bitwiseXOR(y)
    halved = lambda x, n: F.zip_with(F.slice(x, F.lit(1), n), F.slice(x, n + 1, n), either)
    fold = lambda x, other: F.when(F.size(x) > F.size(other), halved(x, F.size(other))).otherwise(x)
    counts = F.zip_with(fold(bits_a, bits_b), fold(bits_b, bits_a), lambda x, y: F.bit_count(either(x, y)))
    apart = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    fits = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return fits & _similar_enough(F.floor((n_a + n_b - apart) / 2), n_a, n_b, percent)


def _verified(percent: int):
    """Keep pairs that share enough shingles, counted exactly."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                passed.append(_similar_enough(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return keep


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose similarity reaches ``percent``."""
    possible = materialize(pairs)
    ids = materialize(possible.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    # Shingles are made anew for the few documents that need them, not kept for the whole corpus.
    sets = join_profile(texts, ids, "doc_id").mapInArrow(_shingle_rows, "doc_id long, shingles binary")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    # One document may be in very many pairs, as the hub of its copies.
    compared = salted_join(possible, side("b"), "b").join(side("a"), "a")
    return materialize(compared.mapInArrow(_verified(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their shingles, directly or through others.

    A document's shingles are its distinct runs of five words, lower-cased in A-Z; a shorter text is one
    shingle. Returns one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable. Null and empty texts have no shingles and stand alone.

    ``docs`` needs an integer ``doc_id``, which stands for one text, and ``text``; other columns are
    ignored. Repeated rows give one row. Rows without a ``doc_id`` cannot be named in a group and are
    left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id IS NOT NULL")
    sketches = materialize(texts.mapInArrow(_sketches, SKETCH))
    equal = ["set_a", "set_b", "n_shingles"]
    first = sketches.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    members = materialize(
        sketches.select("doc_id", *equal).distinct().join(first, equal, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    )
    distinct = sketches.join(members.where("doc_id = first AND n_shingles > 0").select("doc_id"), "doc_id").dropDuplicates(["doc_id"])

    tiles = distinct.select("doc_id", F.explode("tiles").alias("tile"))
    shared = tiles.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1")
    tiles = materialize(tiles.join(shared, "tile"))

    # Copies of one text resemble it more than each other. It is found by the company it keeps: its tiles
    # are the fullest. Each tile's hub is its member with most company, and every document is compared
    # with the best connected hub it meets.
    company = tiles.groupBy("doc_id").agg(F.sum("members").alias("company"))
    hub = F.max(F.struct("company", (-F.col("doc_id")).alias("of"))).alias("hub")
    hubs = tiles.join(company, "doc_id").groupBy("tile").agg(hub)
    tiles = materialize(tiles.join(hubs, "tile").select("tile", "doc_id", "hub"))
    nearest = tiles.where("doc_id != -hub.of").groupBy(F.col("doc_id").alias("a")).agg((-F.max("hub")["of"]).alias("b"))
    sketch = F.struct(F.col("n_shingles").alias("n"), "bitmap")
    one, other = (distinct.select(F.col("doc_id").alias(x), sketch.alias(f"sketch_{x}")) for x in ("a", "b"))
    may_link = _may_be_similar("sketch_a", "sketch_b", percent)
    met = salted_join(materialize(nearest), other, "b").join(one, "a")
    near = _links(met.where(may_link).select("a", "b"), texts, percent)
    joined = connected(near)

    # What is left to compare in a tile are the documents that did not join its hub.
    group = lambda name: joined.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
    placed = (
        tiles.withColumn("hub", -F.col("hub.of"))
        .join(group("doc_id"), "doc_id", "left")
        .join(group("hub"), "hub", "left")
        .select(
            "tile",
            "doc_id",
            F.coalesce("doc_id_group", "doc_id").alias("part"),
            F.coalesce("hub_group", "hub").alias("main"),
        )
    )
    apart = placed.where("part != main").select("tile", F.col("doc_id").alias("a"), F.col("part").alias("part_a"))
    # Most tiles are settled; only the others' documents carry their bitmaps into the comparison. A tile's
    # pairs are cut into squares and dealt out by number, as the work grows faster than the bytes do.
    counts = placed.groupBy("tile").agg(F.count("*").alias("all"), F.count_if(F.col("part") != F.col("main")).alias("open"))
    squares = materialize(
        counts.where("open > 0").select(
            "tile", F.ceil(F.col("open") / SQUARE).alias("rows"), F.ceil(F.col("all") / SQUARE).alias("columns")
        )
    )
    own = lambda name, count: F.array(F.pmod(F.xxhash64(name), count))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    square = ["tile", "row", "column"]
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, row: Column, column: Column) -> DataFrame:
        cut = side.join(squares, "tile").withColumn("row", F.explode(row)).withColumn("column", F.explode(column))
        return cut.drop("rows", "columns").repartition(shuffles, *square)

    left = dealt(apart.join(one, "a"), own("a", F.col("rows")), every("columns"))
    members_of_open = placed.withColumnRenamed("doc_id", "b").join(squares.select("tile"), "tile", "left_semi")
    right = dealt(members_of_open.join(other, "b"), every("rows"), own("b", F.col("columns")))
    once = (F.col("part") == F.col("main")) | (F.col("a") < F.col("b"))
    pairs = left.join(right, square)
    pairs = pairs.where((F.col("part") != F.col("part_a")) & once & may_link)
    further = _links(pairs.select("a", "b").distinct(), texts, percent)

    links = near.unionByName(further)
    groups = connected(links).withColumnRenamed("id", "first")
    return members.join(groups, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id; columns as in ``docs``.

    Of rows repeated with the same ``doc_id`` one stays. Rows without a ``doc_id`` are in no group and all stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select(F.col("component_id"))
    named = docs.join(kept, docs["doc_id"] == kept["component_id"], "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id IS NULL"))
