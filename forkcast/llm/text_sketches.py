"""Fingerprints of texts that tell how much of one is in another, however unequal their lengths.

A text is the set of its shingles, and its fingerprint keeps the hash of every shingle that falls below a
fixed part of all hashes. So a fingerprint grows with its text, those of parts add up to that of the whole,
and the share of common hashes estimates the share of common text, for a sentence in a book as well as for
two books. Shingles are runs of bytes, so texts without spaces between words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.word_arrays import mix, small_batches, text_bytes
from forkcast.sources.tables import table_path

ship_with_tasks(__name__)

SHINGLE = 16  # bytes, from the start of a character on
ONE_IN = 16  # shingles kept, on average
BYTES_AT_ONCE = 1 << 17  # text hashed at a time; its hashes take eight times as much and should fit a core's cache
# A kept hash is written as its first 36 bits, in six characters that sort like the numbers they stand for.
HASH_CHARS = 6
_DIGITS = np.frombuffer(b"-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", np.uint8)
_HASHES = 1 << 6 * HASH_CHARS


def _digits(values: np.ndarray) -> np.ndarray:
    """The characters of each value, one row each."""
    shifts = 6 * np.arange(HASH_CHARS - 1, -1, -1, dtype=np.uint64)
    return _DIGITS[(values[:, None] >> shifts & np.uint64(63)).astype(np.int64)]


LIMIT = _digits(np.array([_HASHES // ONE_IN], np.uint64)).tobytes().decode()


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every shingle of the texts, and the byte it starts at; a shorter text is one shingle."""
    sizes = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(SHINGLE, np.uint8)])
    # Every place of the bytes read as a number of eight of them.
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = (data & 0xC0) != 0x80
    for back in range(1, SHINGLE):  # too near to the end of their text
        ends = offsets[1:] - back
        starts[ends[ends >= offsets[:-1]]] = False
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    hashes = mix(mix(eight[: len(data)] + np.uint64(SHINGLE)) + eight[8 : 8 + len(data)])[starts]
    alone = [data[offsets[i] : offsets[i + 1]].tobytes().ljust(SHINGLE, b"\0") for i in short]
    first, second = np.frombuffer(b"".join(alone), "<u8").reshape(-1, 2).T
    own = mix(mix(first + sizes[short].astype(np.uint64)) + second)
    return np.concatenate([hashes, own]), np.concatenate([np.flatnonzero(starts), offsets[short]])


def _sketch(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    hashes, places = _shingles(data, offsets)
    values = hashes >> np.uint64(64 - 6 * HASH_CHARS)
    text_at = lambda places: np.searchsorted(offsets, places, side="right") - 1
    # Most shingles are dropped, so the text they are from is looked up for the others only.
    kept = np.flatnonzero(values < np.uint64(_HASHES // ONE_IN))
    rows, chosen = text_at(places[kept]), values[kept]
    # A text whose shingles all lie above the limit keeps the smallest, so that only empty texts have none.
    without = np.diff(offsets) > 0
    without[rows] = False
    if without.any():
        rest = np.flatnonzero(np.repeat(without, np.diff(offsets))[places])
        smallest = np.full(len(texts), _HASHES, np.uint64)
        np.minimum.at(smallest, text_at(places[rest]), values[rest])
        rows, chosen = np.append(rows, np.flatnonzero(without)), np.append(chosen, smallest[without])
    keys = np.unique(rows.astype(np.uint64) << np.uint64(6 * HASH_CHARS) | chosen)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(6 * HASH_CHARS)) * HASH_CHARS
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(_digits(keys).ravel()))


def _fingerprints(texts: pa.Array) -> pa.Array:
    _, offsets = text_bytes(texts)
    cuts = np.unique([0, *np.flatnonzero(np.diff(offsets[:-1] // BYTES_AT_ONCE)) + 1, len(texts)]).tolist()
    return pa.concat_arrays([pa.array([], pa.string()), *(_sketch(texts[a:b]) for a, b in pairwise(cuts))])


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of every text, as a string; null and empty texts have an empty one.

    Equal texts have equal fingerprints.
    """
    return _fingerprints(texts)


def _hashes(fingerprints: Column) -> Column:
    return F.regexp_extract_all(fingerprints, F.lit("." * HASH_CHARS), F.lit(0))


def merged(first: Column, second: Column) -> Column:
    """The fingerprint of two texts taken together."""
    both = F.array_sort(F.array_distinct(_hashes(F.concat(first, second))))
    below = F.filter(both, lambda h: h < LIMIT)
    return F.array_join(F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1)), "")


def likeness(first: Column, second: Column) -> Column:
    """About which part of the shorter text is in the longer one, from 0 to 1.

    Equal fingerprints give 1, also those of two empty texts; an empty text is not like any other.
    """
    a, b = _hashes(first), _hashes(second)
    shared = F.size(F.array_intersect(a, b)) / F.greatest(F.least(F.size(a), F.size(b)), F.lit(1))
    # Not a CASE: inside one, Spark would split a fingerprint anew wherever its hashes are named.
    return F.greatest(shared, (first == second).cast("double"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its edited text and three fingerprints; the last row of a range only lends its text."""
    waiting = None
    for batch in small_batches(batches):
        batch = batch.append_column("fingerprint", _fingerprints(batch["text"]))
        batch = pa.concat_batches([waiting, batch]) if waiting else batch
        texts = batch["text"].to_pylist()
        done = pa.array([i for i, lent in enumerate(batch["lent"].to_pylist()[:-1]) if not lent], pa.int64())
        edited = pa.array([_edit(texts[i], texts[i + 1]) for i in done.to_pylist()], pa.string())
        own, following = batch["fingerprint"].take(done), batch["fingerprint"].take(pc.add(done, 1))
        yield pa.RecordBatch.from_arrays([batch["row"].take(done), batch["text"].take(done), edited, own, _fingerprints(edited), following], _COMPARED)
        waiting = batch.slice(len(batch) - 1)


_COMPARED = ["row", "text", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"]


def _edit(text: str | None, following: str | None) -> str:
    text, following = text or "", following or ""
    replaced = len(text) // 3
    return text[: len(text) - replaced] + following[:replaced]


def compare_with_edits(docs: DataFrame, *, into: str = "compared") -> DataFrame:
    """Fingerprint every text, an edited version of it, and the next document.

    In the edited version the last third gives way to the beginning of the next document. The struct column
    ``into`` holds ``edited`` (that text), ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``.

    Documents follow each other by falling ``doc_id``, and the first follows the last. As many characters
    are taken as were removed, or all if the next text has fewer. Null texts count as empty; rows with the
    same ``doc_id`` follow each other in an order of their texts; rows without one have no next document, so
    only their own fingerprint is not null.

    Texts are shuffled once, into ranges of ``doc_id``. Where a range ends, the next one's first document
    is copied to it, so the documents between two ranges need no task that sees all of them.
    """
    spark = docs.sparkSession
    # The text travels once, next to the other columns.
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (into, "text")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long").alias("id")).where("id IS NOT NULL").withColumn("at", F.col("id").cast("double"))
    bounds = ids.agg(F.percentile_approx("at", [i / (n + 1) for i in range(1, n + 1)], 10 * n)).first()[0]
    inner = sorted(set(bounds or [0.0]))
    ranges = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol="at", outputCol="range")
    # One row per range.
    firsts = ranges.transform(ids).groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()
    lends = [(r["id"], firsts[(i + 1) % len(firsts)]["range"]) for i, r in enumerate(firsts)]
    lends = F.broadcast(spark.createDataFrame(lends, "id long, borrower double"))

    placed = ranges.transform(rows.where("id IS NOT NULL").withColumn("at", F.col("id").cast("double"))).join(lends, "id", "left")
    own, lent = F.struct("range", F.lit(False).alias("lent")), F.struct(F.col("borrower").alias("range"), F.lit(True).alias("lent"))
    placed = placed.select("row", "id", "text", F.inline(F.when(F.col("borrower").isNull(), F.array(own)).otherwise(F.array(own, lent))))
    ordered = placed.repartitionByRange(n, "range").sortWithinPartitions("range", "lent", F.desc("id"), F.xxhash64("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in _COMPARED[1:])
    compared = ordered.select("row", "text", "lent").mapInArrow(_compare, schema)
    alone = rows.where("id IS NULL").select("row", "text", fingerprint("text").alias("fingerprint"))
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != into]
    return compared.unionByName(alone, allowMissingColumns=True).select(*columns, F.struct(*_COMPARED[2:]).alias(into))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, next to that of an edited version and its likeness to other texts.

    ``near_edited`` shows how well a fingerprint finds its document again once a third of it was replaced,
    ``near_next`` how seldom it takes another document for it.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = compare_with_edits(docs).select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "compared.*")
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
