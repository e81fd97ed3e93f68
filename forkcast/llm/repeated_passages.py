"""Removing passages that an earlier document already has.

The words from any place in a text to its end are a suffix, and a passage repeats where two suffixes
begin with the same words. Suffixes are split into groups that fit a task by a prefix inside the passage:

1. Of all short prefixes that stand in a passage, the one with the smallest hash names its group. Equal
   passages have it in the same place, and so do most neighbours, which therefore stay together. A group
   that only one document has leads to no repeat, and most of the corpus ends here.
2. Where very many suffixes share a short prefix, their group is split by the longest one, the passage.
3. Sorting a group brings equal passages together: each run of them is a node of the suffix tree at
   passage depth, and its smallest document keeps the passage. Neighbouring repeats are put together to
   one, as long as it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.word_arrays import WHITE_SPACE, mix, small_batches, text_bytes, window_hashes, word_bounds, word_hashes
from forkcast.sources.tables import table_path
from forkcast.sources.workspace import materialize

ship_with_tasks(__name__)

PREFIX_WORDS = 8
# Suffixes sorted at a time, which bounds the memory of a task.
SUFFIXES_PER_RANGE = 1_000_000
LEAST_RANGES = 16
REPEATS = "doc_id long, start int, places int"
SUFFIXES = "suffix_range int, doc_ids binary, starts binary, places binary, passages binary"


def _running(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``size`` consecutive values."""
    length = 1
    while length * 2 <= size:
        values, length = pick(values[:-length], values[length:]), length * 2
    rest = size - length
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _sampled(prefixes: np.ndarray, size: int) -> np.ndarray:
    """Which suffixes have the smallest prefix hash of some ``size`` neighbours."""
    if len(prefixes) < size:
        return np.zeros(len(prefixes), dtype=bool)
    smallest = _running(prefixes, size, np.minimum)
    edge = np.zeros(size - 1, dtype=np.uint64)
    return _running(np.concatenate([edge, smallest, edge]), size, np.maximum) == prefixes


class _Texts:
    """Word hashes of a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends, self.before = word_bounds(self.data, self.offsets, WHITE_SPACE)
        self.hashes = word_hashes(self.data, self.starts, self.ends)


def _sample_prefixes(passage: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = _Texts(batch["text"])
            prefixes = window_hashes(texts.hashes, PREFIX_WORDS)
            found = [np.zeros(0, np.uint64)]
            for first, end in zip(texts.before[:-1], texts.before[1:], strict=True):
                own = prefixes[first : max(first, end - PREFIX_WORDS + 1)]
                found.append(np.unique(own[_sampled(own, passage - PREFIX_WORDS + 1)]))
            counts = [len(f) for f in found[1:]]
            doc_ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(batch)), counts)))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "prefix"])

    return sample


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run begins: the last key doesn't go on by one, or another one changes."""
    if not len(keys[-1]):
        return np.zeros(0, np.int64)
    changed = keys[-1][1:] != keys[-1][:-1] + 1
    for key in keys[:-1]:
        changed |= key[1:] != key[:-1]
    return np.flatnonzero(np.append(True, changed))


def _repeated(doc_ids: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Which passages (two hashes each) a smaller document among these has too."""
    order = np.lexsort(passages.T)
    docs, sorted_passages = doc_ids[order], passages[order]
    nodes = np.flatnonzero(np.append(True, (sorted_passages[1:] != sorted_passages[:-1]).any(axis=1))[: len(order)])
    later = np.zeros(len(order), bool)
    if len(nodes):
        later[order] = docs > np.repeat(np.minimum.reduceat(docs, nodes), np.diff(np.append(nodes, len(docs))))
    return later


def _candidate_suffixes(passage: int, ranges: int):
    """Suffixes whose group other documents have too, as runs of neighbouring places, by range of groups."""

    def rows(kind: np.ndarray, docs: np.ndarray, at: np.ndarray, passages: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = _runs(kind, docs, at)
        places = np.diff(np.append(first, len(at)))
        for one in np.unique(kind):
            runs = kind[first] == one
            columns = [docs[first][runs], at[first][runs].astype(np.int32), places[runs].astype(np.int32), passages[kind == one] if len(passages) else passages]
            arrays = [pa.array([one], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["suffix_range", "doc_ids", "starts", "places", "passages"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = _Texts(batch["text"])
            # A word's hash is the same in both; those of a passage are independent.
            whole = [window_hashes(h, passage) for h in (texts.hashes, mix(texts.hashes + np.uint64(1)))]
            groups = _running(window_hashes(texts.hashes, PREFIX_WORDS), passage - PREFIX_WORDS + 1, np.minimum)
            chosen, crowded = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for i, (known, full) in enumerate(zip(batch["prefixes"], batch["crowded"], strict=True)):
                first, end = texts.before[i], texts.before[i + 1]
                own = groups[first : max(first, end - passage + 1)].view(np.int64)
                known, full = known.values.to_numpy(), full.values.to_numpy(zero_copy_only=False)
                found = np.flatnonzero(np.isin(own, known))
                chosen.append(first + found)
                crowded.append(np.isin(own[found], known[full]))
            at, passages = np.concatenate(chosen), np.stack([w[np.concatenate(chosen)] for w in whole], axis=1)
            row = np.searchsorted(texts.before, at, side="right") - 1
            docs, places = batch["doc_id"].to_numpy()[row], at - texts.before[row]
            group = np.where(np.concatenate(crowded), passages[:, 0], groups[at])
            ranged = (mix(group) >> np.uint64(32)).astype(np.int64) * ranges >> 32
            # A passage goes on with its smallest document only; for the others the answer is known, so a
            # passage that very many documents share reaches its group once per batch.
            later = _repeated(docs, passages)
            yield from rows(ranged[~later], docs[~later], places[~later], passages[~later])
            spread = np.full(np.count_nonzero(later), int(batch["doc_id"][0].as_py()) % ranges)
            yield from rows(spread, docs[later], places[later], passages[:0])

    return collect


def _repeats(suffixes: pa.Table) -> pa.Table:
    """Runs of places in one range whose passage a smaller document has too."""
    found = [np.zeros((0, 3), np.int64)]
    open_runs, passages = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.uint64)]
    for batch in suffixes.to_batches(max_chunksize=64):
        for row in batch.to_pylist():
            runs = np.stack([np.frombuffer(row["doc_ids"], np.int64), *(np.frombuffer(row[c], np.int32) for c in ("starts", "places"))], axis=1)
            (open_runs if row["passages"] else found).append(runs)
            passages.append(np.frombuffer(row["passages"], np.uint64).reshape(-1, 2))
    docs, starts, places = np.concatenate(open_runs).T
    run = np.repeat(np.arange(len(docs)), places)
    at = np.arange(len(run)) - np.repeat(np.cumsum(places) - places, places) + starts[run]
    later = _repeated(docs[run], np.concatenate(passages))
    run, at = run[later], at[later]
    first = _runs(run, at)
    found.append(np.stack([docs[run[first]], at[first], np.diff(np.append(first, len(at)))], axis=1))
    columns = np.concatenate(found).T
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "start", "places"])


def _without(passage: int):
    """Texts without the words of repeated passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends, before = word_bounds(data, offsets, WHITE_SPACE)
            n_removed, kept = np.zeros(len(batch), np.int64), []
            for i, found in enumerate(batch["repeats"].to_pylist()):
                first, end = before[i], before[i + 1]
                words = data[offsets[i] : offsets[i + 1]].tobytes().translate(_ONE_SPACE).split()
                if found:
                    begins = np.array([r["start"] for r in found])
                    stops = begins + np.array([r["places"] for r in found]) - 1 + passage
                    edges = np.bincount(begins, minlength=end - first + 1) - np.bincount(stops, minlength=end - first + 1)
                    removed = np.cumsum(edges)[: end - first] > 0
                    n_removed[i] = removed.sum()
                    words = [words[j] for j in np.flatnonzero(~removed)]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(np.diff(before), pa.int64()), pa.array(n_removed), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept_text"],
            )

    return cut


_ONE_SPACE = bytes(32 if WHITE_SPACE[b] else b for b in range(256))


def remove_repeated_passages(docs: DataFrame, *, passage: int = 50, into: str = "passages") -> DataFrame:
    """Remove every word inside a passage that a document with a smaller id also has.

    A passage is ``passage`` consecutive words; words are runs of anything but ASCII white space, and
    are compared unchanged. Added is the struct column ``into`` with ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words between single spaces. All passages are judged on the texts as
    given, so the result doesn't depend on any order.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are passed through. A ``doc_id``
    stands for one text: repeated rows get the same result, and repeats within one document stay. Rows
    without a ``doc_id``, null and empty texts, and texts shorter than a passage lose nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id IS NOT NULL")
    sampled = texts.mapInArrow(_sample_prefixes(passage), "doc_id long, prefix long")
    shared = sampled.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    shared = materialize(shared.select("prefix", "n"))
    # A prefix names the group of as many suffixes as hold it within their passage.
    reach = passage - PREFIX_WORDS + 1
    total = shared.agg(F.sum("n")).first()[0] or 0
    ranges = max(LEAST_RANGES, math.ceil(total * reach / SUFFIXES_PER_RANGE))
    shared = shared.select("prefix", (F.col("n") * reach > SUFFIXES_PER_RANGE).alias("crowded"))
    by_doc = sampled.join(shared, "prefix").groupBy("doc_id").agg(F.collect_set(F.struct("prefix", "crowded")).alias("groups"))
    by_doc = by_doc.select("doc_id", F.col("groups.prefix").alias("prefixes"), F.col("groups.crowded").alias("crowded"))
    suffixes = texts.join(by_doc, "doc_id").mapInArrow(_candidate_suffixes(passage, ranges), SUFFIXES)
    repeats = suffixes.groupBy("suffix_range").applyInArrow(_repeats, REPEATS)
    found = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "places")).alias("repeats")).withColumnRenamed("doc_id", "found_id")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("long").alias("doc_key"), F.col("text").cast("string").alias("text"))
    joined = rows.join(found, F.col("doc_key") == F.col("found_id"), "left").select("row", "text", "repeats")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return joined.mapInArrow(_without(passage), schema).select("row.*", F.struct("n_words", "n_removed", "kept_text").alias(into))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    left = F.col("passages")
    return remove_repeated_passages(docs).select(
        "doc_id", left["n_words"].alias("n_words"), left["n_removed"].alias("n_removed"), F.sha2(left["kept_text"], 256).alias("kept_sha256")
    )
