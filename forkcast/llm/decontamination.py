"""Finding benchmark passages in a corpus with one Aho-Corasick automaton.

The windows of all benchmark items are put into a single automaton. Each document is normalised the
same way and read once, whatever the number of items; every window found is mapped back to the words
and characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.word_arrays import NOT_ALPHANUMERIC, small_batches, text_bytes, word_bounds
from forkcast.sources.tables import table_path

ship_with_tasks(__name__)

# Words are lower-cased and everything between them becomes a space.
NORMALISED = bytes(32 if NOT_ALPHANUMERIC[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
AUTOMATON_ITEMS = 100_000

HITS = (
    "row {row}, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word:int,last_word:int,start:int,end:int>>"
)


def _words(text: bytes) -> list[str]:
    """Words of a text, one character per byte.

    They are split as bytes: as characters, some bytes of non-ASCII letters would count as white space.
    """
    return [word.decode("latin-1") for word in text.translate(NORMALISED).split()]


def _normalised(text: bytes) -> str:
    """Words of a text between single spaces, one character per byte."""
    return f" {b' '.join(text.translate(NORMALISED).split()).decode('latin-1')} "


def _windows(text: str | None, size: int) -> set[str]:
    words = _words((text or "").encode())
    return {f" {' '.join(words[i : i + size])} " for i in range(max(1, len(words) - size + 1))} if words else set()


class _Automaton:
    """The windows of some items, built once per Python worker from what is sent to it."""

    def __init__(self, windows: dict[str, tuple[int, list[str]]]) -> None:
        self.windows = windows
        self.machine = None

    def __getstate__(self) -> dict:
        return {"windows": self.windows, "machine": None}

    def hits(self, text: str) -> Iterator[tuple[int, tuple[int, list[str]]]]:
        if self.machine is None:
            self.machine = ahocorasick.Automaton()
            for window, found in self.windows.items():
                self.machine.add_word(window, found)
            self.machine.make_automaton()
        return self.machine.iter(text)


def _automata(benchmark: DataFrame, window: int) -> Iterator[_Automaton]:
    """Automata over at most ``AUTOMATON_ITEMS`` items each; most benchmarks need one."""
    items, windows = 0, {}
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).toLocalIterator():
        for passage in _windows(row["text"], window):
            windows.setdefault(passage, (passage.count(" ") - 1, []))[1].append(row["item"])
        items += 1
        if items % AUTOMATON_ITEMS == 0 and windows:
            yield _Automaton(windows)
            windows = {}
    if windows:
        yield _Automaton(windows)


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, into: str = "benchmark") -> DataFrame:
    """Add the struct column ``into``: what each document shares with the benchmark.

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    struct holds ``n_words``, ``n_hit`` (words inside any passage found), ``item_ids`` (sorted, of the
    items those passages belong to) and ``spans`` (merged runs of hit words, with their first and last
    word and their bytes in the UTF-8 text, end excluded).

    ``docs`` needs ``text``; its other columns are passed through. Null and empty texts have no words
    and no hits; null and empty items match nothing; items with a null id are named "". Equal items all
    count. The benchmark passes through the driver item by item and goes to the tasks in automata of a
    bounded number of items, one after the other in memory.
    """
    spark = docs.sparkSession
    shared = [spark.sparkContext.broadcast(a) for a in _automata(benchmark, window)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends, before = word_bounds(data, offsets, NOT_ALPHANUMERIC)
            texts = [_normalised(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
            for part in shared:
                for i, text in enumerate(texts):
                    read, words = 0, 0
                    for end, (size, items) in part.value.hits(text):
                        # The window ends with the space at `end`; the spaces up to there count words.
                        words += text.count(" ", read, end)
                        read = end
                        runs, ids = found.setdefault(i, ([], set()))
                        runs.append((words - size, words))
                        ids.update(item or "" for item in items)
            n_words, n_hit, ids, spans = np.diff(before), [0] * len(batch), [[]] * len(batch), [[]] * len(batch)
            for i, (runs, items) in found.items():
                merged: list[list[int]] = []
                for first, end in sorted(runs):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([first, end])
                n_hit[i] = sum(end - first for first, end in merged)
                ids[i] = sorted(items)
                spans[i] = [
                    {
                        "first_word": first,
                        "last_word": end - 1,
                        "start": int(starts[before[i] + first] - offsets[i]),
                        "end": int(ends[before[i] + end - 1] - offsets[i]),
                    }
                    for first, end in merged
                ]
            span = pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    pa.array(n_words, pa.int64()),
                    pa.array(n_hit, pa.int64()),
                    pa.array(ids, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(span)),
                ],
                ["row", "n_words", "n_hit", "item_ids", "spans"],
            )

    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    tagged = docs.select(F.struct(*kept).alias("row"), F.col("text").cast("string").alias("text"))
    hits = tagged.mapInArrow(scan, HITS.format(row=tagged.schema["row"].dataType.simpleString()))
    return hits.select("row.*", F.struct("n_words", "n_hit", "item_ids", "spans").alias(into))


def is_contaminated(hits: Column, one_word_in: int = 20) -> Column:
    """True where at least one word in ``one_word_in`` belongs to a benchmark passage."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * one_word_in >= hits["n_words"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    hits = F.col("benchmark")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated; columns as in ``docs``."""
    found = find_passages(docs, benchmark, into="benchmark_hits")
    return found.where(~is_contaminated(F.col("benchmark_hits"))).select(*[F.col(f"`{c}`") for c in docs.columns])
