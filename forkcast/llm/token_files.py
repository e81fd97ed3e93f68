"""Token ids in a compact file format, ready to be read by a training job.

Documents are tokenized in order of their id, or in another order that is asked for, and written in blocks. Within a block, ids are replaced
by their frequency rank, so that common tokens get small numbers, and each rank takes one to four
bytes. The lengths stand apart from the bytes, four to a control byte, which lets a reader turn a
whole block back into ids with a few table lookups.

A block is one row of a Parquet table: Spark's own writer puts it on any storage and commits it once,
also when a task is repeated. Blocks carry their rank table, so each can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.functions.shipping import ship_with_tasks
from forkcast.llm.word_arrays import small_batches, text_bytes
from forkcast.sources.tables import table_path
from forkcast.sources.workspace import run_dir

ship_with_tasks(__name__)

BATCHED_PIECES = 256  # pieces the tokenizer gets as one string
REMEMBERED_BYTES = 32 << 20  # pieces of text whose ids a task keeps for its next blocks

BLOCKS = "part int, block int, doc_ids binary, n_tokens binary, ranked_ids binary, control binary, data binary"
BLOCK_ROWS = pa.schema(
    [("part", pa.int32()), ("block", pa.int32())]
    + [(name, pa.binary()) for name in ("doc_ids", "n_tokens", "ranked_ids", "control", "data")]
)
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
# Punctuation that never belongs to the word before it, nor to the name of a special token.
CLOSING = np.isin(np.arange(256), list(b'.,;:!?%&#$*"'))
# Byte lengths of the four numbers of every control byte, two bits each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
LOW_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    sizes = 1 + (numbers > 0xFF).astype(np.int64) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    codes[: len(numbers)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    at = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for byte in range(4):
        longer = sizes > byte
        if not longer.any():
            break
        data[at[longer] + byte] = (numbers[longer] >> np.uint32(8 * byte)) & np.uint32(0xFF)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` was given."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[at].astype(np.uint32)
    for byte in range(1, int(sizes.max(initial=1))):
        numbers |= padded[at + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers & LOW_BYTES[sizes]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes of several ranges, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """A byte-level tokenizer, and for each of its tokens whether it begins with a space."""
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    begins_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    return tokenizer, begins_with_space


class BatchTokenizer:
    """Tokenizes many texts at once, every distinct piece of text only once.

    A byte-level tokenizer never joins characters across a single space between two words, from a word
    to the punctuation after it, or from a line to the word that begins the next. So a text may be cut
    there and the ids of the pieces put together again. Ids of pieces are kept for later calls, up to
    REMEMBERED_BYTES of text; then the memory starts anew.
    """

    def __init__(self, tokenizer: Tokenizer, begins_with_space: np.ndarray) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer, self.begins_with_space = tokenizer, begins_with_space
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.pool = np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each text has."""
        cuts = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 2:
            # Some white space outside ASCII begins with one of these four bytes.
            plain = np.ones(256, dtype=bool)
            plain[:33] = plain[[0xC2, 0xE1, 0xE2, 0xE3]] = False
            cuts[1:-2] = (data[1:-1] == 32) & (data[:-2] > 32) & plain[data[2:]]
            letters = LETTERS[data]
            # Accented Latin letters: all second bytes after 0xC3 but those of the signs × and ÷.
            letters[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            cuts[1:-1] |= letters[:-1] & CLOSING[data[1:]]
            # Only after a single line break: several are split in another way before a word.
            one_break = (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 128)
            cuts[2:-1] |= one_break & plain[data[2:]]
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        if len(bounds) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        coded = pieces.dictionary_encode()
        which = self._places(coded.dictionary)[coded.indices.to_numpy()]
        taken = self.sizes[which]
        before = np.concatenate([[0], np.cumsum(taken)])
        ids = self.pool[_ranges(self.starts[which], taken)]
        return ids, np.diff(before[np.searchsorted(bounds, offsets)])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the distinct ``pieces`` stand among the known ones, once the new ones are encoded."""
        if self.known.nbytes > REMEMBERED_BYTES:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        if new.any():
            places[new] = len(self.known) + np.arange(np.count_nonzero(new))
            unseen = pieces.filter(pa.array(new))
            pool, starts, sizes = self._encode_distinct(unseen)
            self.known = pa.concat_arrays([self.known, unseen])
            self.starts = np.append(self.starts, starts + len(self.pool))
            self.sizes = np.append(self.sizes, sizes)
            self.pool = np.append(self.pool, pool)
        return places

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids with each piece's place and length in it."""
        data, offsets = text_bytes(pieces)
        spaces = np.concatenate([[0], np.cumsum(data == 32)])
        regular = (data[offsets[:-1]] == 32) & (np.diff(spaces[offsets]) == 1)
        texts = pieces.to_pylist()
        together = [t for t, r in zip(texts, regular, strict=True) if r]
        alone = self._encode([t for t, r in zip(texts, regular, strict=True) if not r])
        joined = self._encode(["".join(together[i : i + BATCHED_PIECES]) for i in range(0, len(together), BATCHED_PIECES)])
        pool = np.fromiter(chain.from_iterable(joined + alone), dtype=np.uint32)
        n_joined = sum(map(len, joined))
        # A regular piece has one space, in front: its first token is the one that begins with it.
        heads = np.flatnonzero(self.begins_with_space[pool[:n_joined]])
        starts, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        starts[regular], sizes[regular] = heads, np.diff(np.append(heads, n_joined))
        lengths = np.array([len(ids) for ids in alone], dtype=np.int64)
        starts[~regular], sizes[~regular] = n_joined + np.cumsum(lengths) - lengths, lengths
        return pool, starts, sizes


STORED_ORDER = ["_metadata.file_name", "_metadata.row_index"]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 2, order: list[str] | None = None) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending ``doc_id`` order.

    ``order`` names other columns to sort by; ``STORED_ORDER`` keeps the order in which Spark wrote ``docs``.
    ``end_id`` follows every document. Null and empty texts are written as that id alone; repeated rows
    are written as often as they come, and rows without a ``doc_id`` stand first. ``tokenizer_file`` is
    the definition of a byte-level tokenizer; it is read here and sent to the tasks. The folder must not
    exist yet.
    """
    # A Python worker loads it once for all of its tasks.
    loaded = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = BatchTokenizer(*loaded.value), TaskContext.get().partitionId()
        for block, batch in enumerate(small_batches(batches)):
            tokens, counts = tokenizer.encode(*text_bytes(batch["text"]))
            tokens = np.insert(tokens, np.cumsum(counts), end_id)
            row = {"part": part, "block": block, "doc_ids": _id_bytes(batch["doc_id"])}
            row |= {"n_tokens": (counts + 1).astype("<i8").tobytes(), **_block_row(tokens)}
            yield pa.RecordBatch.from_pylist([row], schema=BLOCK_ROWS)

    keys = [F.col(c).alias(f"key_{i}") for i, c in enumerate(order or ["doc_id"])]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keys)
    names = ordered.columns[2:]
    ordered = ordered.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def _block_row(tokens: np.ndarray) -> dict[str, bytes]:
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack(rank[tokens])
    return {"ranked_ids": ranked.astype("<u4").tobytes(), "control": control, "data": data}


MISSING_ID = np.iinfo(np.int64).min


def _id_bytes(ids: pa.Array) -> bytes:
    return ids.fill_null(MISSING_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes()


def read_tokens(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """Read token files back: one row per document, with its place in the whole stream.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers) and, unless ``with_ids`` is off, ``ids``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["n_tokens"], "<i8")
                ends = np.cumsum(counts)
                ranks = unpack(row["control"], row["data"], int(ends[-1]))
                ids = np.frombuffer(row["ranked_ids"], "<u4")[ranks]
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                bounds = list(zip(ends - counts, ends, strict=True))
                columns = [
                    pa.array(doc_ids, mask=doc_ids == MISSING_ID),
                    pa.array(np.full(len(counts), row["part"], np.int32)),
                    pa.array(np.full(len(counts), row["block"], np.int32)),
                    pa.array(ends - counts),
                    pa.array(counts),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in bounds], pa.int64()),
                ]
                names = ["doc_id", "part", "block", "offset", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, part int, block int, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    docs = spark.read.parquet(path).mapInArrow(decode, schema)
    # Sums per block, then per part: only the parts, one per written file, pass through one task.
    blocks = _block_sizes(spark, path)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size"))
    whole = Window.orderBy("part")
    within = Window.partitionBy("part").orderBy("block")
    parts = parts.select("part", (F.sum("size").over(whole) - F.col("size")).alias("part_start"))
    starts = blocks.withColumn("before", F.sum("size").over(within) - F.col("size")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("part_start") + F.col("before")).alias("block_start"))
    placed = docs.join(starts, ["part", "block"]).withColumn("start", F.col("block_start") + F.col("offset"))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)


def _block_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids in each block, from the counts alone."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(np.frombuffer(n, "<i8").sum()) for n in batch["n_tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["part"], batch["block"], pa.array(sizes, pa.int64())], ["part", "block", "size"])

    return spark.read.parquet(path).select("part", "block", "n_tokens").mapInArrow(total, "part int, block int, size long")


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read every document's place and checksum from them."""
    return tokenize(spark.read.parquet(table_path(data_dir, "documents")))


def tokenize(docs: DataFrame, tokenizer_file: str | None = None, *, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` to token files in a new folder of the job, and list the documents in them.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), order=order)
    return read_tokens(docs.sparkSession, path, with_ids=False)


def tokenize_as_stored(docs: DataFrame) -> DataFrame:
    """:func:`tokenize` in the order in which ``docs`` stand in their files; by ``doc_id`` if they come from none."""
    try:
        docs.select(*STORED_ORDER)
    except AnalysisException:
        return tokenize(docs)
    return tokenize(docs, order=STORED_ORDER)
