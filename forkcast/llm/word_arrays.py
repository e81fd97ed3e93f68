"""Words of whole Arrow batches as NumPy arrays.

Text operators that compare word sequences need a number per word, not the word. Here the words of
a batch are found and hashed together, on the bytes Arrow already holds, so the cost per word is a
few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from forkcast.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SEGMENT = 1 << 20  # bytes hashed at a time, to keep temporary arrays small
BATCH_BYTES = 4 << 20  # text whose words are held as arrays at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _separators(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


# ASCII white space, and every ASCII character that is no digit or letter.
WHITE_SPACE = _separators(b" \t\n\x0b\x0c\r")
NOT_ALPHANUMERIC = _separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
    if lower:
        values[65:91] = values[97:123]
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and where each text begins (one more than texts).

    Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` (with a column ``text``) in batches of bounded text.

    Arrays over the words take many times the memory of the text, and rows vary in length. A longer text
    is a batch of its own.
    """
    for batch in batches:
        _, offsets = text_bytes(batch["text"])
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's edge ends a word even where no separator stands between two texts.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    split = edges[inside[edges] & inside[edges + 1]]
    starts[split] = ends[split] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, *, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word's bytes; with ``lower``, A-Z count as a-z."""
    values = _byte_values(lower)
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers = inverses = np.zeros(0, dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT, side="right")))
        low, high = starts[first], ends[last - 1]
        if len(powers) <= high - low:
            powers, inverses = _powers(1 << int(high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        # Dividing by the power at the word's start makes its hash independent of its place.
        hashes[first:last] = (sums[e] - sums[s]) * inverses[s]
        first = last
    return mix(hashes + (ends - starts).astype(np.uint64))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd number, and their inverses modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.full(count, base, dtype=np.uint64)) for base in (_ODD, inverse))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` hashes; one per possible start.

    Runs are put together from runs of 1, 2, 4, ... so the cost grows with the number of bits of
    ``size``.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, covered, run, length = np.zeros(count, dtype=np.uint64), 0, hashes, 1
    while True:
        if size & length:
            total = mix(total * _ODD + run[covered : covered + count])
            covered += length
        if covered == size:
            return total
        run = mix(run[:-length] * _ODD + run[length:])
        length *= 2


def window_starts(words_before: np.ndarray, size: int) -> np.ndarray:
    """Starts of all windows of ``size`` words that lie within one text."""
    counts = np.maximum(0, np.diff(words_before) - size + 1)
    skipped = np.repeat(words_before[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(counts.sum()) + skipped
