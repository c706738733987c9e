"""64-bit hashes of the words in Arrow string columns, computed a block at a time.

Text stays UTF-8 bytes.  A word is a run of bytes that are not separators;
A-Z count as a-z and every other byte as itself.  Each byte adds a random
number times a power of an odd base, so a word's hash is a difference of
running sums, scaled back by its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER] | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the n + 1 offsets; null is empty."""
    column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset) if offsets else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def hash_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: start and end byte, hash, and each text's first word (n + 1 entries)."""
    inside = is_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's start also starts a word
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")))
        size = int(ends[high - 1] - origin)
        up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[origin : origin + size]] * up[:size], out=sums[1:])
        at = starts[low:high] - origin
        hashes[low:high] = (sums[ends[low:high] - origin] - sums[at]) * down[at]
        low = high
    return starts, ends, mix(hashes), np.searchsorted(starts, offsets)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n if len(total) else 0):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total + np.uint64(n))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most so many bytes of text each, or one row."""
    sizes = texts_of(batch.column(column))[1]
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + most_bytes, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high

