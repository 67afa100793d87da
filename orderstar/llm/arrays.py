"""Numpy helpers over Arrow text columns, shared by the operators that read whole texts.

A batch of texts is handled as one flat array plus row offsets, in chunks whose
size is bounded in bytes, so a worker's memory follows the chunk (or the single
longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_SEED = 0x5EED


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, last_row, utf8_bytes, offsets)`` over a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    _, offsets_buffer, data_buffer = column.buffers()
    if n == 0:
        return
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of many spans of one flat array: a keyed sum over the positions within each span."""

    def __init__(self, alphabet: int):
        self.letters = mix64(np.arange(1, alphabet + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.keys = self._keys(256)

    @staticmethod
    def _keys(n: int) -> np.ndarray:
        return mix64(np.arange(n, dtype=np.uint64) + np.uint64(_SEED << 20)) | np.uint64(1)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``values[start:end]``; spans are non-empty, ascending and do not overlap."""
        if len(starts) == 0:
            return np.zeros(0, np.uint64)
        lengths = ends - starts
        if int(lengths.max()) > len(self.keys):
            self.keys = self._keys(int(lengths.max()) * 2)
        firsts = np.cumsum(lengths) - lengths
        where = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(firsts, lengths)
        spans = values if int(lengths.sum()) == len(values) else values[where + np.repeat(starts, lengths)]
        return mix64(np.add.reduceat(self.letters[spans] * self.keys[where], firsts) + lengths.astype(np.uint64))


def ragged_take(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start:start + count]`` for each pair, without a Python loop."""
    total = int(counts.sum())
    if total == 0:
        return flat[:0]
    firsts = np.cumsum(counts) - counts
    return flat[np.repeat(starts - firsts, counts) + np.arange(total, dtype=np.int64)]
