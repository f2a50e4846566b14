"""Whole-column text helpers for code that runs on Arrow batches inside tasks.

A word is a run of bytes other than the space and the control characters 9 to
13. These are single bytes in UTF-8, so words can be found on the raw bytes of
a whole column at once, without a loop over texts.
"""

from __future__ import annotations

import contextlib
import ctypes
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20_240_607)
#: One random 64-bit value for each byte; word hashes are polynomials over them.
BYTE_KEYS = _random.integers(1, 2**64, 256, np.uint64, endpoint=False)
BYTE_KEYS[SPACE] = 0
LOWER_KEYS = BYTE_KEYS.copy()
LOWER_KEYS[65:91] = BYTE_KEYS[97:123]
#: Odd factors that tell the places in an n-gram apart.
PLACE_KEYS = _random.integers(1, 2**63, 64, np.uint64, endpoint=False) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece have ``limit`` bytes at most; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offset of each value in them; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a text column: byte spans, and the number of the first word of each text.

    ``between`` marks the bytes that separate words.
    """

    def __init__(self, texts: pa.Array, between: np.ndarray = SPACE) -> None:
        self.data, self.offsets = text_bytes(texts)
        inside = ~between[self.data]
        edges = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        closes[last] = inside[last]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sums = run_hashes(self.data[self.starts[0] :], self.starts - self.starts[0], LOWER_KEYS if lower else BYTE_KEYS)
        return mix(sums + (self.ends - self.starts).astype(np.uint64) * PLACE_KEYS[-1])

    def owners(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def run_hashes(data: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A polynomial over the bytes from each start to the next; the first start is 0 and spaces count nothing."""
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int(lengths.max()), BASE)]))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return np.add.reduceat(keys[data] * powers[place], starts)


def filled(column: pa.Array) -> np.ndarray:
    """A number column with 0 for null."""
    return column.fill_null(0).to_numpy(zero_copy_only=False)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that start at each word, the last n - 1 left out; text ends are ignored."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(size, np.uint64(n))
    for k in range(n):
        total += hashes[k : k + size] * PLACE_KEYS[k]
    return mix(total)


def pack(**columns: np.ndarray | pa.Array) -> bytes:
    """Named columns as compressed bytes: numbers byte plane by byte plane, binary values as lengths and content."""
    parts = []
    for name, column in columns.items():
        if isinstance(column, pa.Array):
            content, offsets = text_bytes(column)
            parts += [(name, "lengths", len(column), planes(np.diff(offsets).astype(np.uint32))), (name, "content", len(content), squeeze(content, 9))]
        else:
            parts.append((name, column.dtype.str, len(column), planes(column)))
    return pickle.dumps(parts)


def unpack(packed: bytes) -> dict[str, np.ndarray | pa.Array]:
    """The columns given to ``pack``."""
    columns: dict[str, np.ndarray | pa.Array] = {}
    for name, kind, size, data in pickle.loads(packed):
        if kind == "content":
            offsets = np.concatenate([[0], np.cumsum(columns[name], dtype=np.int64)])
            columns[name] = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(expand(data, size))])
        else:
            dtype = np.dtype(np.uint32 if kind == "lengths" else kind)
            columns[name] = np.ascontiguousarray(np.stack([np.frombuffer(expand(x, size), np.uint8) for x in data], 1)).view(dtype).ravel()
    return columns


def planes(column: np.ndarray) -> list[bytes]:
    """The first bytes of all numbers, then the second bytes, and so on, each compressed."""
    return [squeeze(np.ascontiguousarray(x)) for x in np.ascontiguousarray(column).view(np.uint8).reshape(len(column), column.dtype.itemsize).T]


def squeeze(content: np.ndarray, level: int = 1) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(pa.py_buffer(content), asbytes=True) if len(content) else b""


def expand(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers wait for their next task beside other processes."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # a C library without malloc_trim
        ctypes.CDLL(None).malloc_trim(0)
