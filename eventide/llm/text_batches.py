"""Texts of an Arrow batch as one byte array, and the words in it.

Python tasks see a batch of texts as UTF-8 bytes with the offset of each text,
so that splitting and hashing are array operations, never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
# Bytes of letters: a-z, A-Z, and all bytes of characters beyond ASCII.
LETTERS = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)
# Every byte as itself, with A-Z in lower case.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and
    the last one ends). A null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in each stay under ``limit`` bytes, and lists
    under ``limit`` values, unless it is a single one. This bounds a task's memory,
    whatever the row count."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        # sums of 64 bits, as the sizes of a batch may add up to more than 32 hold
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes marked in ``inside``, none crossing
    from one text to the next, and the index of the first run of each text."""
    change = np.ones(len(inside) + 1, bool)
    change[1:-1] = inside[1:] != inside[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    marked = inside[cuts[:-1]]
    starts, ends = cuts[:-1][marked], cuts[1:][marked]
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from prefix sums of one
    polynomial over all bytes; equal spans get equal hashes wherever they lie."""
    powers = np.full(len(data) + 1, _MULTIPLIER, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, pow(_MULTIPLIER, -1, 2**64), np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts])
