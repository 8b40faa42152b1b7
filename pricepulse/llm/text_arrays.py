"""Text columns of Arrow batches as numpy byte arrays, and hashes of their parts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 18
"""Text is worked on in parts of about so many bytes; a longer text is a part of its own."""

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_FACTOR = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


def text_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows on end, and where each row starts (one more than rows).

    A null counts as empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    bytes_ = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[starts[0]:starts[-1]]
    return bytes_, starts - starts[0]


def parts(batches: Iterator[pa.RecordBatch], text: str = "text",
          part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``part_bytes`` of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // part_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` values each, on end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def word_starts(data: np.ndarray, starts: np.ndarray, space: np.ndarray = IS_SPACE) -> np.ndarray:
    """Positions where a run of bytes other than ASCII white space (or those marked in ``space``) begins in its row."""
    solid = ~space[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = starts[:-1][starts[:-1] < starts[1:]]
    begins[first] = solid[first]
    return np.flatnonzero(begins)


def word_array(data: np.ndarray, begins: np.ndarray, space: np.ndarray = IS_SPACE) -> pa.Array:
    """The words that begin at ``begins`` (all of ``data``, from :func:`word_starts`) as an Arrow array of bytes."""
    solid = ~space[data]
    before = np.concatenate([np.cumsum(solid, dtype=np.int64)[begins] - 1, [np.count_nonzero(solid)]])
    return pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(before), pa.py_buffer(data[solid])])


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value, one to one."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    def series(factor: int) -> np.ndarray:
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return series(_FACTOR), series(pow(_FACTOR, -1, _WRAP))


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``data[begins[i]:ends[i]]``: equal bytes, equal hash, wherever they lie.

    A polynomial over the bytes; prefix sums give all ranges in one pass.
    """
    size = max(4 * PART_BYTES, 1 << int(len(data)).bit_length())
    powers, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * powers[:len(data)], out=total[1:])
    return mixed((total[ends] - total[begins]) * inverse[begins])
