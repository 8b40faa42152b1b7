"""Context-triggered piecewise hashing: short fingerprints that stay alike when a text is edited.

A rolling hash over the last seven bytes ends a piece wherever it meets the
text's block size, so an edit moves only the pieces around it.  Each piece gives
one character.  A fingerprint reads ``block:signature:signature`` with the
signatures for the block size and for twice that size; two fingerprints are
compared by edit distance where they share a block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricepulse.llm.text_arrays import mixed, parts, range_hashes, text_rows

SMALLEST_BLOCK = 3
PIECES = 64
"""A text's block size is the smallest (3, 6, 12, ...) that gives it about this many pieces or fewer."""

WINDOW = 7
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _levels(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each place's rolling hash can be halved: a piece ends there for block 3 * 2**k up to that k; else -1."""
    values = mixed(np.arange(1, 257)).astype(np.uint32)[data]
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    rolling = values.copy()
    for back in range(1, WINDOW):
        part = values[:-back] << np.uint32(4 * back) ^ values[:-back] >> np.uint32(32 - 4 * back)
        part[place[back:] < back] = 0
        rolling[back:] += part
    rolling = mixed(rolling).astype(np.uint32) | np.uint32(1 << 31)
    lowest = (rolling & (~rolling + np.uint32(1))).astype(np.float64)
    return np.where(rolling % SMALLEST_BLOCK == 0, np.log2(lowest).astype(np.int8), np.int8(-1))


def _signatures(data: np.ndarray, starts: np.ndarray, levels: np.ndarray, level: np.ndarray) -> pa.Array:
    """One signature per row with the pieces that its ``level`` ends."""
    sizes = np.diff(starts)
    ends = levels >= np.repeat(level, sizes)
    ends[starts[1:][sizes > 0] - 1] = True
    stop = np.flatnonzero(ends) + 1
    begin = np.concatenate([[0], stop[:-1]])[:len(stop)].astype(np.int64)
    letters = ALPHABET[(range_hashes(data, begin, stop) % np.uint64(64)).astype(np.int64)]
    offsets = np.searchsorted(begin, starts).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets.tobytes()),
                                                           pa.py_buffer(letters.tobytes())])


def fingerprint_texts(column: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty, whose signatures are empty."""
    data, starts = text_rows(column)
    level = np.ceil(np.log2(np.maximum(np.diff(starts) / (SMALLEST_BLOCK * PIECES), 1))).astype(np.int8)
    levels = _levels(data, starts)
    return pc.binary_join_element_wise(
        pa.array(SMALLEST_BLOCK * 2 ** level.astype(np.int64)).cast(pa.string()),
        _signatures(data, starts, levels, level), _signatures(data, starts, levels, level + np.int8(1)), ":")


def with_fingerprint(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of column ``text``; a column of that name is replaced.

    Equal texts have equal fingerprints, whatever rows they come with.
    """
    kept = [c for c in df.columns if c.lower() != fingerprint.lower()]
    schema = StructType([df.schema[c] for c in kept] + [StructField(fingerprint, StringType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], fingerprint_texts(part.columns[-1])],
                                             names=[*kept, fingerprint])

    return df.select(*[f"`{c}`" for c in kept], F.col(f"`{text}`").alias("_text")).mapInArrow(add, schema)


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprints are, 0 to 1: one less the edit distance over the longer signature.

    Fingerprints whose block sizes differ by more than a factor of two share no
    signature and are 0; equal ones are 1; null if either is null.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    a, b = F.split(left, ":"), F.split(right, ":")
    size_a, size_b = (F.get(x, F.lit(0)).cast("long") for x in (a, b))

    def score(i: int, j: int) -> Column:
        x, y = F.get(a, F.lit(i)), F.get(b, F.lit(j))
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    return (F.when(left == right, 1.0)
            .when(size_a == size_b, F.greatest(score(1, 1), score(2, 2)))
            .when(size_a == 2 * size_b, score(1, 2))
            .when(2 * size_a == size_b, score(2, 1))
            .when(left.isNotNull() & right.isNotNull(), 0.0))
