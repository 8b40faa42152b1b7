"""Periodic runs: stretches of words that repeat with a fixed period at least four times.

A run with a period between ``B`` and ``2 B`` contains a whole aligned block of
``B`` words together with its next copy.  So at each scale ``B = 1, 2, 4, ...``
every block is compared with all windows that begin ``B`` to ``2 B`` words
later: the sum of squared differences of word codes is zero where the window
equals the block.  A number-theoretic transform gives all these sums at once
in exact arithmetic modulo a prime; its steps are products with small
matrices.  Each distance found is a seed that is extended to both sides by
comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pricepulse.llm.text_arrays import mixed, parts, ragged, text_rows, word_array, word_starts

PRIME = 7_340_033
"""7 * 2**20 + 1: sums of 128 products of residues stay exact in a double."""
ROOT = 3
"""Generates all residues other than zero."""
LONGEST_TRANSFORM = 1 << 20

REPEATS = 4
SHORTEST = 6
RADIX = 128
BATCH = 1 << 18
"""Words whose blocks are transformed together."""


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53 in doubles, changed in place to the nearest residue to zero."""
    multiple = x * (1 / PRIME)
    np.rint(multiple, out=multiple)
    multiple *= PRIME
    x -= multiple
    return x


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``size - 1`` of a root of unity of that order."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(size, dtype=np.int64)
    done = 1
    while done < size:
        powers[done:2 * done] = powers[:done] * pow(root, done, PRIME) % PRIME
        done *= 2
    return powers


@lru_cache(maxsize=64)
def _matrix(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """Entry (i, j): power ``i * j`` of a root of unity of order ``size``."""
    return _roots(size, inverse)[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64)


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, without the factor 1/n of the inverse.

    A length is split into two factors, of which the first is at most 128, until
    one matrix is enough.
    """
    n = x.shape[1]
    if n <= RADIX:
        return _reduced(x @ _matrix(n, n, n, inverse))
    rows = min(RADIX, 1 << (n.bit_length() // 2))
    columns = n // rows
    # x[i * columns + j] -> y[k, j], turned by w**(j * k), then transformed along j to out[l * rows + k].
    y = _reduced(np.matmul(_matrix(rows, rows, rows, inverse), x.reshape(-1, rows, columns)))
    y = _reduced(y * _matrix(rows, columns, n, inverse))
    y = transform(y.reshape(-1, columns), inverse).reshape(-1, rows, columns)
    return np.ascontiguousarray(y.transpose(0, 2, 1)).reshape(-1, n)


def equal_windows(codes: np.ndarray, squares: np.ndarray, begins: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks ``codes[b:b + size]`` and distances ``size`` to ``2 size - 1`` at which an equal window begins.

    ``codes`` holds residues and ``squares`` the running sum of their squares;
    ``begins`` are multiples of ``size``, and both arrays reach ``3 size`` beyond
    each.  Equal windows are never missed; about one in seven million others
    passes by chance.
    """
    block = begins // size - begins[0] // size
    marked = np.zeros(block[-1] + 3, dtype=bool)
    marked[block] = marked[block + 1] = marked[block + 2] = True
    place = np.cumsum(marked) - 1
    padded = np.zeros((place[-1] + 1, 2 * size))
    padded[:, :size] = codes[begins[0]:begins[0] + len(marked) * size].reshape(-1, size)[marked]
    spectrum = transform(padded)
    # The window of the next two blocks: shifting the second by half the length changes the sign of odd places.
    window, second = spectrum[place[block + 1]], spectrum[place[block + 2]]
    window[:, ::2] += second[:, ::2]
    window[:, 1::2] -= second[:, 1::2]
    # Products with the transform of the reversed block (places 0, n - 1, ..., 1) give the correlation.
    window[:, 0] *= spectrum[place[block], 0]
    window[:, 1:] *= spectrum[place[block], :0:-1]
    products = transform(_reduced(window), inverse=True)[:, :size]
    products = _reduced(products * float(pow(2 * size, -1, PRIME)))

    # Twice the products is the sum of both squares only where no word differs.
    near = squares[begins[0]:begins[-1] + 3 * size]
    sums = near[size:] - near[:-size]
    own = begins[:, None] - begins[0]
    products *= -2
    products += sums[own + size + np.arange(size)]
    products += sums[own]
    row, distance = np.nonzero(_reduced(products) == 0)
    return begins[row], distance + size


def _extended(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in ``low`` to ``high`` whose words equal those ``period`` later."""
    start, step = at, 64
    while start > low:
        first = max(low, start - step)
        differs = np.flatnonzero(words[first:start] != words[first + period:start + period])
        if len(differs):
            start = first + int(differs[-1]) + 1
            break
        start, step = first, 2 * step
    stop, step = at, 64
    while stop < high - period:
        last = min(high - period, stop + step)
        differs = np.flatnonzero(words[stop:last] != words[stop + period:last + period])
        if len(differs):
            stop += int(differs[0])
            break
        stop, step = last, 2 * step
    return start, stop + period


def _seeds(codes: np.ndarray, squares: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, place and distance of the first of several blocks in line that have an equal window equally far on."""
    sizes = np.diff(rows)
    fits = np.flatnonzero(sizes >= max(REPEATS * size, SHORTEST))
    first = -(-rows[fits] // size)
    number = np.maximum(rows[fits + 1] // size - first, 0)
    begins = ragged(first, number) * size
    row = np.repeat(fits, number)
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(BATCH // size, 1)
    for some in range(0, len(begins), step):
        found = equal_windows(codes, squares, begins[some:some + step], size)
        at.append(found[0])
        distance.append(found[1])
    at, distance = np.concatenate(at), np.concatenate(distance)
    row = row[np.searchsorted(begins, at)]
    inside = at + size + distance <= rows[row + 1]
    row, at, distance = row[inside], at[inside], distance[inside]
    # A run has two blocks in line at least; the keys of neighbours differ by ``2 size``.
    key = at // size * 2 * size + distance
    chosen = np.isin(key + 2 * size, key) & ~np.isin(key - 2 * size, key)
    return row[chosen], at[chosen], distance[chosen]


def periodic_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All runs in rows of word numbers: row, start (in the row), length and period, in that order.

    ``rows`` holds where each row starts in ``words`` (one more than rows).  A run
    has at least four periods and six words, no smaller period, and no
    neighbouring word that continues it.
    """
    longest = int(np.diff(rows).max(initial=0))
    if longest > REPEATS * LONGEST_TRANSFORM:
        raise ValueError(f"a text of {longest} words is too long for exact transforms")
    spare = 3 * max(longest // REPEATS, 1) + 1
    codes = _reduced(np.concatenate([(mixed(words) % np.uint64(PRIME)).astype(np.float64), np.zeros(spare)]))
    squares = np.concatenate([[0], np.cumsum(_reduced(codes ** 2))])
    # The end and the period of the run that goes furthest from each word on.
    reach, step = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    size = 1
    while REPEATS * size <= longest:
        row, at, distance = _seeds(codes, squares, rows, size)
        # Inside a run, windows are also equal at multiples of its period.
        new = (reach[at] < at + size + distance) | (distance % step[at] != 0)
        for r, place, period in sorted(zip(row[new].tolist(), at[new].tolist(), distance[new].tolist()),
                                       key=lambda seed: seed[2]):
            start, stop = _extended(words, place, period, int(rows[r]), int(rows[r + 1]))
            if stop - start >= max(REPEATS * period, SHORTEST) and (start, stop) not in found:
                found[start, stop] = period, r
                further = start + np.flatnonzero(reach[start:stop] < stop)
                reach[further], step[further] = stop, period
        size *= 2
    runs = [(r, start - int(rows[r]), stop - start, period) for (start, stop), (period, r) in found.items()]
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def _collapsed(words: pa.Array, rows: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts without the words that lie in a run after its first period, joined by one space."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    start = rows[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[rows].astype(np.int32)
    left = words.filter(pa.array(kept)).cast(pa.binary()).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), left), " ")


RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def without_repeats(df: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """``df`` with each run of repeated words in column ``text`` cut to its first period, and a column of all runs.

    Words are divided by ASCII white space and numbered from 0; the remaining
    ones are joined by one space.  ``runs`` lists start, length and period of
    every run in the whole text, by start, then period; a column of that name is
    replaced.  A null text becomes an empty one without runs.
    """
    kept = [c for c in df.columns if c.lower() not in (text.lower(), runs.lower())]
    schema = StructType([*(df.schema[c] for c in kept), StructField(text, StringType()), StructField(runs, ArrayType(RUN))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "_text"):
            data, starts = text_rows(part.column("_text"))
            begins = word_starts(data, starts)
            words = word_array(data, begins)
            rows = np.searchsorted(begins, starts)
            found = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), rows)
            offsets = np.searchsorted(found[:, 0], np.arange(len(rows))).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], _collapsed(words, rows, found),
                                              pa.ListArray.from_arrays(pa.array(offsets), values)], schema.names)

    return df.select(*[f"`{c}`" for c in kept], F.col(f"`{text}`").alias("_text")).mapInArrow(cut, schema)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest run, and digests of all runs and of the text without them.

    Of equally long runs the first one counts, then the one with the smaller
    period; start, length, period and exponent_milli (1000 times the length over
    the period, rounded down) are null without a run.
    """
    found = without_repeats(documents.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
