"""Packing token pieces into as few sequences of one length as possible, none cut that fits whole.

Only the number of pieces of each length matters for the packing, so the plan
is made from at most one count per length, however many documents there are.
Tables addressed by sum tell which single lengths, pairs and triples fill a gap
exactly; a combination is used as often as its lengths are available.  Where
none fills the gap, the longest piece that fits goes in first.  Pieces then
find their place by their number among the pieces of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from pricepulse.llm.storage import settled
from pricepulse.llm.text_arrays import parts, ragged, text_rows

CAPACITY = 1024
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""How the byte-level vocabulary splits a text before merging."""

TEXT_PART = 1 << 22

# Bytes after a space that surely begin no white space, so that the space opens a new word.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:] = True
_SOLID[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class Gaps:
    """Which one, two or three available lengths add up to a gap."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.have = counts > 0
        lengths = np.flatnonzero(self.have)
        self.pairs = np.zeros(2 * len(counts), dtype=np.int64)
        for i, length in enumerate(lengths):
            self.pairs[length + lengths[i:]] += 1

    def use(self, pieces: Counter, times: int) -> None:
        """Take the pieces away and forget the sums of lengths that ran out."""
        for length, number in pieces.items():
            self.counts[length] -= number * times
            if self.counts[length] == 0:
                self.pairs[length + np.flatnonzero(self.have)] -= 1
                self.have[length] = False

    def _free(self, taken: Counter, *lengths: int) -> bool:
        need = Counter(lengths)
        return all(self.counts[x] >= taken[x] + n for x, n in need.items())

    def _pair(self, gap: int, taken: Counter, longest: int) -> tuple[int, int] | None:
        if self.pairs[gap] == 0:
            return None
        first = np.arange(min(gap - 1, longest), (gap - 1) // 2, -1)
        for a in first[self.have[first] & self.have[gap - first]]:
            if self._free(taken, a, gap - a):
                return int(a), int(gap - a)
        return None

    def filling(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """Available lengths that fill ``gap`` exactly: the fewest, and among those the longest."""
        if self.have[gap] and self._free(taken, gap):
            return (gap,)
        if pair := self._pair(gap, taken, gap):
            return pair
        first = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in first[self.have[first] & (self.pairs[gap - first] > 0)]:
            pair = self._pair(gap - int(a), taken + Counter([int(a)]), int(a))
            if pair and self._free(taken, int(a), *pair):
                return int(a), *pair
        return None

    def longest(self, gap: int, taken: Counter) -> int | None:
        """The longest available length of at most ``gap``."""
        for length in np.flatnonzero(self.have[:gap + 1])[::-1]:
            if self._free(taken, length):
                return int(length)
        return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows of whole numbers.

    Columns: length, first (number of the first piece meant, counted within its
    length), each (pieces of this length per sequence), sequence (of the first
    piece), offset.  Piece ``first + i`` goes to sequence ``sequence + i // each``
    at ``offset + i % each * length``.  Rows are ordered by length and first.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    gaps, used, rows, sequence = Gaps(left), np.zeros(capacity + 1, dtype=np.int64), [], 0
    while gaps.have.any():
        longest = int(np.flatnonzero(gaps.have)[-1])
        pieces, gap = Counter([longest]), capacity - longest
        while gap:
            more = gaps.filling(gap, pieces)
            if more is None:
                one = gaps.longest(gap, pieces)
                if one is None:
                    break
                more = (one,)
            pieces.update(more)
            gap -= sum(more)
        times, offset = min(int(left[x]) // n for x, n in pieces.items()), 0
        for length, number in pieces.items():
            rows.append((length, used[length], number, sequence, offset))
            used[length] += number * times
            offset += number * length
        gaps.use(pieces, times)
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]):
    import tiktoken

    return tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                             special_tokens={})


def encoded_rows(column: pa.Array, tokens: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts on end, and where each text's ids start (one more than rows).

    A null counts as empty text.  Texts are cut before every space that begins
    a word, where the split pattern always cuts too, and each distinct part is
    encoded once.
    """
    encoder = _encoder(tokens)
    data, rows = text_rows(column)
    cut = np.zeros(len(data), dtype=bool)
    cut[:-1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
    cut[rows[1:-1][rows[1:-1] < len(data)] - 1] = False
    cut[rows[:-1][rows[:-1] < rows[1:]]] = True
    begins = np.flatnonzero(cut)
    offsets = np.append(begins, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(begins),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    distinct, which = words.dictionary, words.indices.to_numpy()
    if len(distinct) == 0:
        return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)

    # Words that begin with a space can be encoded in one go; the first word of a text might join the one before it.
    _, ends, raw = distinct.buffers()
    ends, raw = np.frombuffer(ends, np.int64)[:len(distinct) + 1], np.frombuffer(raw, np.uint8)
    sizes = np.diff(ends)
    spaced = np.zeros(len(distinct), dtype=bool)
    long = np.flatnonzero(sizes > 1)
    spaced[long] = (raw[ends[long]] == 0x20) & _SOLID[raw[ends[long] + 1]]
    alone = np.flatnonzero(~spaced)
    together = np.flatnonzero(spaced)
    text = raw[ragged(ends[together], sizes[together])].tobytes().decode()
    ids = [encoder.encode_to_numpy(text, disallowed_special=())]
    token_ends = np.cumsum(_token_sizes(tokens)[ids[0]])
    counts = np.zeros(len(distinct), dtype=np.int64)
    counts[together] = np.diff(np.searchsorted(token_ends, np.cumsum(sizes[together]), side="right"), prepend=0)
    for i in alone:
        ids.append(np.array(encoder.encode_ordinary(raw[ends[i]:ends[i + 1]].tobytes().decode()), np.uint32))
        counts[i] = len(ids[-1])
    first = np.zeros(len(distinct), dtype=np.int64)
    order = np.concatenate([together, alone])
    first[order] = np.cumsum(counts[order]) - counts[order]
    flat = np.concatenate(ids)[ragged(first[which], counts[which])]
    by_word = np.concatenate([[0], np.cumsum(counts[which])])
    return flat, by_word[np.searchsorted(begins, rows)]


@lru_cache(maxsize=1)
def _token_sizes(tokens: tuple[bytes, ...]) -> np.ndarray:
    return np.array([len(t) for t in tokens], dtype=np.int64)


def token_pieces(documents: DataFrame, tokens: list[bytes], end: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Each text's token ids and the id ``end``, in pieces of at most ``capacity``.

    ``tokens`` holds the vocabulary by id.  A longer text is cut into pieces of
    ``capacity`` ids, of which the first may be shorter; a null or empty text
    is the id ``end`` alone.  Columns: doc_id (as given, null or repeated ids
    too), piece, start (ids of the same text before it), length and ids (32-bit
    little-endian integers).
    """
    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType())])
    vocabulary = documents.sparkSession.sparkContext.broadcast(tuple(tokens))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, part_bytes=TEXT_PART):
            flat, starts = encoded_rows(part.column("text"), vocabulary.value)
            flat = np.insert(flat, starts[1:], end).astype("<u4")
            starts = starts + np.arange(len(starts))
            sizes = np.diff(starts)
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = ragged(np.zeros(len(sizes), np.int64), number)
            short = sizes - (number - 1) * capacity
            start = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, short[row], capacity)
            offsets = pa.py_buffer(np.append((starts[:-1][row] + start) * 4, len(flat) * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(flat)])], schema.names)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the task that read each row and its number among the rows of its length there."""
    schema = StructType([*pieces.schema.fields, StructField("_task", IntegerType()), StructField("_nth", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(1, dtype=np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            if len(length) and length.max() >= len(seen):
                seen = np.concatenate([seen, np.zeros(int(length.max()) + 1 - len(seen), np.int64)])
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=len(seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task, np.int32)),
                                              pa.array(nth)], schema.names)

    return pieces.mapInArrow(number, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each goes to (sequence_id) and its place there (offset).

    Column ``length`` must lie between 1 and ``capacity``, else the job fails.
    The pieces of a sequence follow each other without a gap from offset 0 on.
    All other columns are carried along, so keep them narrow and join large ones
    later, or pass them and accept their way through one shuffle.
    """
    valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    checked = pieces.withColumn("length", F.when(valid, F.col("length").cast("long")).otherwise(
        F.raise_error(F.lit(f"a piece's length must lie between 1 and {capacity}"))))
    stored = settled(_numbered(checked), "packing")
    by_task = stored.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    lengths, first, each, sequence, offset = plan.T.copy()
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    tasks = by_task.select("length", "_task", before.alias("_before"))
    rows = stored.join(tasks, ["length", "_task"]).withColumn("_nth", F.col("_nth") + F.col("_before"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_length", "_nth"))
            at = np.empty(len(length), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(some):
                    low, high = starts[length[some[0]]], starts[length[some[0]] + 1]
                    at[some] = low + np.searchsorted(first[low:high], nth[some], side="right") - 1
            turn = nth - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence[at] + turn // each[at]),
                 pa.array(offset[at] + turn % each[at] * length)], schema.names)

    rows = rows.withColumn("_length", F.col("length")).withColumn("length", F.col("length").cast(pieces.schema["length"].dataType))
    return rows.select(*[f"`{c}`" for c in pieces.columns], "_length", "_nth").mapInArrow(place, schema)


def packed_sequences(documents: DataFrame, tokens: list[bytes], end: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """The token ids to train on: one row per sequence with its ids and where each document's piece starts in it."""
    pieces = pack(token_pieces(documents, tokens, end, capacity), capacity)
    row = F.struct("offset", "doc_id", "ids")
    ordered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(row)).alias("pieces"))
    return ordered.select("sequence_id", F.expr("aggregate(pieces, X'', (a, p) -> a || p.ids)").alias("ids"),
                          F.col("pieces.offset").alias("offsets"), F.col("pieces.doc_id").alias("doc_ids"))


def packed_pieces(documents: DataFrame, tokens: list[bytes], end: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum in place of its token ids."""
    pieces = token_pieces(documents, tokens, end, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
