"""Byte-level BPE: texts to token ids and back, with a given table of merge ranks.

A text is split into pre-tokens (words with their leading space, numbers, runs
of signs, white space).  A minimal perfect hash resolves every pre-token that is
itself in the vocabulary; each other one is merged pair by pair from a heap over
its linked bytes.  All pre-tokens of a part are split, hashed and looked up
together as arrays.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from pricepulse.llm.text_arrays import mixed, parts, ragged, range_hashes, text_rows

LETTER, NUMBER, SPACE, SIGN = 1, 2, 3, 4

REMEMBERED = 100_000
"""Merged pre-tokens that a worker remembers before it starts over (a cache only)."""


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file of ``base64(token) rank`` lines, read by the driver."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or sign."""
    import regex

    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = ord("!")
    every = points.tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def pre_token_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin among the code points of all rows on end.

    ``rows`` holds where each row starts.  Together the pre-tokens cover every
    text: a contraction (``'s 't 're 've 'm 'll 'd``), a run of letters, of
    numbers or of signs with one space before it, or white space without the
    last space before such a run.
    """
    n = len(points)
    kind = _character_kinds()[points]
    opens = np.zeros(n + 1, dtype=bool)
    opens[rows] = True
    before = np.zeros(n, dtype=np.uint8)
    before[1:] = kind[:-1]
    before[opens[:-1]] = 0
    after = np.zeros(n, dtype=np.uint8)
    after[:-1] = kind[1:]
    after[opens[1:]] = 0
    blank = points == 32
    joined = np.zeros(n, dtype=bool)
    joined[1:] = blank[:-1]
    joined &= before != 0
    run = kind != before
    starts = run & ~joined
    white = kind == SPACE
    starts[white] = (run | ((after != 0) & (after != SPACE)))[white]

    quotes = np.flatnonzero(starts & (points == ord("'")))
    if len(quotes):
        tail = np.concatenate([points, np.zeros(2, points.dtype)])
        one, two = tail[quotes + 1], tail[np.minimum(quotes + 2, n + 1)]
        left = np.ones(n + 3, dtype=bool)  # whether the row ends before this position
        left[:n + 1] = opens
        left[n] = True
        first = ~left[quotes + 1]
        second = first & ~left[np.minimum(quotes + 2, n + 1)]
        length = np.where(first & np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for pair in ("re", "ve", "ll"):
            length[second & (one == ord(pair[0])) & (two == ord(pair[1]))] = 3
        short = length > 0
        quotes, length = quotes[short], length[short]
        starts[quotes + 1] = False
        starts[quotes[length == 3] + 2] = False
        ends = quotes + length
        inside = ends < n
        # What follows starts anew, except that white space keeps its own rule.
        starts[ends[inside]] = True
    return np.flatnonzero(starts)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys fill exactly n slots.

    Keys fall into small buckets; each bucket, largest first, gets the first
    displacement that sends its keys to free slots.  A bucket with one key
    stores its slot itself.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.buckets = n // 4 + 1
        self.moves = np.zeros(self.buckets, dtype=np.int64)
        self.keys = np.zeros(n, dtype=np.uint64)
        self.places = np.zeros(n, dtype=np.int64)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        ends = np.cumsum(sizes)
        free = np.ones(n, dtype=bool)
        tries = np.arange(256, dtype=np.uint64)[:, None]
        for b in np.argsort(-sizes, kind="stable"):
            members = order[ends[b] - sizes[b]:ends[b]]
            if len(members) < 2:
                break
            base = np.uint64(0)
            while True:
                found = self._slots(keys[members][None, :], tries + base, n)
                ordered = np.sort(found, axis=1)
                fits = free[found].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    k = int(np.argmax(fits))
                    self.moves[b] = int(base) + k
                    slots = found[k]
                    break
                base += np.uint64(len(tries))
            free[slots] = False
            self.keys[slots] = keys[members]
            self.places[slots] = members
        alone = np.flatnonzero(sizes == 1)
        members, slots = order[ends[alone] - 1], np.flatnonzero(free)
        self.moves[alone] = -slots - 1
        self.keys[slots] = keys[members]
        self.places[slots] = members

    @staticmethod
    def _slots(keys: np.ndarray, moves: np.ndarray, n: int) -> np.ndarray:
        return (mixed(keys + moves * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the array that the hash was made from; -1 if it is none of them."""
        move = self.moves[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slot = np.where(move < 0, -move - 1,
                        self._slots(keys, np.maximum(move, 0).astype(np.uint64), len(self.keys)))
        return np.where(self.keys[slot] == keys, self.places[slot], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the pair of lowest rank, leftmost first.

    A heap entry holds a pair's rank above the place of its first byte; it is
    stale once ``pair`` holds another entry for that place.
    """
    n, rank_of = len(piece), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [-1 if (rank := rank_of(piece[i:i + 2])) is None else rank << 32 | i for i in range(n - 1)]
    heap = [entry for entry in pair if entry >= 0]
    pair.append(-1)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry & 0xFFFFFFFF
        if pair[i] != entry:
            continue
        j = after[i]
        k = after[i] = after[j]
        pair[i] = pair[j] = after[j] = -1
        if k < n:
            before[k] = i
            if (rank := rank_of(piece[i:after[k]])) is not None:
                pair[i] = rank << 32 | i
                heappush(heap, pair[i])
        if (h := before[i]) >= 0:
            pair[h] = -1
            if (rank := rank_of(piece[h:k])) is not None:
                pair[h] = rank << 32 | h
                heappush(heap, pair[h])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class BytePairCodec:
    """Encodes and decodes Arrow columns with one vocabulary, tokens given by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        ends = np.cumsum([len(token) for token in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        self.whole = PerfectHash(range_hashes(data, np.concatenate([[0], ends[:-1]]), ends))
        self._ranks: dict[bytes, int] = {}
        self._merged: dict[bytes, bytes] = {}
        self._array: pa.Array | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ranks": {}, "_merged": {}, "_array": None}

    def _tokens(self) -> pa.Array:
        if self._array is None:
            self._array = pa.array(self.tokens, pa.large_binary())
        return self._array

    def _merge(self, piece: bytes) -> bytes:
        """Ids of a pre-token as 32-bit integers on end."""
        ids = self._merged.get(piece)
        if ids is None:
            if not self._ranks:
                self._ranks = {token: rank for rank, token in enumerate(self.tokens)}
            if len(self._merged) >= REMEMBERED:
                self._merged.clear()
            ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
            if len(piece) <= 64:
                self._merged[piece] = ids
        return ids

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null or empty text has none."""
        data, rows = text_rows(column)
        if len(data) == 0:
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(rows), np.int32)), pa.array([], pa.int32()))
        at = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.searchsorted(at, rows)
        pre = pre_token_starts(points, first)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(pre), [None, pa.py_buffer(np.append(at[pre], len(data)).astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct, which = words.dictionary, words.indices.to_numpy()
        edges, raw = distinct.buffers()[1:]
        edges = np.frombuffer(edges, np.int64)[:len(distinct) + 1]
        ids = self.whole.find(range_hashes(np.frombuffer(raw, np.uint8)[:edges[-1]], edges[:-1], edges[1:]))
        # Equal hashes prove nothing: a token counts only if its bytes are the same.
        same = pc.equal(self._tokens().take(pa.array(np.maximum(ids, 0))), distinct).to_numpy(zero_copy_only=False)
        missed = np.flatnonzero((ids < 0) | ~same)

        text = raw.to_pybytes()
        merged = [self._merge(text[a:b]) for a, b in zip(edges[missed].tolist(), edges[missed + 1].tolist())]
        counts = np.ones(len(distinct), dtype=np.int64)
        counts[missed] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        starts = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), dtype=np.int32)
        flat[starts] = ids
        flat[ragged(starts[missed], counts[missed])] = np.frombuffer(b"".join(merged), np.int32)
        out = flat[ragged(starts[which], counts[which])]
        offsets = np.concatenate([[0], np.cumsum(counts[which])])
        by_row = offsets[np.searchsorted(pre, first)]
        return pa.ListArray.from_arrays(pa.array(by_row.astype(np.int32)), pa.array(out))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row's ids stand for; a null row gives empty bytes."""
        ids = ids.fill_null([]) if ids.null_count else ids
        offsets = ids.offsets.to_numpy()
        flat = ids.values.slice(offsets[0], offsets[-1] - offsets[0])
        taken = pa.array(self.tokens, pa.binary()).take(flat).cast(pa.large_binary())
        if len(taken) == 0:
            return pa.array([b""] * len(ids), pa.binary())
        by_token = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset:taken.offset + len(taken) + 1]
        by_row = by_token[offsets - offsets[0]]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(by_row.tobytes()),
                                                                   taken.buffers()[2]]).cast(pa.binary())


def _with_column(df: DataFrame, source: str, field: StructField, convert, split=iter) -> DataFrame:
    """``df`` with one more column, made from ``source`` batch by batch; it replaces one of the same name.

    ``split`` cuts the batches, whose source column is named ``_source``, into smaller ones.
    """
    kept = [c for c in df.columns if c.lower() != field.name.lower()]
    columns = [f"`{c}`" for c in kept]
    schema = StructType([df.schema[c] for c in kept] + [field])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], convert(batch.column(len(kept)))],
                                             names=[*kept, field.name])

    return df.selectExpr(*columns, f"`{source}` AS `_source`").mapInArrow(add, schema)


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` as an integer array.

    The vocabulary (a fixed table) is broadcast.  A null or empty text gives an
    empty array; special tokens are ordinary text.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokens))

    return _with_column(df, text, StructField(ids, ArrayType(IntegerType())), lambda column: codec.value.encode(column),
                        split=lambda batches: parts(batches, "_source"))


def decode(df: DataFrame, tokens: list[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids in column ``ids`` stand for."""
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokens))
    return _with_column(df, ids, StructField(decoded, BinaryType()), lambda column: codec.value.decode(column))


def token_digests(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Per document: token count, SHA-256 of its ids (little-endian, 32 bits each) and of the decoded bytes.

    Encodes each text, decodes the ids again and keeps only the digests, so
    two tokenisations can be compared without storing either.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(tokens))
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            ids = codec.value.encode(part.column("text"))
            offsets = ids.offsets.to_numpy()
            raw, width = ids.values.to_numpy().astype("<u4").tobytes(), 4
            decoded = codec.value.decode(ids)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
                pa.array([hashlib.sha256(raw[width * a:width * b]).hexdigest() for a, b in zip(offsets, offsets[1:])],
                         pa.string()),
                pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded], pa.string())], names=names)

    return documents.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
