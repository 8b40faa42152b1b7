"""Phrases of two to four words that occur together more often than their parts suggest.

Inside a part of
the texts, words are numbered by frequency, so that neighbouring words are
cells of a square that is densest in one corner: full tiles of it are counted
with one array per tile, the others as sorted coordinates.  Frequent pairs are
numbered again in the same way, and a pair followed by a pair is three words.
Spark adds up the counts of all parts.

A longer phrase can only be frequent if both phrases of one word less in it
are.  So each length takes one pass over the texts, which counts 64-bit keys of
the phrases, and the last pass counts the phrases themselves.  A bit table of
fixed size, broadcast between passes, marks the frequent keys and rules out
nearly all other phrases; it never rules out a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.storage import settled
from pricepulse.llm.text_arrays import IS_SPACE, mixed, parts, range_hashes, text_rows, word_array, word_starts

LONGEST = 4
TEXT_PART = 1 << 22
TILE = 1024
FILTER_BITS = 1 << 26

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = True
_OUTSIDE = IS_SPACE | IS_BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def pair_counts(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes ``left * size + right`` in order, and how often each occurs.

    Pairs lie in tiles of a ``size`` by ``size`` square.  A tile with many pairs
    is counted by direct address, the pairs of all others are sorted.
    """
    across = size // TILE + 1
    tile = left // TILE * across + right // TILE
    full = np.bincount(tile, minlength=1) >= TILE * TILE // 16
    codes, counts = [], []
    dense = full[tile]
    for t in np.flatnonzero(full):
        inside = tile == t
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        codes.append((t // across * TILE + used // TILE) * size + t % across * TILE + used % TILE)
        counts.append(cells[used])
    sparse = np.unique(left[~dense] * size + right[~dense], return_counts=True)
    codes, counts = np.concatenate([*codes, sparse[0]]), np.concatenate([*counts, sparse[1]])
    order = np.argsort(codes, kind="stable")
    return codes[order], counts[order]


class Phrases(NamedTuple):
    """Distinct phrases of some texts: the words they are made of (one column per place), keys and counts."""

    words: pa.Array
    members: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def texts(self) -> pa.Array:
        return pc.binary_join_element_wise(*(self.words.take(pa.array(m)) for m in self.members.T), " ")


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def text_phrases(column: pa.Array, longest: int, tables: list[np.ndarray]) -> Iterator[Phrases]:
    """The distinct words of the texts, then their phrases of 2, 3, ... ``longest`` words.

    ``tables[k]`` marks the keys of the frequent phrases of ``k + 1`` words; those that
    it does not mark, and all longer phrases with one of them inside, are left out.
    """
    data, rows = text_rows(column)
    data = _LOWER[data]
    begins = word_starts(data, rows, _OUTSIDE)
    words = word_array(data, begins, _OUTSIDE).dictionary_encode()
    ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    if len(ids) == 0:
        return
    ends, raw = names.buffers()[1:]
    ends = np.frombuffer(ends, np.int64)[:len(names) + 1]
    keys = range_hashes(np.frombuffer(raw, np.uint8)[:ends[-1]], ends[:-1], ends[1:])
    names = names.cast(pa.string())
    passed = np.cumsum(IS_BREAK[data], dtype=np.int64)[begins] + np.searchsorted(rows, begins, side="right")
    joined = passed[1:] == passed[:-1]

    at, members, counts = np.arange(len(ids)), np.arange(len(names))[:, None], np.bincount(ids, minlength=len(names))
    for size in range(1, longest + 1):
        if size <= len(tables):
            frequent = np.flatnonzero(_passes(tables[size - 1], keys))
            order = frequent[np.argsort(-counts[frequent], kind="stable")]
            rank = np.full(len(keys), -1, dtype=np.int64)
            rank[order] = np.arange(len(order))
            ids, members, keys, counts = rank[ids], members[order], keys[order], counts[order]
        yield Phrases(names, members, keys, counts)
        if size < longest:
            # ``here[i]`` is the phrase that begins at word i; one that begins there and one at the next word overlap.
            here = np.full(len(begins), -1, dtype=np.int64)
            here[at] = ids
            at = np.flatnonzero((here[:-1] >= 0) & (here[1:] >= 0) & joined)
            left, right, across = here[at], here[at + 1], len(keys)
            codes, counts = pair_counts(left, right, across)
            ids = np.searchsorted(codes, left * across + right)
            first, second = codes // max(across, 1), codes % max(across, 1)
            keys = mixed(keys[first] * np.uint64(3) + keys[second])
            members = np.column_stack([members[first], members[second][:, -1]])


def _by_language(documents: DataFrame, schema: str, found: Callable[[pa.Array], Iterator[tuple]]) -> DataFrame:
    """The columns that ``found`` gives for the texts of one language at a time, after its name."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, part_bytes=TEXT_PART):
            for lang in pc.unique(part.column("lang")):
                some = part.filter(pc.equal(part.column("lang"), lang))
                for columns in found(some.column("text")):
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(columns[0]), pa.string()), *columns],
                                                     names=["lang", *(c.split()[0] for c in schema.split(", "))])

    return documents.mapInArrow(count, f"lang string, {schema}")


def _word_counts(documents: DataFrame, least: int) -> DataFrame:
    """lang, phrase, key and f of all words that occur ``least`` times; the row with a null phrase counts all words."""
    def words(texts: pa.Array) -> Iterator[tuple]:
        number = 0
        for found in text_phrases(texts, 1, []):
            number = int(found.counts.sum())
            yield found.texts(), pa.array(found.keys.view(np.int64)), pa.array(found.counts)
        yield pa.nulls(1, pa.string()), pa.array([0]), pa.array([number])

    counts = _by_language(documents, "phrase string, key long, f long", words)
    return (counts.groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f"))
            .where(F.col("phrase").isNull() | (F.col("f") >= least)))


def _frequent_keys(documents: DataFrame, size: int, tables: list[np.ndarray], least: int) -> DataFrame:
    """The keys of the phrases of ``size`` words that occur ``least`` times, counted without their texts.

    Phrases that share a key by chance are counted together, so none is missed.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def keys(texts: pa.Array) -> Iterator[tuple]:
        for found in text_phrases(texts, size, shared.value):
            if found.members.shape[1] == size:
                yield pa.array(found.keys.view(np.int64)), pa.array(found.counts)

    counts = _by_language(documents, "key long, f long", keys)
    return counts.groupBy("lang", "key").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _filter_table(counts: DataFrame) -> np.ndarray:
    """Bits set for all keys in ``counts``; its size does not depend on how many there are."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (counts.groupBy(F.shiftright(bit, 15).alias("block"))
             .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in words:
        table[row["block"] << 12:(row["block"] + 1) << 12] = np.frombuffer(row["bits"], np.uint8)
    return table


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = LONGEST) -> DataFrame:
    """How often each word and each phrase of up to ``longest`` words occurs, if at least ``least`` times.

    Columns: lang (null: ``und``), phrase (lower case, words joined by a space),
    size and f.  Phrases do not cross ``. , ; : ! ?`` or line ends; overlapping
    occurrences count.  Rows with a null phrase hold the number of all words of
    a language.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = settled(_word_counts(texts, least), "phrases")
    tables = [_filter_table(words.where(F.col("phrase").isNotNull()))]
    for size in range(2, longest):
        tables = [*tables, _filter_table(_frequent_keys(texts, size, tables, least))]
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def phrases(column: pa.Array) -> Iterator[tuple]:
        for found in text_phrases(column, longest, shared.value):
            size = found.members.shape[1]
            if size > 1:
                yield found.texts(), pa.array(np.full(len(found.keys), size, np.int32)), pa.array(found.counts)

    longer = (_by_language(texts, "phrase string, size int, f long", phrases)
              .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    return words.select("lang", "phrase", F.lit(1).alias("size"), "f").unionByName(settled(longer, "phrases"))


def _words(first: Column, number: Column) -> Column:
    return F.array_join(F.slice("words", first, number), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of two to four words that occurs ``a`` times is cut in two; with the
    counts ``l`` and ``r`` of both parts it scores ``floor(2000000 * a / (l + r))``,
    and the cut with the lowest score counts (the first of them).  Phrases that
    lie in a longer frequent phrase with at least 80% of their count are left
    out.  Ordered by score, then a (both falling), then phrase.  Columns: lang,
    rank, phrase, a, l, r, n (all words of the language), score.
    """
    counts = frequent_phrases(documents, least)
    phrases = counts.where(F.col("phrase").isNotNull())
    longer = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _words(F.lit(1), F.col("k")).alias("first"),
        _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000BD) div cast(l + r as decimal(20, 0))")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _words(i, n)))))
    covering = (longer.where("size > 2").select("lang", inner.alias("phrase"), "f")
                .groupBy("lang", "phrase").agg(F.max("f").alias("covering")))
    kept = (scored.join(covering, ["lang", "phrase"], "left")
            .where("covering IS NULL OR 100 * covering < 80 * a").drop("covering"))

    # First within many groups of each language, so that no task sorts all phrases of one.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    leading = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
