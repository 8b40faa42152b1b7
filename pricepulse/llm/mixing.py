"""Mixing text sources to target weights.

The words of each source, its documents in pseudorandom order, are packed into
blocks of fixed length.  Each output shard draws how many of its slots every
source gets from a multinomial over what the sources still have to give.  A
source's slots, counted over all shards, map through a pseudorandom permutation
to its block numbers, and slots and blocks are joined by number.  A source whose
target exceeds its size is gone through again in another order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.storage import settled
from pricepulse.llm.text_arrays import mixed, parts, text_rows, word_starts

BLOCK_WORDS = 1024
SHARDS = 64
DOCUMENTS_PER_GROUP = 5_000
"""Documents whose words are laid on end in one sorted group."""


def source_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take of each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what it cannot give is
    dealt again to the others by weight until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, sends each index.

    A four-round Feistel network permutes the next power of four; indices that
    leave the range go through it again until they return.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + k * np.uint64(31) + np.uint64(turn << 56)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def drawn_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of every source (columns) in every shard (rows), all slots dealt out.

    Each shard draws from a multinomial over the slots that the sources have
    left; a draw beyond what a source has left is drawn again.
    """
    random, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        need = int(left.sum()) // (shards - shard)
        while need:
            if need == left.sum():
                draw = left.copy()
            else:
                draw = np.minimum(random.multinomial(need, left / left.sum()), left)
            counts[shard] += draw
            left -= draw
            need -= int(draw.sum())
    return counts


@dataclass
class Mix:
    """What :func:`mix_sources` returns."""

    sizes: DataFrame
    """doc_id, source, size (words) of every document."""
    targets: DataFrame
    """source, source_size, target: one row per source."""
    pieces: DataFrame
    """shard, slot, doc_id, first_word, words: the mix, slot by slot, as runs of a document's words."""


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size: runs of characters other than ASCII white space (0 for null)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, starts = text_rows(part.column("text"))
            sizes = np.diff(np.searchsorted(word_starts(data, starts), starts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(sizes)],
                                             names=["doc_id", "source", "size"])

    return documents.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> Mix:
    """Draw a training mix with ``share`` times the words of all ``documents``.

    Sources, in code point order with null last, take the weights in turn.
    Every source gives exactly its target in words (rounded down); each of its documents
    is taken at most ``most`` times, rounded up.  The same input gives the same
    mix.  Texts that are null or empty have no words and are never taken.  The
    driver holds one row per source; everything else stays distributed.
    """
    spark = documents.sparkSession
    sizes = settled(document_sizes(documents), "mix-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    words = [row["size"] for row in found]
    wanted = source_targets(words, [weights[i % len(weights)] for i in range(len(found))], share, most)
    targets = spark.createDataFrame(
        [(row["source"], row["size"], target, i) for i, (row, target) in enumerate(zip(found, wanted))],
        "source string, source_size long, target double, source_no int")

    groups = max(1, sum(row["documents"] for row in found) // DOCUMENTS_PER_GROUP)
    pieces = _blocks(sizes, targets, groups, block_words, seed).join(
        _slots(spark, np.array(words, np.int64), np.array(wanted), block_words, shards, seed), ["source_no", "block"])
    pieces = pieces.where("word_in_block < slot_words").select(
        "shard", "slot", "doc_id", "first_word", F.least("words", F.expr("slot_words - word_in_block")).alias("words"))
    return Mix(sizes, targets.drop("source_no"), pieces)


def _blocks(sizes: DataFrame, targets: DataFrame, groups: int, block_words: int, seed: int) -> DataFrame:
    """Runs of each document's words by the block of its source that they lie in.

    Word offsets come from sums per group of documents and running sums within
    a group, so no source is sorted in one task.
    """
    numbers = targets.select(F.col("source").alias("_source"), "source_no")
    placed = (sizes.where("size > 0").join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_source")))
              .select("doc_id", "size", "source_no", F.xxhash64("doc_id", F.lit(seed)).alias("at")))
    placed = placed.withColumn("part", F.pmod("at", F.lit(groups)))
    before = (placed.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words"))
              .drop("words"))
    order = Window.partitionBy("source_no", "part").orderBy("at", "doc_id")
    start = placed.withColumn("start", F.sum("size").over(order) - F.col("size")).join(before, ["source_no", "part"])
    width = F.lit(block_words)
    return (start.withColumn("start", F.col("start") + F.col("before"))
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / width),
                                                      F.floor((F.col("start") + F.col("size") - 1) / width))))
            .withColumn("from", F.greatest("start", F.col("block") * width))
            .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * width))
            .select("source_no", "block", "doc_id", (F.col("from") - F.col("start")).alias("first_word"),
                    (F.col("to") - F.col("from")).alias("words"),
                    (F.col("from") - F.col("block") * width).alias("word_in_block")))


def _slots(spark, words: np.ndarray, wanted: np.ndarray, block_words: int, shards: int, seed: int) -> DataFrame:
    """Every slot of the mix with the block that fills it: shard, slot, source_no, block, slot_words.

    A source's last slot is cut so that the source gives exactly its target.
    """
    targets = np.floor(wanted + 1e-6).astype(np.int64)
    whole = words // block_words
    per_pass = whole + (words % block_words > 0)
    passes = targets // np.maximum(words, 1)
    rest = targets - passes * words
    last = np.minimum(rest // block_words, whole)
    cut = rest - last * block_words
    slots = passes * per_pass + last + (cut > 0)
    counts = drawn_counts(slots, shards, seed)
    ends = np.cumsum(counts.ravel())
    earlier = np.cumsum(counts, axis=0) - counts
    shard_ends = np.cumsum(counts.sum(axis=1))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            cell = np.searchsorted(ends, slot, side="right")
            shard, source = np.divmod(cell, len(slots))
            number = slot - (ends - counts.ravel())[cell] + earlier.ravel()[cell]
            turn, index = np.divmod(number, np.maximum(per_pass[source], 1))
            inner = index < whole[source]
            block = whole[source].copy()
            block[inner] = permuted(index[inner], whole[source][inner], (seed * 1009 + source * 7 + turn)[inner])
            is_last = (number == slots[source] - 1) & (cut[source] > 0)
            taken = np.where(is_last, cut[source], block_words)
            # Slots of a shard stand in pseudorandom order, so that its sources alternate.
            size = counts.sum(axis=1)[shard]
            place = permuted(slot - (shard_ends[shard] - size), size, shard + 17)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), pa.array(place), pa.array(source.astype(np.int32)),
                 pa.array(block), pa.array(taken)], names=["shard", "slot", "source_no", "block", "slot_words"])

    return spark.range(int(slots.sum())).mapInArrow(
        fill, "shard int, slot long, source_no int, block long, slot_words long")


def taken_words(mix: Mix) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    taken = mix.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    targets = mix.targets.withColumnRenamed("source", "_source")
    return (mix.sizes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The mix as rows with the columns of ``documents``: one row per run of words taken.

    ``text`` holds the run with the white space after each word, so the runs of
    a document that was taken whole join to its text; ``n_chars``, where there
    is such a column, is counted anew.
    """
    spans = mix.pieces.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "words")).alias("_runs"))
    rows = documents.join(spans, "doc_id").select(*[f"`{c}`" for c in documents.columns], "_runs")
    names, schema = documents.columns, documents.schema
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, starts = text_rows(part.column("text"))
            begins = word_starts(data, starts)
            first = np.searchsorted(begins, starts)
            runs = part.column("_runs")
            row = np.repeat(np.arange(part.num_rows), np.diff(runs.offsets.to_numpy()))
            low = runs.flatten().field("first_word").to_numpy()
            high = low + runs.flatten().field("words").to_numpy()
            bounds = np.append(begins, len(data))
            a = np.where(low == 0, starts[row], bounds[first[row] + low])
            b = np.where(first[row] + high == first[row + 1], starts[row + 1], bounds[first[row] + high])
            text = data.tobytes()
            texts = pa.array([text[i:j].decode("utf-8") for i, j in zip(a, b)], pa.string())
            kept = [part.column(i).take(pa.array(row)) for i in range(len(names))]
            kept[at] = texts
            yield pa.RecordBatch.from_arrays(kept, names=names)

    result = rows.mapInArrow(cut, schema)
    if "n_chars" in names:
        result = result.withColumn("n_chars", F.char_length("text").cast(schema["n_chars"].dataType))
    return result
