"""Removing passages that documents share, found by content-defined chunks.

A gear rolling hash over the bytes before each word decides where chunks are
cut: at words whose hash is the smallest among twelve neighbours.  Cuts depend only on
nearby text, so a passage is cut alike wherever it stands, and an insertion
moves only the chunks around it.  Chunks are compared by digest.  Every document
but the first one with a chunk loses it, where the lost chunks in a row hold
enough words; single common phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricepulse.llm.storage import settled
from pricepulse.llm.text_arrays import mixed, parts, range_hashes, text_rows, word_starts

NEIGHBOURS = 12
GEAR_BYTES = 16
LEAST_WORDS = 20
"""Shared chunks in a row are removed from this many words on.  A shared passage of
50 words always holds so many between its first and last cut."""


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over ``values[i:i + width]`` for each i; windows are cut short at the end."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step or None] = pick(out[:-step or None], np.append(out, [])[step:].astype(out.dtype))
        reach += step
    return out


def chunk_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks begin; together they cover each row."""
    words = word_starts(data, starts)
    first = np.searchsorted(words, starts)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    gears = mixed(np.arange(1, 257)).astype(np.uint32)
    rolling = np.zeros(len(words), dtype=np.uint32)
    for back in range(1, GEAR_BYTES + 1):
        at = words - back
        rolling += np.where(at >= starts[row], gears[data[at]] << np.uint32(back - 1), np.uint32(0))
    rank = (mixed(rolling) >> np.uint64(33)).astype(np.int64) + 1
    lowest = _extreme(rank, NEIGHBOURS, np.minimum)
    lowest[np.arange(len(words)) + NEIGHBOURS > first[row + 1]] = 0  # windows that leave the row
    reached = _extreme(lowest[::-1], NEIGHBOURS, np.maximum)[::-1]
    inner = words[(rank <= reached) & (np.arange(len(words)) > first[row])]
    return np.union1d(inner, starts[:-1][np.diff(starts) > 0])


def document_chunks(documents: DataFrame) -> DataFrame:
    """doc_id, digest, start and end (bytes) of every chunk of every text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            data, starts = text_rows(part.column("text"))
            begin = chunk_starts(data, starts).astype(np.int64)
            end = np.append(begin[1:], len(data))[:len(begin)]
            row = np.searchsorted(starts, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(range_hashes(data, begin, end).view(np.int64)),
                 pa.array((begin - starts[row]).astype(np.int32)), pa.array((end - starts[row]).astype(np.int32))],
                names=["doc_id", "digest", "start", "end"])

    return (documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInArrow(cut, "doc_id long, digest long, start int, end int"))


def without_shared_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` without the passages that a document of smaller id has as well.

    All rows and columns stay; ``removed_words`` tells how many words a text
    lost.  Repeats inside one document stay, as do passages that it shares with
    later ones.  A text wholly shared becomes empty; null texts stay null.
    ``n_chars``, where there is such a column, is counted anew.

    Only digests of chunks, never texts, meet by content: a partial minimum and
    maximum per task first, then a join whose hot digests Spark can split,
    because the shared digests are stored before it.
    """
    shared = settled(document_chunks(documents).groupBy("digest")
                     .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                     .where("first_id < last_id").select("digest", "first_id"), "shared-chunks")
    repeats = document_chunks(documents).join(shared, "digest").where("doc_id > first_id")
    spans = repeats.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    names = [c for c in documents.columns if c.lower() != "removed_words"]
    at = names.index("text")
    schema = StructType([documents.schema[c] for c in names] + [StructField("removed_words", LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
            found = part.column("_spans")
            for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)):
                spans_ = found[i].values
                texts[i], removed[i] = _cut_runs(texts[i].encode("utf-8"), spans_.field("start").to_numpy(),
                                                 spans_.field("end").to_numpy(), least_words)
            columns = list(part.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*names, "removed_words"])

    result = (documents.join(spans, F.col("doc_id") == F.col("_id"), "left")
              .select(*[f"`{c}`" for c in names], "_spans").mapInArrow(remove, schema))
    if "n_chars" in names:
        result = result.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return result


def _cut_runs(text: bytes, starts: np.ndarray, ends: np.ndarray, least_words: int) -> tuple[str, int]:
    """The text without its long enough runs of adjoining chunks, and how many words went."""
    starts, ends = np.unique(starts), np.unique(ends)
    begins = np.append(True, starts[1:] != ends[:-1])
    kept, at, removed = [], 0, 0
    for a, b in zip(starts[begins], ends[np.append(begins[1:], True)]):
        words = len(text[a:b].split())
        if words >= least_words:
            kept.append(text[at:a])
            at, removed = b, removed + words
    return b"".join([*kept, text[at:]]).decode("utf-8"), removed
