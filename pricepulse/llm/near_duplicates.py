"""Near-duplicate documents by ProbMinHash, banding and verification.

ProbMinHash runs a Poisson process per five-word shingle of a text, faster for
heavier ones, and keeps the shingle that arrives first in each register;
processes stop as soon as they can no longer change a register.  The share of
equal registers estimates the probability Jaccard similarity.  Every text has
registers in which all its different shingles weigh the same; a text that
repeats some also has registers in which these weigh more.  Bands of either
propose pairs, whose Jaccard similarity is then computed from their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.components import component_labels
from pricepulse.llm.storage import settled
from pricepulse.llm.text_arrays import IS_SPACE, mixed, parts, range_hashes, text_rows, word_starts
from pricepulse.operators import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 40
BAND_ROWS = 8
"""40 bands of 8 registers miss one pair in 1,500 at similarity 0.8 and fewer above."""

PARITY_BITS = 512
"""Every text's shingles fall into so many bins, of which it keeps whether each holds an odd number."""

SLACK = 4.5
"""Standard deviations by which register bits may understate a pair's similarity (3 in a million do more)."""


def shingles(data: np.ndarray, starts: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``words`` words, sorted per row, and where each row's hashes start.

    White space between words does not count.  A text with fewer words is one
    shingle of all its words; a text without words has none.
    """
    begins = word_starts(data, starts)
    first = np.searchsorted(begins, starts)
    solid = np.append(~IS_SPACE[data], False)
    last = np.flatnonzero(solid[:-1] & ~solid[1:]) + 1
    edges = starts[1:][np.diff(starts) > 0]
    last = np.union1d(last, edges[solid[edges - 1]])
    word = range_hashes(data, begins, last)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    stop = np.repeat(first[1:], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        inside = at + k < stop
        out[inside] = mixed(out[inside] * np.uint64(3) + word[at[inside] + k])
    row = np.repeat(np.arange(len(runs)), runs)
    return out[np.lexsort((out, row))], offsets


def registers(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """ProbMinHash signature of each row of sorted ``hashes``: the winning shingle of every register.

    All shingles of a batch take one step of their Poisson processes at a time;
    those whose next arrival comes after every register of their row is taken
    earlier drop out.
    """
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    at = np.flatnonzero(_distinct(hashes, row))
    often = np.diff(np.append(at, len(hashes)))
    item, row, rate = hashes[at], row[at], 1 + np.log(often)
    arrival = np.zeros(len(item))
    best = np.full(rows * size, np.inf)
    winner = np.zeros(rows * size, dtype=np.uint64)
    step = 0
    while len(item):
        step += 1
        random = mixed(item + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        arrival = arrival - np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / rate
        place = row * size + (mixed(random) % np.uint64(size)).astype(np.int64)
        sooner = np.flatnonzero(arrival < best[place])
        np.minimum.at(best, place[sooner], arrival[sooner])
        won = sooner[arrival[sooner] == best[place[sooner]]]
        winner[place[won]] = item[won]
        going = arrival < best.reshape(rows, size).max(axis=1)[row]
        item, row, rate, arrival = item[going], row[going], rate[going], arrival[going]
    return winner.reshape(rows, size)


def register_bits(found: np.ndarray) -> np.ndarray:
    """One bit of each register's winning shingle.

    The bit also depends on the register, so that a shingle that wins several
    registers of a short text gives independent bits.
    """
    return (mixed(found + mixed(np.arange(1, found.shape[1] + 1))) & np.uint64(1)).astype(np.uint8)


def most_differing(size: int, similarity: float) -> float:
    """How many of ``size`` register bits two texts of that similarity differ in at most, but for 3 pairs in a million."""
    share = (1 - similarity) / 2
    return size * share + SLACK * (size * share * (1 - share)) ** 0.5


def _distinct(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Marks the first of equal neighbours within a row."""
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return fresh


def parities(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of sorted ``hashes``, whether each bin holds an odd number of distinct ones, and how many there are.

    Two rows differ in no more bins than there are hashes that only one of them
    has, so differing bins prove a distance and never hide a likeness.
    """
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    fresh = _distinct(hashes, row)
    odd = np.zeros(rows * PARITY_BITS, dtype=np.uint8)
    np.add.at(odd, row[fresh] * PARITY_BITS + (mixed(hashes[fresh]) % np.uint64(PARITY_BITS)).astype(np.int64), np.uint8(1))
    return odd.reshape(rows, PARITY_BITS) & np.uint8(1), np.bincount(row[fresh], minlength=rows)


def _signed(documents: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """Per document: content (a digest of its shingles), keys of its bands, a bit of every register, and parities.

    The bits are those of the registers with equal weights.  Where repeated
    shingles change a band's key, the document has both keys.  Texts without
    words are left out.
    """
    salts = mixed(np.arange(1, bands + 1))

    def band_keys(found: np.ndarray) -> np.ndarray:
        found = found.reshape(len(found), bands, band_rows)
        keys = np.tile(salts, (len(found), 1))
        for k in range(band_rows):
            keys = mixed(keys * np.uint64(3) + found[:, :, k])
        return keys

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, part_bytes=1 << 19):
            data, starts = text_rows(part.column("text"))
            hashes, offsets = shingles(data, starts)
            some = np.flatnonzero(np.diff(offsets))
            if not len(some):
                continue
            content = np.zeros((2, len(some)), dtype=np.uint64)
            position = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
            for i in range(2):
                content[i] = np.add.reduceat(mixed(mixed(hashes + np.uint64(i)) + position), offsets[some])
            own = np.concatenate([[0], np.cumsum(np.diff(offsets)[some])])
            row = np.repeat(np.arange(len(some)), np.diff(own))
            fresh = _distinct(hashes, row)
            odd, distinct = parities(hashes, own)
            found = registers(hashes[fresh], np.concatenate([[0], np.cumsum(distinct)]), bands * band_rows)
            repeats = np.diff(own) > distinct
            heavier = registers(hashes[repeats[row]], np.concatenate([[0], np.cumsum(np.diff(own)[repeats])]), bands * band_rows)
            bits = np.zeros((len(some), -(-found.shape[1] // 64) * 64), dtype=np.uint8)
            bits[:, :found.shape[1]] = register_bits(found)
            bits = np.packbits(np.hstack([bits, odd]), axis=1).view(np.int64)
            keys = np.tile(band_keys(found), 2)
            keys[repeats, bands:] = band_keys(heavier)
            differs = np.hstack([np.ones((len(some), bands), dtype=bool), keys[:, bands:] != keys[:, :bands]])
            ends = np.concatenate([[0], np.cumsum(differs.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(some)), pa.array(content[0].view(np.int64)),
                 pa.array(content[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[differs].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, bits.shape[1], dtype=np.int32)),
                                          pa.array(bits.ravel())),
                 pa.array(distinct.astype(np.int64))],
                names=["doc_id", "content", "content2", "keys", "bits", "shingles"])

    return (documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInArrow(sign, "doc_id long, content long, content2 long, keys array<long>, bits array<long>, shingles long"))


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id and its distinct shingles as an array of hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            hashes, offsets = shingles(*text_rows(part.column("text")))
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            fresh = _distinct(hashes, row)
            ends = np.searchsorted(row[fresh], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[fresh].view(np.int64)))],
                names=["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets have the Jaccard similarity."""
    needed = bounded_broadcast(settled(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared"))
    sets = settled(_shingle_sets(documents.select("doc_id", "text").join(needed, "doc_id", "left_semi")), "shingles")
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a"))
    common = F.size(F.array_intersect("left", "right"))
    return both.where(common >= F.lit(similarity) * (F.size("left") + F.size("right") - common)).select("a", "b")


def _ordered(rows: DataFrame, one: str, other: str) -> DataFrame:
    """The different pairs (a, b) of two columns, smaller id first."""
    return (rows.where(F.col(one) != F.col(other))
            .select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct())


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS,
                           band_rows: int = BAND_ROWS) -> DataFrame:
    """doc_id and class_id of every document: classes are linked by pairs of the given similarity or more.

    A class is named by its smallest doc_id; a document without near copies is
    a class of its own, as is every text without words (null, empty, blank).

    Documents with the same shingles are one text from the start.  In each
    bucket of a band every text is first compared with the one that meets most
    others over all its buckets, which in a group of edited copies is the text
    they were made from.  Only where a bucket then still holds texts of
    different classes are these compared with one another, so a group of many
    copies costs about as many comparisons as it has members.  These pairs are ruled
    out by their register bits first, which loses 3 links in a million.

    Rows that share an id have one class, the smallest of their texts' classes.
    """
    signed = settled(_signed(documents, bands, band_rows), "signatures")
    texts = settled(signed.groupBy("content", "content2").agg(F.min("doc_id").alias("text_id")), "texts")
    copies = signed.select("doc_id", "content", "content2").join(texts, ["content", "content2"]).select("doc_id", "text_id")
    copies = settled(copies, "texts")
    members = (signed.join(copies.where("doc_id = text_id").select("doc_id"), "doc_id", "left_semi")
               .select("doc_id", F.explode("keys").alias("key")))
    crowded = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = settled(members.join(crowded, "key"), "buckets")
    met = buckets.groupBy("doc_id").agg(F.sum("size").alias("met"))
    leaders = (buckets.join(met, "doc_id").groupBy("key")
               .agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("leader")))
    tried = settled(_ordered(buckets.join(leaders, "key"), "leader", "doc_id"), "pairs")
    linked = settled(_similar(tried, documents, similarity), "links")
    labels = component_labels(linked)

    placed = (buckets.select("key", "doc_id").join(labels, "doc_id", "left")
              .select("key", "doc_id", F.coalesce("label", "doc_id").alias("label")))
    unsettled = (placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                 .where("low < high").select("key"))
    register_words = -(-bands * band_rows // 64)
    words = register_words + PARITY_BITS // 64
    open_ = settled(placed.join(unsettled, "key").join(signed.select("doc_id", "bits", "shingles"), "doc_id")
                    .select("key", "doc_id", "label", "shingles", *[F.get("bits", F.lit(i)).alias(f"bits{i}") for i in range(words)]),
                    "unsettled")
    others = open_.select(*[F.col(c).alias(c if c == "key" else f"other_{c}") for c in open_.columns])

    def differing(first: int, last: int) -> Column:
        return sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(first, last))

    most = most_differing(bands * band_rows, similarity)
    # Shingles that only one of two similar texts has, at most; the millionth covers rounding.
    apart = (F.col("shingles") + F.col("other_shingles")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    pairs = _ordered(open_.join(others, (open_["key"] == others["key"]) & (F.col("label") < F.col("other_label"))
                                & (differing(register_words, words) <= apart)
                                & (differing(0, register_words) <= most)), "doc_id", "other_doc_id")
    more = settled(_similar(settled(pairs.join(tried, ["a", "b"], "left_anti"), "pairs"), documents, similarity), "links")
    labels = component_labels(linked.unionByName(more))

    classes = (copies.join(labels.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("label", "text_id")).alias("class_id")))
    return (documents.select("doc_id").join(classes.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that name their class: one of each group of near copies stays.

    Of rows with the same id and text one stays; different texts that share an id
    all stay or all go.  Rows without an id stay.
    """
    copies = near_duplicate_classes(documents, **options).where("doc_id <> class_id").select("doc_id").distinct()
    kept = documents.join(bounded_broadcast(settled(copies, "copies")), "doc_id", "left_anti").select(
        *[f"`{c}`" for c in documents.columns])
    repeated = settled(documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated)
    return kept.join(repeated, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns]).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*[f"`{c}`" for c in documents.columns])
        .dropDuplicates(["doc_id", "text"]))
