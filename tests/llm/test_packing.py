"""Packing against the tokenizer itself, by totals per sequence, and on odd rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepulse.llm import byte_pairs, packing

FOLDER = os.environ["TOKENIZER_DIR"]

# Texts made up for this test.
TEXTS = [None, "", " ", "a", "Hello  world ", "it's\n the\tend \n", " leading", " x 　y z", "no" * 3000,
         "one two three " * 900, "<|endoftext|> is plain text", "x" * 700 + " \n" * 50, "é ñ 字 " * 400, "same text", "same text"]


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "the id again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def expected(documents) -> list[tuple]:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = []
    for row in documents.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            data = np.array(ids[start:stop], "<u4").tobytes()
            pieces.append((row["doc_id"], piece, start, stop - start, zlib.crc32(data)))
    return sorted(pieces, key=str)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark, documents, tokens):
    rows = packing.packed_pieces(documents, tokens).collect()
    assert sorted((tuple(row)[:5] for row in rows), key=str) == expected(documents)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(row["length"] for row in rows) // 1024) + 1


def test_sequences_hold_the_ids_in_place(spark, documents, tokens):
    whole = packing.packed_sequences(documents, tokens).collect()
    pieces = Counter(zlib.crc32(row["ids"][4 * a:4 * b]) for row in whole
                     for a, b in zip(row["offsets"], [*row["offsets"][1:], len(row["ids"]) // 4]))
    assert pieces == Counter(piece[4] for piece in expected(documents))


def test_empty_table_and_impossible_lengths(spark, documents, tokens):
    assert packing.packed_pieces(documents.limit(0), tokens).count() == 0
    for length in (0, 1025, None):
        bad = spark.createDataFrame([(length,)], "length int")
        with pytest.raises(Exception, match="between 1 and 1024"):
            packing.pack(bad).collect()


def test_other_columns_are_carried_along(spark):
    pieces = spark.range(5000).select((F.col("id") % 7 + 1).cast("int").alias("length"), F.array("id").alias("kept"))
    rows = packing.pack(pieces, capacity=8).collect()
    assert sorted(row["kept"][0] for row in rows) == list(range(5000))
    assert all(row["length"] == row["kept"][0] % 7 + 1 for row in rows)


def simple_best_fit(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("low,high", [(1, 100), (1, 25), (24, 50), (40, 100)])
def test_plan_places_every_piece_once_and_about_as_well_as_best_fit(low, high):
    lengths = np.random.default_rng(low).integers(low, high + 1, 800).tolist()
    counts, rows, filled = Counter(lengths), packing.packing_plan(Counter(lengths), 100).tolist(), Counter()
    for row, after in zip(rows, [*rows[1:], [None] * 5]):
        length, first, each, sequence, offset = row
        stop = after[1] if after[0] == length else counts.pop(length)
        assert stop > first
        for i in range(stop - first):
            filled[sequence + i // each] += length
    assert not counts and sum(filled.values()) == sum(lengths) and max(filled.values()) <= 100
    assert len(filled) <= 1.02 * simple_best_fit(lengths, 100)
