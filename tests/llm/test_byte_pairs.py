"""Token ids against a published tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepulse.llm.byte_pairs import BytePairCodec, PerfectHash, decode, encode, read_ranks, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.fixture(scope="module")
def tokens() -> list[bytes]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(tokens) -> BytePairCodec:
    return BytePairCodec(tokens)


@pytest.fixture(scope="module")
def library(tokens) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                             special_tokens={})


PIECES = ["'s", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "　", "\x85", "a", "the", " cat", "7", "٣",
          "é", "é", "日本", "!?", "\U0001f600", "Zzqx", "<|endoftext|>"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=6))
def test_same_ids_as_the_library(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_long_run_without_spaces(codec, library):
    texts = ["ab" * 40_000, "x" * 5_000, " " * 3_000 + "end"]
    assert codec.encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_perfect_hash_fills_every_slot_and_knows_strangers():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 3_000).astype(np.uint64))
    table = PerfectHash(keys)
    assert sorted(table.places) == list(range(len(keys)))
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_frames_keep_rows_and_replace_clashing_columns(spark, tokens, library):
    rows = [(1, "It's 12 o'clock,  friend.\n", "x"), (2, None, "y"), (3, "", None), (3, "", None), (None, "né", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode(df, tokens)
    got = decode(encoded, tokens).collect()
    assert [(r["doc_id"], r["text"]) for r in got] == [(a, b) for a, b, _ in rows]
    assert [r["ids"] for r in got] == [library.encode_ordinary(t or "") for _, t, _ in rows]
    assert [bytes(r["decoded"]).decode() for r in got] == [t or "" for _, t, _ in rows]
    assert encode(df.limit(0), tokens).count() == 0


def test_digests(spark, tokens, library):
    texts = {1: "Words, and words' ends.", 2: None, 3: ""}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in token_digests(df, tokens).collect():
        ids = library.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_words_with_equal_polynomial_hashes_stay_apart(codec, library):
    # The two words collide under every polynomial hash modulo a power of two.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    text = "".join("ab"[b] for b in bits) + "\n" + "".join("ba"[b] for b in bits)
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]
