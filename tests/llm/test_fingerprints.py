"""Fingerprints of edited texts are alike, those of other texts are not."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pricepulse.llm.fingerprints import likeness, with_fingerprint


def sentence(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=own.randint(2, 9))) for _ in range(words))


def test_edits_stay_alike(spark):
    rows = []
    for i in range(60):
        text = sentence(i, 40 * (i % 9 + 1))
        half = len(text) // 2
        rows.append((text, text[:half] + sentence(1000 + i, 500)[:len(text) - half], sentence(2000 + i, 300),
                     text[:50] + " inserted words " + text[50:]))
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    for name in "abcd":
        df = with_fingerprint(df, name, f"f{name}")
    scores = df.select(*[likeness("fa", f"f{x}").alias(x) for x in "abcd"]).collect()
    assert all(r["a"] == 1 for r in scores)
    assert all(r["b"] > r["c"] + 0.1 for r in scores)
    assert sum(r["b"] for r in scores) / len(scores) > 0.45
    assert all(r["d"] > 0.6 for r in scores)


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "é", "x"), (4, "é", "y"), (5, "a" * 300_000, "x")],
                               "doc_id long, text string, Fingerprint string")
    prints = {r["doc_id"]: r["fingerprint"] for r in with_fingerprint(df).collect()}
    assert prints[1] == prints[2] == "3::"
    assert prints[3] == prints[4] != prints[1]
    assert len(prints[5]) < 30
    assert with_fingerprint(df.limit(0)).count() == 0


def test_no_shared_block_size(spark):
    row = spark.range(1).select(likeness(F.lit("3:abc:ab"), F.lit("12:abc:ab")).alias("far"),
                                likeness(F.lit("3:abc:ab"), F.lit("6:ab:a")).alias("next"),
                                likeness(F.lit(None).cast("string"), F.lit("6:ab:a")).alias("none")).first()
    assert (row["far"], row["next"], row["none"]) == (0.0, 1.0, None)
