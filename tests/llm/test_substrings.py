"""Shared passages go from all documents but the first; everything else stays."""

from __future__ import annotations

import random

from pricepulse.llm.substrings import without_shared_passages


def prose(seed: int, words: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdefghijklmnopqrstuvwxyzé", k=own.randint(1, 9))) for _ in range(words))


def test_shared_passages(spark):
    rows = []
    for i in range(40):
        passage = prose(5000 + i // 2, 51)
        rows.append((i, prose(i, 30 + 7 * i) + " " + passage + "\n" + prose(100 + i, 200 - 3 * i)))
    rows += [(100, prose(77, 80)), (101, prose(77, 80)), (102, None), (103, ""), (104, prose(1, 4)), (105, prose(1, 4)),
             (106, "again and " * 400)]
    df = spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows],
                               "doc_id long, text string, n_chars int, start string, Removed_Words string")
    got = {r["doc_id"]: r for r in without_shared_passages(df).collect()}
    assert len(got) == len(rows)
    texts = dict(rows)
    for i in range(0, 40, 2):
        assert got[i]["text"] == texts[i]
        passage, left = prose(5000 + i // 2, 51), got[i + 1]["text"]
        assert passage not in left
        assert 20 <= got[i + 1]["removed_words"] <= 51
        assert left.startswith(prose(i + 1, 30 + 7 * (i + 1))) and left.endswith(prose(101 + i, 200 - 3 * (i + 1)))
    assert got[100]["text"] == texts[100] and got[101]["text"] == ""
    for i in (102, 103, 104, 105, 106):
        assert got[i]["text"] == texts[i] and got[i]["removed_words"] == 0
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in got.values())


def test_passage_in_very_many_documents(spark):
    passage = prose(9, 60)
    df = spark.createDataFrame([(i, f"{prose(i, 30)} {passage} {prose(700 + i, 30)}") for i in range(500)],
                               "doc_id long, text string")
    assert [r["doc_id"] for r in without_shared_passages(df).where(f"contains(text, '{passage}')").collect()] == [0]


def test_empty_table(spark):
    assert without_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
