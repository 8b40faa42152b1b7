"""The mix against its targets, and its permutations and draws on their own."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pricepulse.llm.mixing import drawn_counts, mix_sources, mixed_documents, permuted, source_targets, taken_words


def test_targets_share_the_excess_by_weight():
    assert source_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([0, 10], [3, 1], 1.5, 2) == pytest.approx([0, 15])
    assert source_targets([], [], 1.5, 2) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_hits_every_index_once(size):
    index = np.arange(size)
    places = permuted(index, np.full(size, size), np.full(size, 5))
    assert sorted(places) == list(index)


def test_shards_deal_out_all_slots():
    counts = drawn_counts(np.array([900, 30, 0, 70]), 7, seed=1)
    assert counts.sum(axis=0).tolist() == [900, 30, 0, 70]
    assert counts.sum(axis=1).max() - counts.sum(axis=1).min() <= 1


def documents(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(i % 37)) + "\n", ["b", "a", None, "ü"][i % 4], "extra", i)
            for i in range(200)]
    rows += [(900, None, "a", "extra", 1), (901, "", None, "extra", 2), (902, " \t", "only blank", "extra", 3),
             (903, "long " * 3000, "b", "extra", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, block long")


def test_every_source_gives_its_target(spark):
    df = documents(spark)
    mix = mix_sources(df, block_words=64, shards=5)
    rows = taken_words(mix).collect()
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert sum(r["taken"] for r in own) == int(own[0]["target"] + 1e-6)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = {r["doc_id"]: r["taken"] for r in taken_words(mix_sources(df, block_words=64, shards=5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    places = [(r["shard"], r["slot"]) for r in mix.pieces.select("shard", "slot").distinct().collect()]
    assert {s for s, _ in places} == set(range(5))
    assert len(set(places)) == len(places)


def test_mixed_texts_are_runs_of_the_documents(spark):
    df = documents(spark)
    mix = mix_sources(df, block_words=64, shards=3)
    result = mixed_documents(df, mix)
    assert result.columns == df.columns
    texts = {r["doc_id"]: r["text"] for r in df.collect()}
    words = {}
    for row in result.collect():
        assert row["text"] in texts[row["doc_id"]]
        words[row["doc_id"]] = words.get(row["doc_id"], 0) + len(row["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in taken_words(mix).collect() if r["taken"]}


def test_empty_table(spark):
    df = documents(spark).limit(0)
    mix = mix_sources(df)
    assert taken_words(mix).count() == 0
    assert mixed_documents(df, mix).count() == 0
