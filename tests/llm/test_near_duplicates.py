"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from pricepulse.llm.components import component_labels
from pricepulse.llm.near_duplicates import (BAND_ROWS, BANDS, SIMILARITY, most_differing, near_duplicate_classes, parities,
                                            register_bits, registers, shingles, without_near_duplicates)
from pricepulse.llm.text_arrays import text_rows


def prose(seed: int, words: int) -> list[str]:
    own = random.Random(seed)
    return ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=own.randint(1, 7))) for _ in range(words)]


def shingle_set(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i: int) -> int:
        return i if label[i] == i else top(label[i])

    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and both >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: top(i) for i in texts}


def test_classes_equal_brute_force(spark):
    texts, own = {}, random.Random(3)
    for group in range(25):
        base = prose(group, 120 + 10 * group)
        for _ in range(own.randint(1, 7)):
            copy = list(base)
            for _ in range(own.randint(0, 4)):
                copy[own.randrange(len(copy))] = "changed" + str(own.random())[2:8]
            texts[own.randrange(10**6)] = " ".join(copy)
    chain = prose(99, 300)  # each text is near its neighbours only
    for step in range(12):
        texts[2_000_000 - step * 7] = " ".join(chain[step * 15:step * 15 + 180])
    for pair in range(8):  # the copy repeats a new passage, which adds few different shingles
        base, passage = prose(200 + pair, 300), prose(300 + pair, 40)
        texts |= {3_000_000 + 2 * pair: " ".join(base), 3_000_001 + 2 * pair: " ".join(base + passage * 30)}
    texts |= {1: None, 2: "", 3: " \n", 4: "one two", 5: "one  two\n", 6: "one three", 7: "la " * 3000, 8: "la " * 4000}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, class_id string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()} == brute_force(texts)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(brute_force(texts).values())


def test_equal_registers_estimate_weighted_similarity():
    left = " ".join(prose(1, 400) + prose(2, 100))
    right = " ".join(prose(1, 400) + prose(3, 100))
    found = registers(*shingles(*text_rows(pa.array([left, right]))), 4096)
    a, b = shingle_set(left), shingle_set(right)
    assert abs((found[0] == found[1]).mean() - len(a & b) / len(a | b)) < 0.04


def test_parities_never_exceed_the_true_distance():
    base = prose(5, 200)
    texts = [" ".join(base[:i] + prose(i, i // 4) + base[i:]) for i in range(0, 200, 8)] + ["la " * 50, "la", prose(7, 1)[0]]
    odd, distinct = parities(*shingles(*text_rows(pa.array(texts))))
    sets = [shingle_set(t) for t in texts]
    assert distinct.tolist() == [len(s) for s in sets]
    far = [(int((odd[i] != odd[j]).sum()), len(sets[i] ^ sets[j])) for i in range(len(texts)) for j in range(i)]
    assert all(bins <= apart for bins, apart in far)
    assert np.mean([bins / apart for bins, apart in far if apart < 100]) > 0.8


def test_shingles_ignore_neighbours_in_the_batch():
    texts = ["a b c d e f", "", "x", None, "b c d e f  g\n", " b c d e f g"]
    together, offsets = shingles(*text_rows(pa.array(texts)))
    assert np.diff(offsets).tolist() == [2, 0, 1, 0, 2, 2]
    for i, text in enumerate(texts):
        alone, _ = shingles(*text_rows(pa.array([text], pa.string())))
        assert (alone == together[offsets[i]:offsets[i + 1]]).all()
    assert (together[offsets[4]:offsets[5]] == together[offsets[5]:]).all()


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (900, 3), (3, 900)]
    labels = {r["doc_id"]: r["label"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert labels == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {3: 3, 900: 3}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_register_bits_keep_similar_short_texts():
    random_ = np.random.default_rng(8)
    size = BANDS * BAND_ROWS
    for count in range(4, 11):  # each pair shares all shingles but one
        sets = np.sort(random_.integers(0, 2**63, (400, count + 1)).astype(np.uint64), axis=1)
        whole = registers(sets.ravel(), np.arange(401) * (count + 1), size)
        less = registers(sets[:, 1:].ravel(), np.arange(401) * count, size)
        differing = (register_bits(whole) != register_bits(less)).sum(axis=1)
        assert (differing <= most_differing(size, SIMILARITY)).all()


def test_repeated_rows_and_ids(spark):
    same, other = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    rows = [(1, same), (1, same), (2, same), (3, other), (3, other), (4, None), (4, None), (None, same), (5, other + " x")]
    rows += [(6, "one text"), (6, "another text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicate_classes(df).collect()
    assert len(classes) == len(rows)
    assert {tuple(r) for r in classes} == {(1, 1), (2, 1), (3, 3), (5, 3), (4, 4), (6, 6), (None, None)}
    kept = sorted((tuple(r) for r in without_near_duplicates(df).collect()), key=str)
    assert kept == sorted([(1, same), (3, other), (4, None), (None, same), (6, "one text"), (6, "another text")], key=str)
