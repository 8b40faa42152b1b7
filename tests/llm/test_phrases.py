"""Phrase counts and scores against a plain version that lists every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricepulse.llm import phrases


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[i:i + size] for phrase, a in frequent.items() for size in range(2, len(phrase))
                  for i in range(len(phrase) - size + 1) if 100 * a >= 80 * f[phrase[i:i + size]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Word salad made up for this test, with a few fixed phrases, odd white space and marks.
    draw = random.Random(5)
    words = ["the", "The", "a", "b", "ÉTÉ", "été", "x y", "new york", "new york city", "in new york city", "c", "字"]
    joints = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "\r\n", "\xa0", " ? "]
    made = []
    for number in range(400):
        size = 3000 if number == 7 else draw.randrange(60)
        text = "".join(draw.choice(words) + draw.choice(joints) for _ in range(size))
        made.append((draw.choice(["en", "en", "en", "fr", None, "und"]), text))
    return made + made[:20] + [(None, None), ("en", None), ("de", ""), ("xx", " \t.")]


@pytest.mark.parametrize("least,top", [(30, 2000), (5, 7)])
def test_equals_the_plain_version(spark, rows, least, top):
    documents = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    got = phrases.collocations(documents, least, top).collect()
    assert sorted(tuple(row) for row in got) == plain_collocations(rows, least, top)
    assert got


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_full_tiles_and_sorted_pairs_count_alike():
    draw = np.random.default_rng(3)
    left = np.concatenate([draw.integers(0, 300, 200_000), draw.integers(0, 5000, 50_000)])
    right = np.concatenate([draw.integers(0, 300, 200_000), draw.integers(0, 5000, 50_000)])
    codes, counts = phrases.pair_counts(left, right, 5000)
    expected = np.unique(left * 5000 + right, return_counts=True)
    assert (codes == expected[0]).all() and (counts == expected[1]).all()
