"""Runs against a version that tries every period, and exact convolutions against plain sums."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pricepulse.llm import repeats


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing the text with itself at every distance."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = None
        for i in range(n - period + 1):
            if i < n - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                stop = i + period
                if stop - start >= max(6, 4 * period):
                    found.setdefault((start, stop), period)
                start = None
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def made_up_words(draw: random.Random) -> list[str]:
    """Random words with stretches that repeat, some with a period inside the period."""
    words: list[str] = []
    for _ in range(draw.randrange(5)):
        words += [draw.choice("abcdefgh") for _ in range(draw.randrange(12))]
        unit = [draw.choice("abc") for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 17, 40]))]
        if draw.random() < 0.3:
            unit = unit * 4 + ["x"]
        size = int(len(unit) * draw.uniform(1, 9))
        words += (unit * 10)[:size]
    return words


def test_runs_equal_the_plain_version():
    draw = random.Random(11)
    texts = [made_up_words(draw) for _ in range(600)] + [["a"] * 1000, [], ["a"] * 5, ["a"] * 6, list("ab") * 700 + ["c"]]
    flat = [word for text in texts for word in text]
    numbers = {word: i for i, word in enumerate(sorted(set(flat)))}
    rows = np.cumsum([0, *map(len, texts)])
    got = repeats.periodic_runs(np.array([numbers[word] for word in flat], np.int64), rows)
    expected = [(row, *run) for row, text in enumerate(texts) for run in plain_runs(text)]
    assert [tuple(run) for run in got.tolist()] == expected
    assert len(expected) > 300


@pytest.mark.parametrize("size", [1, 2, 32, 64, 128, 2048])
def test_transform_gives_exact_sums(size):
    x = np.random.default_rng(size).integers(0, repeats.PRIME, (3, size))
    root = pow(repeats.ROOT, (repeats.PRIME - 1) // size, repeats.PRIME)
    place = min(5, size - 1)
    expected = [sum(int(v) * pow(root, i * place, repeats.PRIME) for i, v in enumerate(row)) % repeats.PRIME for row in x]
    changed = repeats.transform(x.astype(float))
    assert (changed[:, place] % repeats.PRIME).tolist() == expected
    back = repeats.transform(changed, inverse=True) * pow(size, -1, repeats.PRIME) % repeats.PRIME
    assert (np.round(back) == x).all()


def test_table_with_odd_rows(spark):
    draw = random.Random(2)
    # Made-up texts: repeats with odd white space, null, empty and very long ones.
    texts = [None, "", " \n", "one", "\x0bgo go\tgo go  go go\n", "x y " * 20_000, " ".join(made_up_words(draw))]
    texts += [" ".join(made_up_words(draw)) for _ in range(50)]
    rows = [(i if i else None, text, "kept") for i, text in enumerate(texts)] + [(3, "one", "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((tuple(row) for row in repeats.repeat_digests(documents).collect()), key=str)

    def expected(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 40_000, 2)] if len(words) == 40_000 else plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(((-length, start, period) for start, length, period in runs), default=None)
        digest = [hashlib.sha256(value.encode()).hexdigest() for value in (
            "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for i, w in enumerate(words) if i not in dropped))]
        longest = (top[1], -top[0], top[2], -1000 * top[0] // top[2]) if top else (None,) * 4
        return doc_id, len(runs), *longest, *digest

    assert got == sorted((expected(doc_id, text) for doc_id, text, _ in rows), key=str)
    assert repeats.repeat_digests(documents.limit(0)).count() == 0
    assert repeats.without_repeats(documents).columns == ["doc_id", "text", "runs"]
