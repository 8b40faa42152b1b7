"""Neighbours against brute force: exact at pruning factor one, nearly so above."""

from __future__ import annotations

import numpy as np
import pytest

from pricepulse.llm import neighbours
from pricepulse.llm.neighbours import nearest_vectors


def brute_force(vectors: dict[int, list], queries: list[int], count: int) -> dict[int, list]:
    ids = np.array(list(vectors))
    values = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries:
        distance = np.sqrt(((values - np.array(vectors[q], float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:count]
        out[q] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


@pytest.mark.parametrize("pruning", [1.0, 1.1])
def test_against_brute_force(spark, monkeypatch, pruning):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    random = np.random.default_rng(7)
    centres = random.normal(size=(12, 6)) * 4
    vectors = {i: [float(x) for x in centres[i % 12] + random.normal(size=6)] for i in range(2000)}
    vectors |= {i: [1.0, 0.5, 0.0, 0.0, 0.0, 0.25] for i in range(2000, 2600)}
    odd = [(3000, None), (3100, [0.0] * 6), (3200, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3300, [float("nan")] + [1.0] * 5),
           (3400, [float("inf")] + [1.0] * 5), (3500, []), (3600, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 0) for i, v in [*vectors.items(), *odd]],
                               "vec_id long, embedding array<double>, rank int")
    rows = nearest_vectors(df, df.where("vec_id % 100 = 0"), pruning=pruning).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = brute_force(vectors, [i for i in vectors if i % 100 == 0], 10)
    if pruning == 1.0:
        assert {q: [i for i, _ in own] for q, own in found.items()} == {q: [i for i, _ in own] for q, own in expected.items()}
    same = sum(len({i for i, _ in own} & {i for i, _ in found[q]}) for q, own in expected.items())
    assert same >= 0.97 * 10 * len(expected)
    for q, own in found.items():
        for i, score in own:
            assert score == pytest.approx(np.linalg.norm(np.array(vectors[q]) - vectors[i]), abs=1e-15)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_vectors(df, df.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in rows] == [(1, 2), (2, 1)]
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_large_shards_are_searched_leaf_by_leaf(monkeypatch):
    """Queries are compared with a leaf together, not in the small groups that took different ways to it."""
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 64)
    products = []
    compare = neighbours._Search._compare
    monkeypatch.setattr(neighbours._Search, "_compare", lambda self, low, high, asking: (
        products.append(len(asking)), compare(self, low, high, asking))[1])
    random = np.random.default_rng(3)
    vectors = random.normal(size=(4000, 32))
    order, near, far = neighbours._tree(vectors)
    tree = {"ids": order, "vectors": vectors[order], "near": near, "far": far}
    asked = np.arange(0, 4000, 10)
    found = neighbours._Search(tree, vectors[asked], asked, 10, 1.0)
    expected = brute_force(dict(enumerate(vectors)), list(asked), 10)
    assert found.found.tolist() == [[i for i, _ in expected[q]] for q in asked]
    leaves = 64
    assert len(products) < 4 * leaves
