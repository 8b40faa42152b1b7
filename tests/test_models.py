"""Graph, trimming and model queries against brute-force versions in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from pricepulse import jobs
from pricepulse.plans import models
from pricepulse.schemas import CITY_BRIDGE
from tests.conftest import data_dir


def parse(text):
    if text is None:
        return None
    try:
        return float(np.float32(float(text.replace(",", ".").strip())))
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    result = {r["ok_city_id"]: tuple(r)[1:] for r in jobs.location_city_components(spark, data_dir(folder)).collect()}
    bridge = spark.read.parquet(f"{data_dir(folder)}/city_bridge.parquet").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in bridge:
        if r["ok_city_id"] is not None and r["rs_city_id"] is not None:
            parent[find(("L", r["ok_city_id"]))] = find(("C", r["rs_city_id"]))
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    expected = {}
    for nodes in members.values():
        cities = [i for side, i in nodes if side == "C"]
        locations = [i for side, i in nodes if side == "L"]
        for loc in locations:
            expected[loc] = (min(cities), len(cities), len(locations))
    assert result == expected


def test_components_on_a_chain(spark):
    # A made-up crosswalk: a chain 10-1-20-2-30-3 needs several rounds to settle.
    rows = [(10, 1), (20, 1), (20, 2), (30, 2), (30, 3), (40, 7), (None, 5), (50, None), (10, 1)]
    bridge = spark.createDataFrame(rows, CITY_BRIDGE)
    got = {tuple(r) for r in models.location_city_components(bridge).collect()}
    assert got == {(10, 1, 3, 3), (20, 1, 3, 3), (30, 1, 3, 3), (40, 7, 1, 1)}


def brute_trim(values, k=3.0):
    values = list(values)
    removed, rounds = 0, 0
    while True:
        m = sum(values) / len(values)
        s = math.sqrt(sum((v - m) ** 2 for v in values) / len(values))
        keep = [v for v in values if not abs(v - m) > k * s]
        if len(keep) == len(values):
            return len(values), removed, rounds, sum(values) / len(values), min(values), max(values)
        removed += len(values) - len(keep)
        rounds += 1
        values = keep


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlier_trim_matches_brute_force(spark, folder):
    watched = jobs.watched_prices(spark, data_dir(folder)).collect()
    by_product = defaultdict(list)
    for r in watched:
        if r["price"] is not None:
            by_product[r["product_id"]].append(float(r["price"]))
    result = {r["product_id"]: tuple(r)[1:] for r in jobs.price_outlier_trim(spark, data_dir(folder)).collect()}
    assert set(result) == set(by_product)
    for product, values in by_product.items():
        kept, removed, rounds, mean, lo, hi = brute_trim(values)
        got = result[product]
        assert got[:3] == (kept, removed, rounds)
        assert got[3] == pytest.approx(mean, rel=1e-9)
        assert (got[4], got[5]) == (lo, hi)
        assert got[4] <= got[3] <= got[5]


def training_rows(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/prices.parquet").collect()
    out = []
    for r in rows:
        p = parse(r["price"])
        if r["rs_city_id"] is not None and r["product_id"] is not None and p is not None and p > 0:
            out.append((r["rs_city_id"], r["product_id"], math.log(p)))
    return out


def test_price_model_matches_least_squares(spark):
    folder = "sf0.01"
    rows = training_rows(spark, folder)
    cities = sorted({c for c, _, _ in rows})
    products = sorted({p for _, p, _ in rows})
    ci = {c: i for i, c in enumerate(cities)}
    pi = {p: i for i, p in enumerate(products)}
    # Sufficient statistics of the row-level design: the normal equations.
    size = len(cities) + len(products)
    normal = np.zeros((size, size))
    rhs = np.zeros(size)
    for c, p, y in rows:
        i, j = ci[c], len(cities) + pi[p]
        normal[i, i] += 1
        normal[j, j] += 1
        normal[i, j] += 1
        normal[j, i] += 1
        rhs[i] += y
        rhs[j] += y
    x = np.linalg.lstsq(normal, rhs, rcond=None)[0]
    a = x[: len(cities)]
    a = a - a.mean()
    result = {r["rs_city_id"]: r for r in jobs.price_level_model(spark, data_dir(folder)).collect()}
    assert set(result) == set(cities)
    counts = defaultdict(int)
    for c, _, _ in rows:
        counts[c] += 1
    for c in cities:
        assert result[c]["city_effect"] == pytest.approx(a[ci[c]], abs=1e-9)
        assert result[c]["price_index"] == pytest.approx(math.exp(a[ci[c]]), rel=1e-9)
        assert result[c]["rows"] == counts[c]


def test_imputation_covers_the_unobserved_pairs(spark):
    folder = "sf0.01"
    rows = training_rows(spark, folder)
    observed = {(c, p) for c, p, _ in rows}
    cities = {c for c, _ in observed}
    products = {p for _, p in observed}
    got = jobs.price_imputation(spark, data_dir(folder)).collect()
    pairs = {(r["rs_city_id"], r["product_id"]) for r in got}
    assert len(pairs) == len(got)
    assert not pairs & observed
    # The sample's city/product graph is connected, so every other pair is predicted.
    assert pairs == {(c, p) for c in cities for p in products} - observed
    assert all(r["predicted_price"] > 0 for r in got)


def test_city_clusters_cover_every_reporting_city(spark):
    got = jobs.city_price_clusters(spark, data_dir("sf0.01")).collect()
    rows = training_rows(spark, "sf0.01")
    assert {r["rs_city_id"] for r in got} == {c for c, _, _ in rows}
    assert {r["cluster"] for r in got} <= {0, 1, 2, 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_price_dispersion_matches_brute_force(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/prices.parquet").collect()
    values = defaultdict(list)
    for r in rows:
        p = parse(r["price"])
        if r["rs_city_id"] is not None and r["product_id"] is not None and p is not None:
            values[(r["rs_city_id"], r["product_id"])].append(p)
    got = {(r["rs_city_id"], r["product_id"]): r for r in jobs.city_price_dispersion(spark, data_dir(folder)).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        mean = sum(vs) / len(vs)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vs) / len(vs))
        r = got[key]
        assert r["readable_rows"] == len(vs)
        assert r["mean_price"] == pytest.approx(mean, rel=1e-9)
        assert r["stddev_price"] == pytest.approx(sd, rel=1e-6, abs=1e-6)
        if mean != 0:
            assert r["variation"] == pytest.approx(sd / mean, rel=1e-6, abs=1e-9)


def test_city_clusters_separate_planted_price_levels(spark):
    from pricepulse.schemas import CITIES, PRICES
    # Made-up prices: cities 1-3 sell every product at about half the price of cities 4-6.
    rows = []
    for city in range(1, 7):
        level = 1.0 if city <= 3 else 2.0
        for product in range(1, 9):
            for k in range(3):
                rows.append((city, product, f"{level * (10 + product) + 0.01 * k:.2f}".replace(".", ",")))
    p = spark.createDataFrame(rows, PRICES)
    cities = spark.createDataFrame([(f"c{i}", i) for i in range(1, 7)], CITIES)
    got = {r["rs_city_id"]: r for r in models.city_price_clusters(p, cities, k=2).collect()}
    low = {got[i]["cluster"] for i in (1, 2, 3)}
    high = {got[i]["cluster"] for i in (4, 5, 6)}
    assert len(low) == 1 and len(high) == 1 and low != high
    assert all(got[i]["price_level"] < 1 for i in (1, 2, 3)) and all(got[i]["price_level"] > 1 for i in (4, 5, 6))
    assert all(got[i]["products"] == 8 and got[i]["city"] == f"c{i}" for i in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watched_city_matrix_matches_brute_force(spark, folder):
    watched = jobs.watched_prices(spark, data_dir(folder)).collect()
    sums = defaultdict(lambda: [0.0, 0])
    for r in watched:
        if r["rs_city_id"] is not None and r["price"] is not None:
            cell = sums[(r["product_id"], r["rs_city_id"])]
            cell[0] += float(r["price"])
            cell[1] += 1
    expected = defaultdict(dict)
    for (product, city), (total, n) in sums.items():
        expected[product][city] = total / n
    got = {r["product_id"]: r for r in jobs.watched_product_city_matrix(spark, data_dir(folder)).collect()}
    assert set(got) == set(expected)
    for product, means in expected.items():
        assert got[product]["cities"] == len(means)
        assert set(got[product]["city_means"]) == set(means)
        for city, mean in means.items():
            assert got[product]["city_means"][city] == pytest.approx(mean, rel=1e-9)


def test_effects_with_one_dominant_city(spark):
    import numpy as np
    import pandas as pd
    from fractions import Fraction
    from pricepulse.operators import two_way_effects
    random = np.random.default_rng(2)
    cells = [(c, p, 10**9 if c == 0 else int(random.integers(1, 5)), float(random.normal()))
             for c in range(4) for p in range(5) if (c + p) % 4 or c == 0]
    frame = pd.DataFrame([(1, c, p, n, n * m) for c, p, n, m in cells], columns=["label", "rs_city_id", "product_id", "n", "s"])
    for data in (frame, frame.rename(columns={"rs_city_id": "product_id", "product_id": "rs_city_id"})):
        sides = two_way_effects(spark.createDataFrame(data), "rs_city_id", "product_id")
        effect = {(name, r["id"]): r["effect"] for name, side in zip(("city", "product"), sides) for r in side.collect()}
        shift = sum(value for (name, _), value in effect.items() if name == "city") / sum(name == "city" for name, _ in effect)
        effect = {(name, i): value + (-shift if name == "city" else shift) for (name, i), value in effect.items()}
        unknowns = sorted(effect)
        # Exact normal equations in fractions, with the mean city effect set to zero.
        rows = []
        for u in unknowns:
            row = dict.fromkeys([*unknowns, "="], Fraction(0))
            for r in data.itertuples():
                pair = [("city", r.rs_city_id), ("product", r.product_id)]
                if u in pair:
                    row[pair[0]] += r.n
                    row[pair[1]] += r.n
                    row["="] += Fraction(r.s)
            rows.append(row)
        rows[0] = {u: Fraction(u != "=" and u[0] == "city") for u in [*unknowns, "="]}
        for i, u in enumerate(unknowns):
            pivot = next(j for j in range(i, len(rows)) if rows[j][u])
            rows[i], rows[pivot] = rows[pivot], rows[i]
            for j in range(len(rows)):
                if j != i and rows[j][u]:
                    share = rows[j][u] / rows[i][u]
                    rows[j] = {k: rows[j][k] - share * rows[i][k] for k in rows[j]}
        for i, u in enumerate(unknowns):
            assert abs(float(rows[i]["="] / rows[i][u]) - effect[u]) < 1e-9


def test_a_fit_that_does_not_converge_is_an_error(spark):
    from pricepulse.operators import NotConvergedError, two_way_effects
    # A chain, made up for the test: each product is sold in two neighbouring cities only.
    cells = spark.createDataFrame([(c, p, 1, float(c * p % 7)) for p in range(12) for c in (p, p + 1)],
                                  "city int, product int, n long, s double")
    with pytest.raises(NotConvergedError, match="after 3 steps"):
        two_way_effects(cells, "city", "product", most_steps=3)
