"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pricepulse import jobs
from pricepulse.plans import demography
from pricepulse.sources import Tables
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = demography.residents(demography.location_map(None, t.cities, t.city_bridge), t.users,
                                t.cities, t.city_bridge).collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r["city"]]
        if r["user_id"] is not None:
            exact[r["city"]].add(r["user_id"])
    got = {r["city"]: r["approx_users"] for r in jobs.approx_distinct_users_by_city(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for city, ids in exact.items():
        assert abs(got[city] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_cities_within_five_percent(spark, folder):
    rows = jobs.load_prices(spark, data_dir(folder)).collect()
    exact = defaultdict(set)
    for r in rows:
        if r["product_id"] is not None and r["rs_city_id"] is not None and r["price"] is not None:
            exact[r["product_id"]].add(r["rs_city_id"])
    got = {r["product_id"]: r["approx_cities"]
           for r in jobs.approx_distinct_cities_by_product(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for product, ids in exact.items():
        assert abs(got[product] - len(ids)) <= 0.05 * len(ids)


def rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == chosen]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_within_rank_error(spark, folder):
    rows = jobs.watched_prices(spark, data_dir(folder)).collect()
    values = defaultdict(list)
    for r in rows:
        if r["price"] is not None:
            values[r["product_id"]].append(r["price"])
    got = {r["product_id"]: r for r in jobs.approx_price_quantiles(spark, data_dir(folder)).collect()}
    assert set(got) == set(values)
    for product, vs in values.items():
        r = got[product]
        assert r["n"] == len(vs)
        assert rank_ok(vs, r["p50"], 0.5) and rank_ok(vs, r["p90"], 0.9)
        assert r["p50"] <= r["p90"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_age_within_rank_error(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = demography.residents(demography.location_map(None, t.cities, t.city_bridge), t.users,
                                t.cities, t.city_bridge).collect()
    ages = defaultdict(list)
    for r in rows:
        if r["birth_date"] is not None:
            ages[r["city"]].append(19291 - r["birth_date"])
    got = {r["city"]: r for r in jobs.approx_median_age_by_city(spark, data_dir(folder)).collect()}
    assert set(got) == set(ages)
    for city, vs in ages.items():
        assert got[city]["n"] == len(vs)
        assert rank_ok(vs, got[city]["median_age_days"], 0.5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_locations_meet_the_thresholds(spark, folder):
    users = spark.read.parquet(f"{data_dir(folder)}/users.parquet").collect()
    counts = Counter(r["id_location"] for r in users if r["id_location"] is not None)
    total = sum(counts.values())
    got = {r["id_location"]: r for r in jobs.frequent_user_locations(spark, data_dir(folder)).collect()}
    for loc, c in counts.items():
        if c >= 0.01 * total:
            assert loc in got
        if c < 0.005 * total:
            assert loc not in got
    for loc, r in got.items():
        assert abs(r["approx_rows"] - counts[loc]) <= 0.001 * total
        assert r["total_rows"] == total
        assert r["share"] == pytest.approx(r["approx_rows"] / total)
