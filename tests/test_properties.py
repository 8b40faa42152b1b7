"""Laws the results must obey, and invariance under row order and partitioning."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricepulse import jobs
from pricepulse.plans import prices
from pricepulse.sources import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_statistics_are_ordered(spark, folder):
    for r in jobs.product_price_stats_all(spark, data_dir(folder)).collect():
        assert r["readable_rows"] <= r["price_rows"]
        if r["readable_rows"]:
            assert r["min_price"] <= r["avg_price"] <= r["max_price"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_gender_counts_fit_in_the_user_count(spark, folder):
    for r in jobs.city_demographics_all(spark, data_dir(folder)).collect():
        assert r["men_cnt"] + r["women_cnt"] <= r["user_cnt"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_size_is_the_sum_of_key_products(spark, folder):
    fanout = jobs.shop_key_fanout(spark, data_dir(folder)).agg(F.sum("joined_rows")).first()[0]
    assert jobs.shop_join_lenient(spark, data_dir(folder)).count() == fanout


def test_order_and_partitioning_change_nothing(spark):
    p = read_table(spark, data_dir("odd"), "prices")
    w = read_table(spark, data_dir("odd"), "watchlist")
    shuffled = p.withColumn("_r", F.rand(seed=3)).repartition(7).orderBy("_r").drop("_r")
    assert Counter(map(tuple, prices.price_stats(p, w).collect())) == \
        Counter(map(tuple, prices.price_stats(shuffled.repartition(3), w.repartition(2)).collect()))


def random_line(rng: random.Random, sep: str) -> str:
    pieces = ["", " ", "\t", "\r", "+", "-", "0", "007", "12", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "x", "1.5", sep, sep, "10,50", "a;b", "\"q\""]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
