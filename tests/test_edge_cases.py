"""Edge cases of parsing, rounding, grouping and ties.

Every row here is made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from pricepulse.functions import parse_price, share
from pricepulse.plans import demography, extremes, prices
from pricepulse.schemas import CITIES, CITY_BRIDGE, PRICES, PRODUCTS, USERS, WATCHLIST


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_float_noise_qualifies_a_city_at_its_own_mean(spark):
    p = frame(spark, [(1, 5, "10,10")], PRICES)
    w = frame(spark, [(5,)], WATCHLIST)
    stats = prices.price_stats(p, w)
    assert stats.collect()[0]["avg_price"] == Decimal("10.10")
    cells = prices.watched_cells(p, w)
    assert [r["rs_city_id"] for r in prices.above_mean_cities_from_cells(cells, stats).collect()] == [1]
    assert prices.above_mean_prices(p, stats).count() == 1


def test_half_cent_mean_float_and_decimal(spark):
    p = frame(spark, [(1, 5, "1,00"), (2, 5, "1,01")], PRICES)
    w = frame(spark, [(5,)], WATCHLIST)
    assert prices.price_stats(p, w).collect()[0]["avg_price"] == Decimal("1.00")
    assert prices.price_stats_decimal(p, w).collect()[0]["avg_price"] == Decimal("1.01")


def test_float_gap_is_not_rounded(spark):
    pooled = frame(spark, [("A", 1, 1, "x", 100.1), ("A", 1, 2, "y", 99.9)],
                   "city string, city_id int, product_id int, product string, price float")
    rows = extremes.price_extreme_pairs(pooled).collect()
    assert len(rows) == 1
    assert rows[0]["price_difference"] == pytest.approx(0.19999695, abs=1e-8)


def test_price_text_parsing(spark):
    texts = [" 96,00 ", "1 234,5", "1.234,5", "n/a", "-", "", None, "0", "12,5", "57", "9" * 50, "-" + "9" * 50, "1e3"]
    got = [r[0] for r in frame(spark, [(t,) for t in texts], "t string").select(parse_price("t")).collect()]
    assert got == [96.0, None, None, None, None, None, None, 0.0, 12.5, 57.0, None, None, None]


def test_shares_round_half_up_and_are_null_without_genders(spark):
    df = frame(spark, [(29, 200), (0, 0), (2, 3), (1, 3)], "part long, total long")
    got = [r[0] for r in df.select(share("part", "total")).collect()]
    assert got == [Decimal("0.15"), None, Decimal("0.67"), Decimal("0.33")]


def test_city_without_known_genders(spark):
    cities = frame(spark, [("A", 1)], CITIES)
    bridge = frame(spark, [(10, 1)], CITY_BRIDGE)
    users = frame(spark, [(1, 0, 100, None, 1, 10, 1), (2, 0, None, None, 1, 10, 1)], USERS)
    got = demography.city_demographics_all(cities, bridge, users).collect()
    assert [tuple(r) for r in got] == [("A", 0, 52, 0, 0, None, None)]


def test_same_name_ids_and_repeated_bridge_rows(spark):
    cities = frame(spark, [("Twin", 1), ("Twin", 2), ("Solo", 3)], CITIES)
    bridge = frame(spark, [(10, 1), (10, 1), (20, 2), (30, 3)], CITY_BRIDGE)
    users = frame(spark, [(1, 0, 0, 1, 1, 10, 1), (2, 0, 0, 2, 1, 20, 1), (3, 0, 0, 2, 1, 30, 1)], USERS)
    qualifying = frame(spark, [(1,), (3,)], "rs_city_id int")
    demo = {r["city"]: r for r in demography.city_demographics(qualifying, cities, bridge, users).collect()}
    # Only id 1 qualifies; its location is listed twice, so its one resident counts twice.
    assert demo["Twin"]["user_cnt"] == 2 and demo["Twin"]["men_cnt"] == 2
    p = frame(spark, [(1, 7, "5,00"), (2, 8, "9,00"), (3, 7, "1,00")], PRICES)
    products = frame(spark, [("seven", 7), ("eight", 8)], PRODUCTS)
    # Both ids named Twin pool their prices in the extremes.
    named = extremes.named_prices(frame(spark, [("Twin",)], "city string"), cities, p, products)
    assert sorted(r["city_id"] for r in named.collect()) == [1, 2]


def test_ties_at_both_ends_pair_every_product_with_every_other(spark):
    cities = frame(spark, [("A", 1)], CITIES)
    products = frame(spark, [("x", 1), ("y", 2)], PRODUCTS)
    p = frame(spark, [(1, 1, "5,00"), (1, 2, "5,00")], PRICES)
    pairs = extremes.city_price_extremes_all(p, cities, products)
    assert bag(pairs) == Counter({("A", "x", "x", 0.0): 1, ("A", "x", "y", 0.0): 1,
                                  ("A", "y", "x", 0.0): 1, ("A", "y", "y", 0.0): 1})


def test_extreme_cities_keep_every_tie_and_ignore_nulls(spark):
    demo = frame(spark, [("A", 3, 40, 1, 2, Decimal("0.33"), Decimal("0.67")),
                         ("B", 3, 40, 2, 1, Decimal("0.67"), Decimal("0.33")),
                         ("C", 0, None, 0, 0, None, None),
                         ("D", 2, 30, 1, 1, Decimal("0.50"), Decimal("0.50"))],
                 "city string, user_cnt long, age_avg int, men_cnt long, women_cnt long, "
                 "men_share decimal(11,2), women_share decimal(11,2)")
    got = {r["city"]: tuple(r)[1:] for r in extremes.extreme_cities(demo).collect()}
    assert got == {"A": (True, False, False, True), "B": (True, False, True, False),
                   "D": (False, True, False, False)}


def test_watched_duplicates_do_not_repeat_rows(spark):
    p = frame(spark, [(1, 5, "2,00"), (1, 5, "2,00"), (None, 5, "4,00"), (1, None, "3,00")], PRICES)
    w = frame(spark, [(5,), (5,), (None,)], WATCHLIST)
    assert prices.watched_prices(p, w).count() == 3
    stats = prices.price_stats(p, w).collect()
    assert [tuple(r) for r in stats] == [(5, Decimal("2.00"), Decimal("4.00"), Decimal("2.67"))]


def test_unreadable_prices_are_counted_while_loading(spark):
    from pyspark.sql import Observation
    p = frame(spark, [(1, 1, "n/a"), (1, 1, None), (1, 1, "1 234,50"), (1, 1, "7,5"), (2, 1, "")], PRICES)
    seen = Observation("loading")
    rows = prices.load_prices(p, seen).collect()
    assert len(rows) == 5
    assert seen.get["unreadable_prices"] == 3


def test_city_without_birth_dates_has_no_mean_age(spark):
    cities = frame(spark, [("A", 1)], CITIES)
    bridge = frame(spark, [(10, 1)], CITY_BRIDGE)
    users = frame(spark, [(1, 0, None, 1, 1, 10, 1), (2, 0, None, 2, 1, 10, 1)], USERS)
    got = demography.city_demographics_all(cities, bridge, users).collect()
    assert [tuple(r) for r in got] == [("A", 2, None, 1, 1, Decimal("0.50"), Decimal("0.50"))]


def test_city_with_only_a_null_location_has_no_users(spark):
    cities = frame(spark, [("A", 1), ("B", 2), ("C", 3)], CITIES)
    bridge = frame(spark, [(None, 1), (20, 2)], CITY_BRIDGE)
    users = frame(spark, [(1, 0, 0, 1, 1, 99, 1)], USERS)
    got = {r["city_id"]: r["reason"] for r in demography.cities_without_residents(cities, bridge, users).collect()}
    assert got == {1: "no_users", 2: "no_users", 3: "no_location"}


def test_registration_months_ignore_the_session_time_zone(spark):
    # Made-up registrations one millisecond either side of a UTC month boundary.
    boundary = 1_667_260_800_000  # 2022-11-01T00:00:00Z
    users = frame(spark, [(1, boundary - 1, None, 1, 1, 1, 1), (2, boundary, None, 1, 1, 1, 1),
                          (2, boundary + 5, None, 1, 1, 1, 1)], USERS)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        west = sorted(tuple(r) for r in demography.registrations_by_month(users).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    import datetime as dt
    assert west == [(dt.date(2022, 10, 1), False, 1), (dt.date(2022, 11, 1), True, 1)]


def test_words_are_not_prices(spark):
    texts = ["NaN", "Infinity", "inf", "10d", "10f", "0x1p3", "12,5", " 7 ", None]
    df = spark.createDataFrame([(1, 1, t) for t in texts], "rs_city_id int, product_id int, price string")
    from pricepulse.functions import parse_price, parse_price_decimal
    rows = df.select("price", parse_price("price").alias("f"), parse_price_decimal("price").alias("d")).collect()
    assert [r["f"] for r in rows] == [None] * 6 + [12.5, 7.0, None]
    assert [r["d"] is None for r in rows] == [True] * 6 + [False, False, True]


def test_key_with_many_lines_on_either_side_is_spread(spark):
    from pyspark.sql import functions as F
    from pricepulse.operators import skew_join
    left = spark.createDataFrame([(1, f"p{i}") for i in range(3)] + [(2, "q"), (None, "n")], "k long, a string")
    right = spark.createDataFrame([(1, f"r{i}") for i in range(400)] + [(2, "s"), (3, "t"), (None, "n")], "k long, b string")
    joined = skew_join(left, right, "k", rows_per_bucket=100)
    plain = left.join(right, "k")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))
    joined = skew_join(right, left, "k", rows_per_bucket=100)
    assert joined.count() == plain.count() and joined.where(F.col("k") == 1).count() == 1200
