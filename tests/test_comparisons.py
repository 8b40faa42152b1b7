"""Quote, comparison and report-change queries on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pricepulse import streaming
from pricepulse.plans import comparisons, quotes, report_chain
from pricepulse.schemas import (CITY_BRIDGE, PRICE_QUOTES, PRICES, PRODUCTS, SAVED_REPORTS, SHOP_LINES, USERS,
                                WATCHLIST)

JAN, FEB, MAR, MAY = (int((dt.date(2022, m, 10) - dt.date(1970, 1, 1)).days) for m in (1, 2, 3, 5))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_delivery_wins_also_when_it_arrives_first(spark, tmp_path):
    arrivals, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    first = [(1, 7, 5, JAN, "12,5", 300), (1, 7, 5, JAN, "10", 100), (2, 7, 5, JAN, "4", None), (None, 7, 5, JAN, "4", 1)]
    second = [(1, 7, 5, JAN, "11", 200), (2, 7, 5, JAN, "n/a", 50), (3, 7, 5, JAN, "8", 9), (3, 7, 5, JAN, "9", 9),
              (3, 7, 5, JAN, "-", 9)]
    for part in (first, second):
        spark.createDataFrame(part, PRICE_QUOTES).coalesce(1).write.mode("append").parquet(arrivals)
        streamed = streaming.quote_corrections(spark, arrivals, out, progress)
        streamed.collect()
    expected = [(1, 7, 5, JAN, 12.5, 10.0, 3), (2, 7, 5, JAN, None, 4.0, 2), (3, 7, 5, JAN, 9.0, 9.0, 3)]
    assert rows(streamed) == expected
    assert rows(quotes.current_quotes(spark.createDataFrame(first + second, PRICE_QUOTES))) == expected


def test_quote_stream_without_rows(spark, tmp_path):
    spark.createDataFrame([], PRICE_QUOTES).write.parquet(str(tmp_path / "in"))
    assert rows(streaming.quote_corrections(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))) == []


def test_monthly_index_skips_gaps_and_chains(spark):
    data = [(1, 7, 5, JAN, "10", 1), (1, 7, 5, FEB, "20", 1), (1, 7, 5, MAR, "20", 1), (1, 7, 5, MAY, "90", 1),
            (2, 7, 5, JAN, "10", 1), (2, 7, 5, FEB, "5", 1), (3, 7, 5, FEB, "0", 1), (3, 7, 5, MAR, "6", 1)]
    result = rows(quotes.monthly_price_index(spark.createDataFrame(data + data[:3], PRICE_QUOTES)))
    assert [r[:3] for r in result] == [(7, dt.date(2022, 2, 1), 2), (7, dt.date(2022, 3, 1), 1)]
    assert [r[3:] for r in result] == [pytest.approx((1, 1)), (1.0, pytest.approx(1))]


def test_trend_ignores_outlet_levels(spark):
    growth = 0.001
    data = [(outlet, 7, 5, day, f"{level * math.exp(growth * (day - JAN)):.6f}", 1)
            for outlet, level, days in ((1, 10, (JAN, MAR)), (2, 500, (FEB, MAY))) for day in days]
    data += [(1, 7, 6, JAN, "3", 1), (2, 7, 6, FEB, "4", 1)]
    steady, unknown = rows(quotes.product_price_trends(spark.createDataFrame(data, PRICE_QUOTES)))
    assert steady == (5, 4, 2, pytest.approx(math.exp(30.4375 * growth), rel=1e-6))
    assert unknown == (6, 2, 2, None)


def test_report_changes(spark):
    data = [(1, "price_stats", False, ["1", None]), (1, "price_stats", True, ["1", ""]),
            (1, "price_stats", False, ["2", "x"]), (1, "price_stats", True, ["2", "x"]), (1, "price_stats", True, ["2", "x"]),
            (2, "price_stats", False, ["only one run"]), (2, "price_stats", None, ["ignored"]), (2, "price_stats", True, None)]
    assert rows(report_chain.report_changes(spark.createDataFrame(data, SAVED_REPORTS))) == [
        (1, "price_stats", ["1", ""], 0, 1), (1, "price_stats", ["1", None], 1, 0), (1, "price_stats", ["2", "x"], 1, 2)]


def test_correlation_needs_three_cities_and_variation(spark):
    prices = spark.createDataFrame([(c, p, price) for c, price in ((1, "10"), (2, "20"), (3, "30")) for p in (5, 6)
                                    if (c, p) != (3, 6)], PRICES)
    # Made-up profiles: ages rise with the city number, every city is half women.
    users = spark.createDataFrame([(10 * c + g, 0, 10_000 - 365 * c, g, 1, c, 1) for c in (1, 2, 3) for g in (1, 2)], USERS)
    result = comparisons.price_demography_correlation(
        prices, spark.createDataFrame([(5,), (6,)], WATCHLIST), spark.createDataFrame([(c, c) for c in (1, 2, 3)], CITY_BRIDGE), users)
    assert rows(result) == [(5, 3, pytest.approx(1.0), None)]


def test_similar_names_ignore_case_and_unicode_form(spark):
    products = spark.createDataFrame([("Café crème 200 g", 1), ("café CRÈME, 200 g", 2), ("Tea 200 g", 3),
                                      (None, 4), ("", 5)], PRODUCTS)
    prices = spark.createDataFrame([(1, 1, "10"), (2, 1, "20"), (1, 2, "junk")], PRICES)
    result = comparisons.shop_price_comparison(
        spark.createDataFrame([("1;30",), ("1;?",), ("2;5",)], SHOP_LINES),
        spark.createDataFrame([("1\tCAFÉ Crème",), ("2\tnothing alike",)], SHOP_LINES), products, prices)
    text = "CAFÉ Crème"
    assert rows(result) == [(1, text, "30", 1, 0.5, 15.0, 2.0), (1, text, "30", 2, 0.5, None, None),
                            (1, text, "?", 1, 0.5, 15.0, None), (1, text, "?", 2, 0.5, None, None)]
