"""The small hand-made input tables of the golden tests, with their expected reports.

Every row is invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from pricepulse.plans.report_chain import ReportInputs
from pricepulse.schemas import CITIES, CITY_BRIDGE, PRICES, PRODUCTS, SHOP_LINES, USERS, WATCHLIST

CITY_ROWS = [("Alder", 1), ("Birch", 2), ("Cedar", 3), ("Dune", 4), ("Ель", 5), ("Fern", 6), ("Glen", 7)]
PRODUCT_ROWS = [("Bread", 10), ("Milk, 1 l", 20), ("Salt", 30), ("Чай", 40), ("Rice", 50)]
WATCH_ROWS = [(10,), (20,), (20,), (50,), (60,)]
PRICE_ROWS = [
    (1, 10, "30,00"), (2, 10, "28,00"), (3, 10, "26,00"), (4, 10, "10,00"), (5, 10, "27.00"),
    (6, 10, "24,50"), (7, 10, "26,00"), (1, 20, "60,50"), (2, 20, "50,25"), (3, 20, None),
    (1, 30, "5,00"), (2, 30, "4,75"), (3, 30, "4,00"), (1, 40, "5,00"), (2, 40, "50,25"),
    (1, 50, "n/a"), (2, 99, "999,00"),
]
BRIDGE_ROWS = [(101, 1), (10000000102, 1), (201, 2), (301, 3), (401, 4), (501, 5), (601, 6)]
USER_ROWS = [
    (1, 0, 0, 1, 7, 101, 1), (2, 0, -365, 2, 7, 10000000102, 1), (3, 0, 3652, None, 7, 101, 1),
    (4, 0, 10957, 1, 7, 201, 2), (5, 0, 10957, 1, 7, 201, 2), (6, 0, None, 2, 7, 201, None),
    (7, 0, 7305, 1, 7, 301, 3), (8, 0, 7305, 2, 7, 301, 3), (9, 0, 7305, 0, 7, 301, 3),
    (10, 0, 7305, 2, 7, 301, 3), (11, 0, 5479, 2, 7, 501, 5), (12, 0, 5479, 1, 7, 401, 4),
    (13, 0, 5479, 1, 7, 601, 6), (14, 0, 5479, 1, 7, 999, 9),
]
SHOP_PRICE_ROWS = [("1;10,50",), ("1;11",), ("002;7.25;ignored",), ("3;5",), ("10;1",)]
SHOP_PRODUCT_ROWS = [("1\tPen",), ("1\tPencil",), ("2\t\"Ink\"",), ("4\tGlue",), ("10\tClip",)]

PRICE_STATS = [
    (10, Decimal("10.00"), Decimal("30.00"), Decimal("24.50")),
    (20, Decimal("50.25"), Decimal("60.50"), Decimal("55.38")),
    (50, None, None, None),
]
CITY_DEMOGRAPHICS = [
    ("Cedar", 4, 32, 1, 2, Decimal("0.25"), Decimal("0.50")),
    ("Birch", 3, 22, 2, 1, Decimal("0.67"), Decimal("0.33")),
    ("Alder", 2, 49, 1, 1, Decimal("0.50"), Decimal("0.50")),
    ("Ель", 1, 37, 0, 1, Decimal("0.00"), Decimal("1.00")),
]
CITY_PRICE_EXTREMES = [
    ("Alder", "Salt", "Milk, 1 l", 55.5),
    ("Alder", "Чай", "Milk, 1 l", 55.5),
    ("Birch", "Salt", "Milk, 1 l", 45.5),
    ("Birch", "Salt", "Чай", 45.5),
    ("Ель", "Bread", "Bread", 0.0),
]
SHOP_JOIN_LINES = ["1\t10,50\tPen", "1\t10,50\tPencil", "1\t11\tPen", "1\t11\tPencil",
                   "10\t1\tClip", "2\t7.25\t\"Ink\""]


def report_inputs(spark: SparkSession) -> ReportInputs:
    return ReportInputs(
        prices=spark.createDataFrame(PRICE_ROWS, PRICES),
        watchlist=spark.createDataFrame(WATCH_ROWS, WATCHLIST),
        cities=spark.createDataFrame(CITY_ROWS, CITIES),
        city_bridge=spark.createDataFrame(BRIDGE_ROWS, CITY_BRIDGE),
        users=spark.createDataFrame(USER_ROWS, USERS),
        products=spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
    )


def shop_inputs(spark: SparkSession):
    return (spark.createDataFrame(SHOP_PRICE_ROWS, SHOP_LINES),
            spark.createDataFrame(SHOP_PRODUCT_ROWS, SHOP_LINES))
