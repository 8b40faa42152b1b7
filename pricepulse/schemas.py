"""Column layouts of the inputs and of the saved reports.

Inputs are positional: the readers name and type the fields in this order.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType)

MONEY = DecimalType(11, 2)
"""Reported prices and shares: two places, rounded half up."""

EXACT_PRICE = DecimalType(18, 4)
"""Exact decimal price used by the decimal statistics."""

PRICES = StructType([
    StructField("rs_city_id", IntegerType()),
    StructField("product_id", IntegerType()),
    StructField("price", StringType()),
])

WATCHLIST = StructType([StructField("product_id", IntegerType())])

CITIES = StructType([
    StructField("city", StringType()),
    StructField("city_id", IntegerType()),
])

PRODUCTS = StructType([
    StructField("product", StringType()),
    StructField("product_id", IntegerType()),
])

CITY_BRIDGE = StructType([
    StructField("ok_city_id", LongType()),
    StructField("rs_city_id", IntegerType()),
])

USERS = StructType([
    StructField("user_id", LongType()),
    StructField("create_date", LongType()),
    StructField("birth_date", LongType()),
    StructField("gender", ShortType()),
    StructField("country_id", LongType()),
    StructField("id_location", LongType()),
    StructField("login_region", IntegerType()),
])

PRICE_QUOTES = StructType([
    StructField("outlet_id", LongType()),
    StructField("rs_city_id", LongType()),
    StructField("product_id", LongType()),
    StructField("observed_day", LongType()),
    StructField("price", StringType()),
    StructField("delivered_at", LongType()),
])

REGION_CITIES = StructType([
    StructField("login_region", LongType()),
    StructField("rs_city_id", LongType()),
])

SAVED_REPORTS = StructType([
    StructField("edition_id", LongType()),
    StructField("report", StringType()),
    StructField("rerun", BooleanType()),
    StructField("fields", ArrayType(StringType())),
])

SHOP_LINES = StructType([StructField("line", StringType())])

INPUTS = {
    "prices": PRICES,
    "watchlist": WATCHLIST,
    "cities": CITIES,
    "products": PRODUCTS,
    "city_bridge": CITY_BRIDGE,
    "users": USERS,
    "shop_price_lines": SHOP_LINES,
    "shop_product_lines": SHOP_LINES,
    "price_quotes": PRICE_QUOTES,
    "region_cities": REGION_CITIES,
    "saved_reports": SAVED_REPORTS,
}

PRICE_STATS = StructType([
    StructField("product_id", IntegerType()),
    StructField("min_price", MONEY),
    StructField("max_price", MONEY),
    StructField("avg_price", MONEY),
])

CITY_DEMOGRAPHICS = StructType([
    StructField("city", StringType()),
    StructField("user_cnt", LongType()),
    StructField("age_avg", IntegerType()),
    StructField("men_cnt", LongType()),
    StructField("women_cnt", LongType()),
    StructField("men_share", MONEY),
    StructField("women_share", MONEY),
])

CITY_PRICE_EXTREMES = StructType([
    StructField("city_name", StringType()),
    StructField("cheapest_product_name", StringType()),
    StructField("most_expensive_product_name", StringType()),
    StructField("price_difference", FloatType()),
])

REPORTS = {
    "price_stats": PRICE_STATS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "city_price_extremes": CITY_PRICE_EXTREMES,
}
