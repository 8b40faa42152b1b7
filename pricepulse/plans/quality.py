"""Checks of the inputs before the reports run: nulls, junk, dangling ids, repeats.

Scale notes.  Catalogue lookups are broadcast after a size check, so the
large tables are scanned once per check group with no join shuffle.  The
repeat counts need a distinct over whole rows; its partial aggregation
collapses repeats on the map side before anything is shuffled.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricepulse.functions import parse_price
from pricepulse.operators import bounded_broadcast


def name_key(names):
    """Column of comparison keys: Unicode NFC form, outer white space removed, lower case."""
    def keys(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
    # Built per call so the function travels to the Python workers by value.
    return F.pandas_udf(keys, StringType())(names)


def city_name_collisions(cities: DataFrame) -> DataFrame:
    """Name keys that stand for two or more city ids, with ids and spellings.

    ``exact_collision`` is true when one stored spelling alone has several ids.
    """
    named = (cities.where(F.col("city").isNotNull() & F.col("city_id").isNotNull())
             .select("city", "city_id").distinct()
             .withColumn("name_key", name_key("city")))
    spellings = (named.groupBy("name_key", "city")
                 .agg(F.count_distinct("city_id").alias("ids")))
    keys = (named.groupBy("name_key")
            .agg(F.sort_array(F.collect_set("city_id")).alias("city_ids"),
                 F.sort_array(F.collect_set("city")).alias("spellings"))
            .where(F.size("city_ids") >= 2))
    exact = spellings.groupBy("name_key").agg((F.max("ids") >= 2).alias("exact_collision"))
    return keys.join(exact, "name_key").select("name_key", "city_ids", "spellings", "exact_collision")


def _checks(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, check_name, bad_rows) rows."""
    return (counts.unpivot([], counts.columns, "check_name", "bad_rows")
            .select(F.lit(table).alias("table_name"), "check_name", F.col("bad_rows").cast("long")))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows, nulls counting as equal."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"))


def _flag_known(df: DataFrame, column: str, ids: DataFrame, bound: DataFrame, flag: str) -> DataFrame:
    known = bounded_broadcast(ids.where(F.col(ids.columns[0]).isNotNull()).distinct()
                              .select(F.col(ids.columns[0]).alias(f"_{flag}"), F.lit(True).alias(flag)),
                              bound=bound)
    return df.join(known, df[column] == known[f"_{flag}"], "left").drop(f"_{flag}")


def input_quality_report(prices: DataFrame, cities: DataFrame, products: DataFrame,
                         users: DataFrame, city_bridge: DataFrame) -> DataFrame:
    """Counts of null, unreadable, dangling and repeated rows in prices and users."""
    p = _flag_known(prices, "rs_city_id", cities.select("city_id"), cities, "city_known")
    p = _flag_known(p, "product_id", products.select("product_id"), products, "product_known")
    price_counts = p.agg(
        F.count_if(F.col("rs_city_id").isNull()).alias("null_city_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price").isNotNull() & parse_price("price").isNull()).alias("unreadable_price"),
        F.count_if(F.col("rs_city_id").isNotNull() & F.col("city_known").isNull()).alias("unknown_city"),
        F.count_if(F.col("product_id").isNotNull() & F.col("product_known").isNull()).alias("unknown_product"))
    u = _flag_known(users, "id_location", city_bridge.select("ok_city_id"), city_bridge, "location_known")
    user_counts = u.agg(
        F.count_if(F.col("id_location").isNull()).alias("null_location"),
        F.count_if(F.col("id_location").isNotNull() & F.col("location_known").isNull()).alias("unmatched_location"),
        F.count_if(F.col("gender").isNull()).alias("null_gender"),
        F.count_if(F.col("birth_date").isNull()).alias("null_birth_date"))
    user_ids = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    repeated_ids = user_ids.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_user_id"))
    parts = [
        _checks("prices", price_counts),
        _checks("prices", repeated_rows(prices)),
        _checks("users", user_counts),
        _checks("users", repeated_rows(users)),
        _checks("users", repeated_ids),
    ]
    return reduce(DataFrame.unionByName, parts)
