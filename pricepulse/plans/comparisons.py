"""Queries that set prices beside demography, and a shop's prices beside observed ones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricepulse import AS_OF_DAY
from pricepulse.functions import age_days, parse_price
from pricepulse.operators import skew_join
from pricepulse.plans.demography import demographics_by_login_region
from pricepulse.plans.prices import city_price_index, watched_cells
from pricepulse.plans.shop import parse_shop_price_lines, parse_shop_product_lines


def region_demography_and_prices(users: DataFrame, region_cities: DataFrame, prices: DataFrame,
                                 watchlist: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Demography of each login region beside the mean price level of its cities.

    A city paired with two regions counts in both; a region without a priced
    city has 0 cities and no price level.
    """
    pairs = (region_cities.dropna().select(F.col("login_region").try_cast("int").alias("login_region"), "rs_city_id")
             .distinct())
    levels = (pairs.join(city_price_index(prices, watchlist), "rs_city_id").groupBy("login_region")
              .agg(F.count(F.lit(1)).alias("cities"), F.avg("price_index").alias("price_index")))
    regions = demographics_by_login_region(users.where(F.col("login_region").isNotNull()), as_of_day)
    return regions.join(levels, "login_region", "left").select(
        "login_region", "user_cnt", "age_avg", "men_share", "women_share",
        F.coalesce("cities", F.lit(0)).alias("cities"), "price_index")


def city_resident_means(city_bridge: DataFrame, users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Mean age in days and share of women of each price city's residents, unrounded.

    Profiles are summed up per location before they meet the crosswalk, so a
    hot location costs one row.  Cities that lack either figure are left out.
    """
    locations = users.where(F.col("id_location").isNotNull()).groupBy("id_location").agg(
        F.sum(age_days("birth_date", as_of_day)).alias("days"), F.count("birth_date").alias("born"),
        F.count_if(F.col("gender") == 2).alias("women"), F.count("gender").alias("gendered"))
    cities = (city_bridge.dropna().join(locations, F.col("ok_city_id") == F.col("id_location")).groupBy("rs_city_id")
              .agg(*[F.sum(c).alias(c) for c in ("days", "born", "women", "gendered")]))
    return (cities.select("rs_city_id", F.try_divide("days", "born").alias("age"),
                          F.try_divide("women", "gendered").alias("women_share")).dropna())


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; null if either side never varies."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def price_demography_correlation(prices: DataFrame, watchlist: DataFrame, city_bridge: DataFrame,
                                 users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Whether each watched product costs more where residents are older or more often women.

    Correlates local mean prices with the cities' resident means; products
    with fewer than three such cities are left out.
    """
    local = (watched_cells(prices, watchlist).where((F.col("n") > 0) & F.col("rs_city_id").isNotNull())
             .select("product_id", "rs_city_id", (F.col("total") / F.col("n")).alias("price")))
    return (local.join(city_resident_means(city_bridge, users, as_of_day), "rs_city_id").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("cities"), _correlation("price", "age").alias("age_correlation"),
                 _correlation("price", "women_share").alias("women_correlation"))
            .where(F.col("cities") >= 3))


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode form NFC."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def name_words(name: str) -> Column:
    """Distinct lower-case words (runs of letters and digits) of a product name, longest first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(composed(name)), F.lit(r"([\p{L}\p{Nd}]+)")))
    return F.transform(F.array_sort(F.transform(words, lambda w: F.struct(-F.length(w), w.alias("word")))),
                       lambda entry: entry["word"])


def similar_products(names: DataFrame, products: DataFrame) -> DataFrame:
    """For each distinct ``product`` text of ``names``: the catalogue products whose names are most alike.

    Likeness is shared words over all distinct words of both names; at least
    0.5 is needed and ties stay.  Names that reach it share a word among the
    first half (and one more) of each side's words in any fixed order, so
    only those are joined.  Longest first keeps units and pack sizes, which
    most names share, out of the join.
    """
    def first_words(side: DataFrame) -> DataFrame:
        leading = F.slice("words", 1, F.floor(F.size("words") / 2).cast("int") + 1)
        return side.withColumn("word", F.explode(leading))

    wanted = names.select("product").distinct().withColumn("words", name_words("product"))
    catalogue = (products.where(F.col("product_id").isNotNull()).distinct()
                 .select(F.col("product_id").alias("catalogue_product_id"), name_words("product").alias("words")))
    shared = F.size(F.array_intersect("words", "other_words"))
    likeness = shared / (F.size("words") + F.size("other_words") - shared)
    best = F.max("similarity").over(Window.partitionBy("product"))  # at most the catalogue's rows per text
    return (first_words(wanted).join(first_words(catalogue).withColumnRenamed("words", "other_words"), "word")
            .withColumn("similarity", likeness).where(F.col("similarity") >= 0.5)
            .groupBy("product", "catalogue_product_id").agg(F.max("similarity").alias("similarity"))
            .withColumn("best", best).where(F.col("similarity") == F.col("best")).drop("best"))


def shop_price_comparison(price_lines: DataFrame, product_lines: DataFrame, products: DataFrame,
                          prices: DataFrame) -> DataFrame:
    """Each joined shop row beside the observed mean price of the catalogue products named most alike.

    Product lines get their matches before they meet the price lines, so
    names are compared once per distinct text.
    """
    shop_products = parse_shop_product_lines(product_lines)
    means = prices.groupBy("product_id").agg(F.avg(parse_price("price").cast("double")).alias("mean_price"))
    matches = (similar_products(shop_products, products)
               .join(means, F.col("catalogue_product_id") == F.col("product_id"), "left").drop("product_id"))
    matched = skew_join(shop_products, matches.checkpoint(), "product")
    ratio = F.try_divide(parse_price("price").cast("double"), F.col("mean_price"))
    return skew_join(parse_shop_price_lines(price_lines), matched, "product_id").select(
        F.col("product_id").alias("shop_key"), F.col("product").alias("shop_product"),
        F.col("price").alias("shop_price"), "catalogue_product_id", "similarity", "mean_price",
        ratio.alias("price_ratio"))
