"""The third report: cheapest and dearest products of the extreme cities.

From the demography report, the cities at the oldest, youngest, most male
and most female extremes (all ties) are looked up again by name, so every
city id sharing that name pools its prices.  Per name the products at the
lowest and highest price are kept with all ties and paired.

Scale notes.  ``prices`` is read once and collapsed to one cell per city and
product, with both ends of its prices and how many rows are at each.  All
later steps work on cells, which the fixed catalogues bound; the pairs of a
city with very many tied rows are dealt over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions import parse_price
from pricepulse.operators import at_either_end, bounded_broadcast, pair_extremes, repeated, value_ends
from pricepulse.plans.prices import price_cells


def demographic_bounds(demographics: DataFrame) -> DataFrame:
    """One row: the largest and smallest mean age and the largest male and female shares."""
    return demographics.agg(F.max("age_avg").alias("max_age_avg"),
                            F.min("age_avg").alias("min_age_avg"),
                            F.max("men_share").alias("max_men_share"),
                            F.max("women_share").alias("max_women_share"))


def extreme_cities(demographics: DataFrame) -> DataFrame:
    """Cities of the demography report at any extreme, flagged by which ones.

    The bounds are scalar subqueries over the report, evaluated inside the
    plan rather than collected to the Spark driver.
    """
    bounds = demographic_bounds(demographics)

    def at(column: str, bound: str) -> Column:
        return F.coalesce(F.col(column) == bounds.select(bound).scalar(), F.lit(False))

    flagged = demographics.select(
        "city",
        at("age_avg", "max_age_avg").alias("is_oldest"),
        at("age_avg", "min_age_avg").alias("is_youngest"),
        at("men_share", "max_men_share").alias("is_most_male"),
        at("women_share", "max_women_share").alias("is_most_female"))
    return flagged.where(F.col("is_oldest") | F.col("is_youngest")
                         | F.col("is_most_male") | F.col("is_most_female"))


def readable_price_rows(prices: DataFrame) -> DataFrame:
    """Price rows whose city, product and parsed price are all known."""
    return (prices.select("rs_city_id", "product_id", parse_price("price").alias("price"))
            .where(F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull()
                   & F.col("price").isNotNull()))


def _named(names: DataFrame | None, cities: DataFrame, rows: DataFrame, products: DataFrame) -> DataFrame:
    """``rows`` (by rs_city_id and product_id) of the cities called by ``names``, with city and product names.

    Each name takes every city id that carries it; products missing from
    the catalogue drop.
    """
    named = cities.where(F.col("city").isNotNull() & F.col("city_id").isNotNull())
    if names is not None:
        wanted = bounded_broadcast(names.select("city").distinct(), bound=cities)
        named = named.join(wanted, "city", "left_semi")
    named = bounded_broadcast(named.select("city", "city_id"), bound=cities)
    catalogue = bounded_broadcast(
        products.where(F.col("product_id").isNotNull()).select("product_id", "product"), bound=products)
    return (rows.join(named, rows["rs_city_id"] == named["city_id"], "inner")
            .join(catalogue, "product_id", "inner"))


def named_prices(names: DataFrame | None, cities: DataFrame, prices: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Catalogue-named prices of the cities called by ``names`` (all named cities if None).

    Columns: city, city_id, product_id, product, price.
    """
    return (_named(names, cities, readable_price_rows(prices), products)
            .select("city", "city_id", "product_id", "product", "price"))


def named_city_prices(extreme: DataFrame, cities: DataFrame, prices: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Named product prices of the extreme cities, pooled over same-name ids."""
    return named_prices(extreme, cities, prices, products)


def _extreme_cells(names: DataFrame | None, cities: DataFrame, cells: DataFrame, products: DataFrame) -> DataFrame:
    """The named price cells at the lowest or highest price of their city name."""
    readable = cells.where((F.col("n") > 0) & F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull())
    return at_either_end(_named(names, cities, readable, products), "city")


def city_cheapest_products(prices: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Per named city, the catalogue products at its lowest price, ties kept."""
    cells = _extreme_cells(None, cities, price_cells(prices), products)
    return repeated(cells, "low_rows").select("city", "product_id", "product", F.col("lo").alias("price"))


def city_dearest_products(prices: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Per named city, the catalogue products at its highest price, ties kept."""
    cells = _extreme_cells(None, cities, price_cells(prices), products)
    return repeated(cells, "high_rows").select("city", "product_id", "product", F.col("hi").alias("price"))


def _paired(cells: DataFrame) -> DataFrame:
    return pair_extremes(cells, "city", ["product"]).select(
        F.col("city").alias("city_name"),
        F.col("low_product").alias("cheapest_product_name"),
        F.col("high_product").alias("most_expensive_product_name"),
        (F.col("high_value") - F.col("low_value")).alias("price_difference"))


def price_extreme_pairs(pooled: DataFrame) -> DataFrame:
    """Every cheapest row paired with every dearest row of the same city name.

    ``pooled`` holds price rows with city, product_id, product and price.
    """
    return _paired(at_either_end(value_ends(pooled, ["city", "product_id", "product"], "price"), "city"))


def extremes_from_cells(demographics: DataFrame, cities: DataFrame, cells: DataFrame, products: DataFrame) -> DataFrame:
    """Third report from the price cells that the other reports use as well."""
    return _paired(_extreme_cells(extreme_cities(demographics).select("city"), cities, cells, products))


def city_price_extremes(demographics: DataFrame, cities: DataFrame, prices: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Third report: product price extremes of the demographically extreme cities."""
    return extremes_from_cells(demographics, cities, price_cells(prices), products)


def city_price_extremes_all(prices: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Product price extremes of every named city."""
    return _paired(_extreme_cells(None, cities, price_cells(prices), products))
