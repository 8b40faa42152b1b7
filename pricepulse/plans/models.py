"""Graph and model queries over prices and the crosswalk.

* components of the location/city crosswalk graph,
* robust per-product statistics after iterative outlier removal,
* a two-way price model ``ln(price) = a[city] + b[product]`` with its
  predictions for unobserved city/product pairs,
* a k-means grouping of cities by their relative price profile.

Scale notes.  All models start from per-(city, product) cell aggregates,
so their size is bounded by the catalogues, not by the number of price
rows.  The least-squares fit iterates over the stored cells with joins and
grouped sums, so no task holds a whole component.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions import parse_price
from pricepulse.operators import connected_components, skew_join, trim_cells, trimmed_summary, two_way_effects
from pricepulse.plans.prices import watched_prices
from pricepulse.session import checkpoint_root, stored


def location_city_components(city_bridge: DataFrame) -> DataFrame:
    """Per location id: its crosswalk component (smallest city id) and the component's size."""
    locations, cities = connected_components(city_bridge, "ok_city_id", "rs_city_id")
    city_counts = cities.groupBy("label").agg(F.count(F.lit(1)).alias("component_cities"))
    location_counts = locations.groupBy("label").agg(F.count(F.lit(1)).alias("component_locations"))
    return (locations.join(city_counts, "label").join(location_counts, "label")
            .select("ok_city_id", F.col("label").cast("int").alias("component_id"),
                    "component_cities", "component_locations"))


def price_outlier_trim(prices: DataFrame, watchlist: DataFrame, k: float = 3.0) -> DataFrame:
    """Watched-product statistics after removing values beyond ``k`` standard deviations, repeatedly."""
    values = watched_prices(prices, watchlist).select("product_id", "price")
    cells = trim_cells(values, "product_id", "price", k)
    summary = trimmed_summary(cells, "product_id", "price")
    return summary.select("product_id", "kept_rows", "removed_rows", F.col("rounds").cast("int"),
                          "trimmed_mean", "trimmed_min", "trimmed_max")


def price_cells(prices: DataFrame) -> DataFrame:
    """Training cells of the price model: rows and sum of ln(price) per (city, product)."""
    rows = (prices.select("rs_city_id", "product_id", parse_price("price").alias("price"))
            .where(F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("price") > 0)))
    return rows.groupBy("rs_city_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("s"))


def price_effects(prices: DataFrame) -> DataFrame:
    """Fitted effects of every city and product: ``label, side, id, rows, effect``.

    City effects average zero in each component (``label``) of the graph of
    cities and products.
    """
    cells = stored(price_cells(prices), "price-model")
    product_labels, city_labels = connected_components(cells, "product_id", "rs_city_id")
    cities, products = two_way_effects(cells, "rs_city_id", "product_id")
    labelled = stored(cities.join(city_labels.withColumnRenamed("rs_city_id", "id"), "id"), "price-model")
    shift = labelled.groupBy("label").agg(F.avg("effect").alias("shift"))

    def shifted(side: DataFrame, name: str, sign: int) -> DataFrame:
        return side.join(shift, "label").select(
            F.col("label").cast("int").alias("label"), F.lit(name).alias("side"), "id",
            F.col("observations").alias("rows"), (F.col("effect") + sign * F.col("shift")).alias("effect"))

    return shifted(labelled, "city", -1).unionByName(
        shifted(products.join(product_labels.withColumnRenamed("product_id", "id"), "id"), "product", 1))


def price_level_model(prices: DataFrame) -> DataFrame:
    """Each city's fitted log price effect and its price level relative to the average city."""
    effects = price_effects(prices).where(F.col("side") == "city")
    return effects.select(F.col("id").alias("rs_city_id"), "rows", F.col("effect").alias("city_effect"),
                          F.exp("effect").alias("price_index"))


def price_imputation(prices: DataFrame) -> DataFrame:
    """Predicted prices of city/product pairs of one component that were never observed together."""
    effects = price_effects(prices).checkpoint()
    city = effects.where(F.col("side") == "city").select("label", F.col("id").alias("rs_city_id"),
                                                         F.col("effect").alias("a"))
    product = effects.where(F.col("side") == "product").select("label", F.col("id").alias("product_id"),
                                                               F.col("effect").alias("b"))
    observed = price_cells(prices).select("rs_city_id", "product_id")
    # One component usually holds nearly all cities and products, so its pairs are dealt over tasks.
    return (skew_join(city, product, "label")
            .join(observed, ["rs_city_id", "product_id"], "left_anti")
            .select("rs_city_id", "product_id", F.exp(F.col("a") + F.col("b")).alias("predicted_price")))


def city_price_clusters(prices: DataFrame, cities: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """k-means groups of cities by their log price ratio to each product's overall mean.

    A city's profile has one coordinate per observed product: ln(local mean
    / overall mean), 0 where the city does not report the product.
    Columns: rs_city_id, city, cluster, products, price_level (mean ratio).
    """
    rows = (prices.select("rs_city_id", "product_id", parse_price("price").cast("double").alias("price"))
            .where(F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("price") > 0)))
    cells = rows.groupBy("rs_city_id", "product_id").agg(F.sum("price").alias("total"),
                                                         F.count(F.lit(1)).alias("n"))
    overall = cells.groupBy("product_id").agg((F.sum("total") / F.sum("n")).alias("overall"))
    ratios = (cells.join(overall, "product_id")
              .select("rs_city_id", F.col("product_id").cast("string").alias("product"),
                      F.log(F.col("total") / F.col("n") / F.col("overall")).alias("log_ratio")))
    checkpoint_root(prices.sparkSession)
    ratios = ratios.checkpoint()
    positions = StringIndexer(inputCol="product", outputCol="position", stringOrderType="alphabetAsc").fit(ratios)
    size = len(positions.labels)
    as_vector = F.udf(lambda entries: Vectors.sparse(size, sorted((int(at), value) for at, value in entries)), VectorUDT())
    vectors = (positions.transform(ratios).groupBy("rs_city_id")
               .agg(F.collect_list(F.struct("position", "log_ratio")).alias("entries"))
               .select("rs_city_id", as_vector("entries").alias("features")).checkpoint())
    clusters = max(1, min(k, vectors.count()))
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("rs_city_id", "cluster")
    level = ratios.groupBy("rs_city_id").agg(F.count(F.lit(1)).alias("products"),
                                            F.exp(F.avg("log_ratio")).alias("price_level"))
    names = cities.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(F.min("city").alias("city"))
    return (assigned.join(level, "rs_city_id")
            .join(names, assigned["rs_city_id"] == names["city_id"], "left")
            .select("rs_city_id", "city", "cluster", "products", "price_level"))
