"""Price statistics: parsing, watched products, per-product and per-city figures.

Scale notes.  ``prices`` is the one large table and one city may hold a
large share of its rows.  Every aggregate below is a ``groupBy`` whose
partial aggregation runs before the shuffle, so a hot city or product
costs one partial row per task.  The watchlist and the statistics derived
from it are bounded by the fixed watchlist and are broadcast after a size
check, so ``prices`` itself is never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricepulse.functions import (exact_mean_two_places, parse_price,
                                  parse_price_decimal, two_places)
from pricepulse.operators import bounded_broadcast, value_ends


def load_prices(prices: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Every price row with its text kept and its readable 32-bit float price.

    Columns: rs_city_id, product_id, price_text, price.  With an
    ``observation``, the number of non-null texts that are not readable is
    gathered as metric ``unreadable_prices`` while the rows are produced,
    without a pass of its own.
    """
    parsed = prices.select("rs_city_id", "product_id",
                           F.col("price").alias("price_text"),
                           parse_price("price").alias("price"))
    if observation is not None:
        unreadable = F.count_if(F.col("price_text").isNotNull() & F.col("price").isNull())
        parsed = parsed.observe(observation, unreadable.alias("unreadable_prices"))
    return parsed


def unreadable_price_count(prices: DataFrame) -> DataFrame:
    """One row: how many non-null price texts cannot be read as a price."""
    parsed = load_prices(prices)
    return parsed.agg(F.count_if(F.col("price_text").isNotNull() & F.col("price").isNull())
                      .alias("unreadable_prices"))


def watched_ids(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null watched product ids, broadcast after a size check."""
    ids = watchlist.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return bounded_broadcast(ids, bound=watchlist)


def watchlist_keys(watchlist: DataFrame) -> DataFrame:
    """Non-null watched ids as the broadcast side of a semi join.

    Repeated ids are left in: a semi join keeps each row once however
    often its key repeats on the build side, so no distinct (and no
    shuffle) is needed.
    """
    keys = watchlist.where(F.col("product_id").isNotNull()).select("product_id")
    return bounded_broadcast(keys, bound=watchlist)


def watched_prices(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Price rows of watched products with the parsed price.

    A semi join: a product listed twice in the watchlist does not repeat
    its rows, repeated price rows stay repeated.  Columns: rs_city_id,
    product_id, price.
    """
    return (prices.join(watchlist_keys(watchlist), "product_id", "left_semi")
            .select("rs_city_id", "product_id", parse_price("price").alias("price")))


def watched_cells(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched prices collapsed to one row per (product_id, rs_city_id).

    Columns: product_id, rs_city_id, lo, hi (smallest and largest readable
    price), total (sum of readable prices as doubles) and n (readable rows).
    Both the statistics and the above-mean test are answered from these
    cells, so the per-row work is one map-side combined aggregate and only
    cells (at most cities x products) are shuffled or joined.
    """
    return (watched_prices(prices, watchlist)
            .groupBy("product_id", "rs_city_id")
            .agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                 F.sum(F.col("price").cast("double")).alias("total"),
                 F.count("price").alias("n")))


def price_cells(prices: DataFrame) -> DataFrame:
    """All prices collapsed to one row per (product_id, rs_city_id), which every report can be made from.

    Has the columns of :func:`watched_cells`, and lo_rows and hi_rows: how many
    rows have the lowest and the highest price.  There are at most as many cells as
    cities times products, however many prices.
    """
    parsed = prices.select("product_id", "rs_city_id", parse_price("price").alias("price"))
    return value_ends(parsed, ["product_id", "rs_city_id"], "price")


def watched_only(cells: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The cells of watched products, as :func:`watched_cells` gives them."""
    return cells.join(watchlist_keys(watchlist), "product_id", "left_semi")


def price_stats_from_cells(cells: DataFrame) -> DataFrame:
    """The first report from :func:`watched_cells`."""
    return (cells.groupBy("product_id")
            .agg(two_places(F.min("lo")).alias("min_price"),
                 two_places(F.max("hi")).alias("max_price"),
                 two_places(F.try_divide(F.sum("total"), F.sum("n"))).alias("avg_price")))


def price_stats(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Lowest, highest and mean price of each watched product (first report).

    Means are taken over rows, so a repeated row weighs again; a product
    whose prices are all unreadable keeps a row of nulls.
    """
    return price_stats_from_cells(watched_cells(prices, watchlist))


def _cells_above_mean(cells: DataFrame, stats: DataFrame, watchlist: DataFrame | None) -> DataFrame:
    thresholds = stats.where(F.col("avg_price").isNotNull()).select("product_id", "avg_price")
    thresholds = bounded_broadcast(thresholds, bound=watchlist if watchlist is not None else thresholds)
    return (cells.join(thresholds, "product_id", "inner")
            .where(F.col("hi").cast("double") > F.col("avg_price").cast("double")))


def above_mean_cities_from_cells(cells: DataFrame, stats: DataFrame,
                                 watchlist: DataFrame | None = None) -> DataFrame:
    """Cities with a price above its product's rounded mean, from :func:`watched_cells`.

    A city has a row above the mean exactly when its largest price of that
    product is above it, so the test runs on the cells, not on the rows.
    Cells are already one per (product, city), so counting them counts
    distinct products.
    """
    return (_cells_above_mean(cells, stats, watchlist).where(F.col("rs_city_id").isNotNull())
            .groupBy("rs_city_id").agg(F.count(F.lit(1)).alias("products_above")))


def qualifying_city_ids(cells: DataFrame, stats: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Distinct ids of the cities that qualify for the demography report.

    A null id may be among them; it matches no catalogue row downstream.
    """
    return _cells_above_mean(cells, stats, watchlist).select("rs_city_id").distinct()


def price_stats_decimal(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The first report with exact decimal prices, so half-cent means round up."""
    watched = (prices.join(watchlist_keys(watchlist), "product_id", "left_semi")
               .select("product_id", parse_price_decimal("price").alias("price")))
    return (watched.groupBy("product_id")
            .agg(two_places(F.min("price")).alias("min_price"),
                 two_places(F.max("price")).alias("max_price"),
                 exact_mean_two_places(F.sum("price"), F.count("price")).alias("avg_price")))


def above_mean_prices(prices: DataFrame, stats: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Price rows strictly above their product's rounded mean from ``stats``.

    The float price is compared with the two-place mean as exact values, so
    a float just above ``10.10`` counts as above a mean of ``10.10``.
    ``stats`` has one row per watched product; ``watchlist`` (when given)
    bounds its size for the broadcast check.
    """
    thresholds = stats.where(F.col("avg_price").isNotNull()).select("product_id", "avg_price")
    thresholds = bounded_broadcast(thresholds, bound=watchlist if watchlist is not None else thresholds)
    parsed = prices.select("rs_city_id", "product_id", parse_price("price").alias("price"))
    return (parsed.join(thresholds, "product_id", "inner")
            .where(F.col("price").cast("double") > F.col("avg_price").cast("double"))
            .select("rs_city_id", "product_id", "price", "avg_price"))


def above_mean_cities(above: DataFrame) -> DataFrame:
    """Distinct city ids with an above-mean price and how many products put them there."""
    return (above.where(F.col("rs_city_id").isNotNull())
            .groupBy("rs_city_id")
            .agg(F.count_distinct("product_id").alias("products_above")))


def _per_product_figures(prices: DataFrame, by: list[str]) -> DataFrame:
    parsed = prices.select(*by, parse_price("price").alias("price"))
    return (parsed.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count("price").alias("readable_rows"),
                 two_places(F.min("price")).alias("min_price"),
                 two_places(F.max("price")).alias("max_price"),
                 two_places(F.avg("price")).alias("avg_price")))


def product_price_stats_all(prices: DataFrame) -> DataFrame:
    """Row counts and price statistics of every observed product id."""
    return _per_product_figures(prices.where(F.col("product_id").isNotNull()), ["product_id"])


def city_product_price_stats(prices: DataFrame) -> DataFrame:
    """Row counts and price statistics of every (city, product) pair."""
    both = prices.where(F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull())
    return _per_product_figures(both, ["rs_city_id", "product_id"])


def watched_product_coverage(prices: DataFrame, watchlist: DataFrame, products: DataFrame) -> DataFrame:
    """Observations and cities behind each watched product, and catalogue membership."""
    ids = watched_ids(watchlist)
    rows = (prices.join(ids, "product_id", "left_semi")
            .select("product_id", "rs_city_id", parse_price("price").alias("price"))
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count("price").alias("readable_rows"),
                 F.count_distinct(F.when(F.col("price").isNotNull(), F.col("rs_city_id"))).alias("cities")))
    known = (products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
             .withColumn("in_catalogue", F.lit(True)))
    known = bounded_broadcast(known, bound=products)
    return (ids.join(rows, "product_id", "left")
            .join(known, "product_id", "left")
            .select("product_id",
                    F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
                    F.coalesce("readable_rows", F.lit(0)).alias("readable_rows"),
                    F.coalesce("cities", F.lit(0)).alias("cities"),
                    F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")))


def city_price_index(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each city's mean ratio of its local mean price to the overall mean, over watched products."""
    rows = (watched_prices(prices, watchlist)
            .where(F.col("price").isNotNull() & F.col("rs_city_id").isNotNull())
            .select("rs_city_id", "product_id", F.col("price").cast("double").alias("price")))
    # One row per (city, product): the only per-row shuffle is this partial aggregate.
    cells = rows.groupBy("rs_city_id", "product_id").agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    overall = cells.groupBy("product_id").agg((F.sum("total") / F.sum("n")).alias("overall_mean"))
    ratios = (cells.join(overall, "product_id")
              .where(F.col("overall_mean") != 0)
              .select("rs_city_id", (F.col("total") / F.col("n") / F.col("overall_mean")).alias("ratio")))
    return ratios.groupBy("rs_city_id").agg(F.count(F.lit(1)).alias("products"),
                                            F.avg("ratio").alias("price_index"))


PRICE_TEXT_CLASSES = [
    # (format name, Java regex), tested in this order after the null check.
    ("padded", "^\\s|\\s$"),
    ("comma_decimal", "^[0-9]+,[0-9]+$"),
    ("dot_decimal", "^[0-9]+\\.[0-9]+$"),
    ("integer", "^[0-9]+$"),
    ("grouped", "^[0-9]([0-9 .,]*[0-9])?$"),
]


def price_text_formats(prices: DataFrame) -> DataFrame:
    """How price texts are written: rows and readable rows per writing class."""
    text = F.col("price")
    fmt = F.when(text.isNull(), F.lit("null"))
    for name, pattern in PRICE_TEXT_CLASSES:
        fmt = fmt.when(text.rlike(pattern), F.lit(name))
    fmt = fmt.otherwise(F.lit("other"))
    return (prices.select(fmt.alias("format"), parse_price("price").alias("parsed"))
            .groupBy("format")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("parsed").alias("readable")))


def catalogue_products_without_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Catalogue products with no readable price anywhere, with their names and row counts."""
    catalogue = (products.where(F.col("product_id").isNotNull())
                 .groupBy("product_id")
                 .agg(F.sort_array(F.collect_set("product")).alias("names")))
    figures = (prices.where(F.col("product_id").isNotNull())
               .select("product_id", parse_price("price").alias("price"))
               .groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("price_rows"), F.count("price").alias("readable_rows")))
    return (catalogue.join(figures, "product_id", "left")
            .where(F.coalesce("readable_rows", F.lit(0)) == 0)
            .select("product_id", "names", F.coalesce("price_rows", F.lit(0)).alias("price_rows")))


def unknown_price_products(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Observed product ids missing from the catalogue, with rows and cities behind them."""
    known = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    known = bounded_broadcast(known, bound=products)
    return (prices.where(F.col("product_id").isNotNull())
            .join(known, "product_id", "left_anti")
            .select("product_id", "rs_city_id", parse_price("price").alias("price"))
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count("price").alias("readable_rows"),
                 F.count_distinct("rs_city_id").alias("cities")))


QUANTILE_ACCURACY = 10_000
"""Relative rank error of the quantile sketches is at most 1 / this value."""


def approx_price_quantiles(prices: DataFrame, watchlist: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each watched product's readable prices.

    The quantile sketch is merged from per-task partial sketches, so a
    product with a very large share of the rows is never gathered in one task.
    """
    readable = watched_prices(prices, watchlist).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (readable.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_cities_by_product(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct cities with a readable price, per product."""
    readable = (load_prices(prices)
                .where(F.col("product_id").isNotNull() & F.col("rs_city_id").isNotNull()
                       & F.col("price").isNotNull()))
    return readable.groupBy("product_id").agg(
        F.approx_count_distinct("rs_city_id", rsd).alias("approx_cities"))


def city_price_dispersion(prices: DataFrame) -> DataFrame:
    """Spread of each product's readable prices within each city.

    One row per (rs_city_id, product_id) pair with at least one readable
    price: the number of readable rows, their mean, population standard
    deviation and coefficient of variation (null when the mean is 0).  A
    high coefficient flags a price series that mixes units or typing errors.
    """
    rows = (load_prices(prices)
            .where(F.col("rs_city_id").isNotNull() & F.col("product_id").isNotNull() & F.col("price").isNotNull())
            .select("rs_city_id", "product_id", F.col("price").cast("double").alias("price")))
    figures = rows.groupBy("rs_city_id", "product_id").agg(
        F.count(F.lit(1)).alias("readable_rows"), F.avg("price").alias("mean_price"),
        F.stddev_pop("price").alias("stddev_price"))
    return figures.withColumn("variation", F.try_divide(F.col("stddev_price"), F.col("mean_price")))


def watched_product_city_matrix(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per watched product: its mean readable price in each reporting city, as a map.

    Columns: product_id, cities (number of cities with a readable price)
    and city_means (rs_city_id -> mean price as a double).  Each map holds
    at most one entry per catalogue city, so gathering it per product is
    bounded by the city catalogue, not by the number of price rows.
    """
    cells = (watched_cells(prices, watchlist)
             .where(F.col("rs_city_id").isNotNull() & (F.col("n") > 0))
             .select("product_id", "rs_city_id", (F.col("total") / F.col("n")).alias("mean_price")))
    return cells.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cities"),
        F.map_from_entries(F.collect_list(F.struct("rs_city_id", "mean_price"))).alias("city_means"))
