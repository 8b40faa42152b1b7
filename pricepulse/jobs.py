"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds one Parquet dataset per input (``prices.parquet``,
``watchlist.parquet``, ``cities.parquet``, ``products.parquet``,
``city_bridge.parquet``, ``users.parquet``, ``shop_price_lines.parquet``,
``shop_product_lines.parquet``, ``price_quotes.parquet``,
``region_cities.parquet`` and ``saved_reports.parquet``).  Every job returns a DataFrame; jobs
that also write files put them below the shared work area named by
``spark.checkpoint.dir``, in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from pricepulse.plans import comparisons, demography, extremes, models, prices, quality, quotes, report_chain, shop
from pricepulse import streaming
from pricepulse.plans.report_chain import ReportInputs
from pricepulse.session import checkpoint_root, fresh_folder, stored
from pricepulse.sources import Tables, read_report, write_report


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def qualifying_cities(t: Tables) -> DataFrame:
    """Distinct price-city ids where a watched product is above its mean, with product counts.

    The statistics and the test read the same checkpointed cells.
    """
    cells = settled_cells(t)
    stats = prices.price_stats_from_cells(cells)
    return prices.above_mean_cities_from_cells(cells, stats, t.watchlist)


def settled_cells(t: Tables) -> DataFrame:
    """The per-(product, city) cells of the watched prices, checkpointed once.

    The statistics and the above-mean test both read the cells, but
    Catalyst prunes each use to the aggregates it needs, so the two uses
    never share an exchange and each would scan ``prices``.  The cells are
    bounded by the catalogues, so writing them once is cheap at any scale
    and halves the reads of ``prices``.
    """
    checkpoint_root(t.spark)
    return prices.watched_cells(t.prices, t.watchlist).checkpoint()


def qualifying_ids(t: Tables) -> DataFrame:
    """Distinct qualifying city ids (no per-city counts), the input of the demography report."""
    cells = settled_cells(t)
    return prices.qualifying_city_ids(cells, prices.price_stats_from_cells(cells), t.watchlist)


def demographics_report(t: Tables) -> DataFrame:
    """The second report computed from the tables."""
    return demography.city_demographics(qualifying_ids(t), t.cities, t.city_bridge, t.users)


def settled_demographics(t: Tables) -> DataFrame:
    """The second report, checkpointed once to the shared folder.

    Its bounds and its rows are both read by the extremes, so it is
    materialised instead of being computed twice.
    """
    checkpoint_root(t.spark)
    return demographics_report(t).checkpoint()


# -- prices -----------------------------------------------------------------

def load_prices(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    """Every price row with its text and its parsed price.

    Pass an ``observation`` to get the count of unreadable price texts as its
    metric ``unreadable_prices`` once the result has been computed.
    """
    return prices.load_prices(_tables(spark, tables_dir).prices, observation or Observation())


def watched_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed price rows of watched products."""
    t = _tables(spark, tables_dir)
    return prices.watched_prices(t.prices, t.watchlist)


def saved_report(spark: SparkSession, name: str, report: DataFrame, order_by=None) -> DataFrame:
    """Write ``report`` as a new report below the work area and return what was written."""
    target = fresh_folder(spark, name)
    version = write_report(report, target, order_by=order_by)
    return read_report(spark, target, report.schema, version=version)


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First report: lowest, highest and mean price per watched product, saved and read back."""
    t = _tables(spark, tables_dir)
    return saved_report(spark, "price_stats", prices.price_stats(t.prices, t.watchlist),
                        report_chain.write_order("price_stats"))


def price_stats_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First report with exact decimal arithmetic, saved and read back."""
    t = _tables(spark, tables_dir)
    return saved_report(spark, "price_stats_decimal", prices.price_stats_decimal(t.prices, t.watchlist),
                        report_chain.write_order("price_stats"))


def above_mean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-product price rows above their product's rounded mean."""
    t = _tables(spark, tables_dir)
    stats = prices.price_stats(t.prices, t.watchlist)
    return prices.above_mean_prices(t.prices, stats, t.watchlist)


def above_mean_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids with an above-mean price, and how many products put them there."""
    return qualifying_cities(_tables(spark, tables_dir))


def product_price_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and price statistics of every observed product."""
    return prices.product_price_stats_all(_tables(spark, tables_dir).prices)


def city_product_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and price statistics per city and product."""
    return prices.city_product_price_stats(_tables(spark, tables_dir).prices)


def watched_product_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cities behind each watched product, and catalogue membership."""
    t = _tables(spark, tables_dir)
    return prices.watched_product_coverage(t.prices, t.watchlist, t.products)


def watched_product_city_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each watched product in each city, one map per product."""
    t = _tables(spark, tables_dir)
    return prices.watched_product_city_matrix(t.prices, t.watchlist)


def city_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional price level of each city over the watched products."""
    t = _tables(spark, tables_dir)
    return prices.city_price_index(t.prices, t.watchlist)


def price_text_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the price texts are written."""
    return prices.price_text_formats(_tables(spark, tables_dir).prices)


def catalogue_products_without_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products without any readable price."""
    t = _tables(spark, tables_dir)
    return prices.catalogue_products_without_prices(t.products, t.prices)


def unknown_price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed product ids missing from the catalogue."""
    t = _tables(spark, tables_dir)
    return prices.unknown_price_products(t.prices, t.products)


def city_price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each product's prices within each city."""
    return prices.city_price_dispersion(_tables(spark, tables_dir).prices)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per watched product."""
    t = _tables(spark, tables_dir)
    return prices.approx_price_quantiles(t.prices, t.watchlist)


def approx_distinct_cities_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting cities per product."""
    return prices.approx_distinct_cities_by_product(_tables(spark, tables_dir).prices)


# -- demography ---------------------------------------------------------------

def city_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles living in the qualifying cities."""
    t = _tables(spark, tables_dir)
    return demography.city_residents(qualifying_ids(t), t.cities, t.city_bridge, t.users)


def city_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second report: demography of the cities with an above-mean price, saved and read back."""
    return saved_report(spark, "city_demographics", demographics_report(_tables(spark, tables_dir)),
                        report_chain.write_order("city_demographics"))


def city_demographics_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography of every catalogue city reachable through the crosswalk."""
    t = _tables(spark, tables_dir)
    return demography.city_demographics_all(t.cities, t.city_bridge, t.users)


def user_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth day and age of every profile row."""
    return demography.user_ages(_tables(spark, tables_dir).users)


def age_histogram_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents per whole-year age per city."""
    t = _tables(spark, tables_dir)
    return demography.age_histogram_by_city(t.cities, t.city_bridge, t.users)


def approx_median_age_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median resident age per city."""
    t = _tables(spark, tables_dir)
    return demography.approx_median_age_by_city(t.cities, t.city_bridge, t.users)


def approx_distinct_users_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct profiles per city."""
    t = _tables(spark, tables_dir)
    return demography.approx_distinct_users_by_city(t.cities, t.city_bridge, t.users)


def demographics_by_login_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography of all profiles per login region."""
    return demography.demographics_by_login_region(_tables(spark, tables_dir).users)


def registrations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registrations per calendar month."""
    return demography.registrations_by_month(_tables(spark, tables_dir).users)


def cities_without_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue cities that reach no profile."""
    t = _tables(spark, tables_dir)
    return demography.cities_without_residents(t.cities, t.city_bridge, t.users)


def unmatched_user_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile locations missing from the crosswalk."""
    t = _tables(spark, tables_dir)
    return demography.unmatched_user_locations(t.users, t.city_bridge)


def frequent_user_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding at least one percent of the located profile rows."""
    return demography.frequent_user_locations(_tables(spark, tables_dir).users)


def location_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations mapped to more than one price city."""
    return demography.location_fanout(_tables(spark, tables_dir).city_bridge)


# -- extremes -------------------------------------------------------------------

def demographic_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of mean age and shares over the second report."""
    return extremes.demographic_bounds(demographics_report(_tables(spark, tables_dir)))


def extreme_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of the second report at an extreme."""
    return extremes.extreme_cities(settled_demographics(_tables(spark, tables_dir)))


def named_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named prices of the extreme cities, pooled over same-name ids."""
    t = _tables(spark, tables_dir)
    extreme = extremes.extreme_cities(settled_demographics(t))
    return extremes.named_city_prices(extreme, t.cities, t.prices, t.products)


def city_cheapest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest catalogue products of every named city."""
    t = _tables(spark, tables_dir)
    return extremes.city_cheapest_products(t.prices, t.cities, t.products)


def city_dearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dearest catalogue products of every named city."""
    t = _tables(spark, tables_dir)
    return extremes.city_dearest_products(t.prices, t.cities, t.products)


def city_price_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third report: price extremes of the demographically extreme cities, saved and read back."""
    t = _tables(spark, tables_dir)
    cells = stored(prices.price_cells(t.prices), "price-cells")
    watched = prices.watched_only(cells, t.watchlist)
    qualifying = prices.qualifying_city_ids(watched, prices.price_stats_from_cells(watched), t.watchlist)
    report = stored(demography.city_demographics(qualifying, t.cities, t.city_bridge, t.users), "demographics")
    return saved_report(spark, "city_price_extremes", extremes.extremes_from_cells(report, t.cities, cells, t.products))


def city_price_extremes_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price extremes of every named city."""
    t = _tables(spark, tables_dir)
    return extremes.city_price_extremes_all(t.prices, t.cities, t.products)


# -- shop join --------------------------------------------------------------------

def parse_shop_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good shop price lines as key and price text."""
    return shop.parse_shop_price_lines(_tables(spark, tables_dir).shop_price_lines)


def parse_shop_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good shop product lines as key and product text."""
    return shop.parse_shop_product_lines(_tables(spark, tables_dir).shop_product_lines)


def shop_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed shop lines with their reason."""
    t = _tables(spark, tables_dir)
    return shop.shop_bad_lines(t.shop_price_lines, t.shop_product_lines)


def shop_tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good shop lines of both files as key, source tag and value."""
    t = _tables(spark, tables_dir)
    return shop.shop_tagged_union(t.shop_price_lines, t.shop_product_lines)


def shop_join_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key join of the good shop lines, written as one tab file; bad lines set aside."""
    t = _tables(spark, tables_dir)
    return shop.run_shop_join(spark, t.shop_price_lines, t.shop_product_lines,
                              fresh_folder(spark, "shop-join"), strict=False)


def shop_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict key join written as one tab file.

    Raises :class:`~pricepulse.sources.MalformedLineError` (writing no result)
    when either file holds a malformed line, header lines included.
    """
    t = _tables(spark, tables_dir)
    return shop.run_shop_join(spark, t.shop_price_lines, t.shop_product_lines,
                              fresh_folder(spark, "shop-join"), strict=True)


def shop_join_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten joined rows in key text order."""
    t = _tables(spark, tables_dir)
    return shop.shop_join_preview(t.shop_price_lines, t.shop_product_lines)


def shop_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per key on each side and the rows they will join to."""
    t = _tables(spark, tables_dir)
    return shop.shop_key_fanout(t.shop_price_lines, t.shop_product_lines)


def shop_unmatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good shop lines whose key has no partner."""
    t = _tables(spark, tables_dir)
    return shop.shop_unmatched_lines(t.shop_price_lines, t.shop_product_lines)


# -- input quality ------------------------------------------------------------------

def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names that stand for more than one city id."""
    return quality.city_name_collisions(_tables(spark, tables_dir).cities)


def input_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, unreadable, dangling and repeated rows of prices and users."""
    t = _tables(spark, tables_dir)
    return quality.input_quality_report(t.prices, t.cities, t.products, t.users, t.city_bridge)


# -- report chain ----------------------------------------------------------------------

def report_inputs(t: Tables) -> ReportInputs:
    """The six report inputs of a table folder."""
    return ReportInputs(prices=t.prices, watchlist=t.watchlist, cities=t.cities,
                        city_bridge=t.city_bridge, users=t.users, products=t.products)


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all three reports to a new folder; one row per report with its row count."""
    t = _tables(spark, tables_dir)
    summary = report_chain.run_reports(spark, report_inputs(t), fresh_folder(spark, "reports"))
    return summary.select("report", "row_count")


def run_reports_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restartable run into a new folder: reports are reused only when finished."""
    t = _tables(spark, tables_dir)
    return report_chain.run_reports(spark, report_inputs(t), fresh_folder(spark, "reports"), reuse=True)


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that differ between the first run of a saved report and its rerun."""
    return report_chain.report_changes(_tables(spark, tables_dir).saved_reports)


# -- dated quotes and comparisons -------------------------------------------------------

def monthly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month and chained price index of each city over the same items."""
    return quotes.monthly_price_index(_tables(spark, tables_dir).price_quotes)


def product_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price growth of each product, whichever outlets report when."""
    return quotes.product_price_trends(_tables(spark, tables_dir).price_quotes)


def region_demography_and_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography of each login region beside the price level of its cities."""
    t = _tables(spark, tables_dir)
    return comparisons.region_demography_and_prices(t.users, t.region_cities, t.prices, t.watchlist)


def price_demography_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether watched products cost more in cities with older or more female residents."""
    t = _tables(spark, tables_dir)
    return comparisons.price_demography_correlation(t.prices, t.watchlist, t.city_bridge, t.users)


def shop_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop prices beside the observed mean prices of the products named most alike."""
    t = _tables(spark, tables_dir)
    checkpoint_root(spark)
    return comparisons.shop_price_comparison(t.shop_price_lines, t.shop_product_lines, t.products, t.prices)


# -- streaming ---------------------------------------------------------------------------------

def _arrivals(tables_dir: str, name: str) -> str:
    """Where the files of table ``name`` arrive: the same place that the batch jobs read.

    It may be one file, which a stream accepts only as a pattern, so this is
    the pattern that matches that name alone.
    """
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = fresh_folder(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def streaming_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-product statistics kept current over the streamed price files."""
    t = _tables(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-price-stats")
    return streaming.price_stats_stream(spark, _arrivals(tables_dir, "prices"), t.watchlist, out, checkpoint)


def streaming_city_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City demography kept current over the streamed profile files."""
    t = _tables(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-demographics")
    return streaming.city_demographics_stream(spark, _arrivals(tables_dir, "users"), qualifying_ids(t),
                                              t.cities, t.city_bridge, out, checkpoint)


def streaming_shop_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed shop price lines joined with the product lines."""
    t = _tables(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-shop-join")
    return streaming.shop_join_stream(spark, _arrivals(tables_dir, "shop_price_lines"),
                                      t.shop_product_lines, out, checkpoint)


def streaming_user_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profile rows of the streamed profile files."""
    out, checkpoint = _stream_dirs(spark, "stream-user-dedup")
    return streaming.user_dedup(spark, _arrivals(tables_dir, "users"), out, checkpoint)


def streaming_registrations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registrations per UTC day over the streamed profile files."""
    out, checkpoint = _stream_dirs(spark, "stream-registrations")
    return streaming.registrations_daily(spark, _arrivals(tables_dir, "users"), out, checkpoint)


def streaming_above_mean_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for streamed price rows above their product's mean."""
    t = _tables(spark, tables_dir)
    out, checkpoint = _stream_dirs(spark, "stream-alerts")
    stats = prices.price_stats(t.prices, t.watchlist)
    return streaming.above_mean_alerts(spark, _arrivals(tables_dir, "prices"), stats, t.watchlist, out, checkpoint)


def streaming_quote_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every streamed price quote at its latest delivered value."""
    out, checkpoint = _stream_dirs(spark, "stream-quotes")
    return streaming.quote_corrections(spark, _arrivals(tables_dir, "price_quotes"), out, checkpoint)


# -- graphs and models -----------------------------------------------------------------------

def location_city_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk components: which locations and cities cannot be reported apart."""
    return models.location_city_components(_tables(spark, tables_dir).city_bridge)


def price_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched-product statistics after repeated three-sigma trimming."""
    t = _tables(spark, tables_dir)
    return models.price_outlier_trim(t.prices, t.watchlist)


def price_level_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City price levels from a log-scale city + product effects model."""
    return models.price_level_model(_tables(spark, tables_dir).prices)


def price_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted prices for city/product pairs never observed together."""
    return models.price_imputation(_tables(spark, tables_dir).prices)


def city_price_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means groups of cities with similar price profiles."""
    t = _tables(spark, tables_dir)
    return models.city_price_clusters(t.prices, t.cities)
