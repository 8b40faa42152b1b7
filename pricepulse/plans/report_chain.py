"""The three saved reports as one Spark application, with restart.

The reports are chained: the price statistics give the thresholds of the
city demographics, whose extremes select the cities of the price
extremes.  Each report is written as one headered semicolon file; the next
report reads the saved file back, so it uses exactly the rounded values
that were written and the earlier report is never recomputed inside a
later plan.

Each report target keeps immutable versions (see
:mod:`pricepulse.sources.versions`); one becomes current only when all its
rows are written, and replaces the older ones for every reader.  On restart a
report is reused only if it was made from the version of the report before it
that is reused as well; everything from the first other report on is
recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse import AS_OF_DAY
from pricepulse.plans import demography, extremes, prices
from pricepulse.schemas import INPUTS, REPORTS
from pricepulse.session import stored
from pricepulse.sources import read_delimited, read_quoted, read_report, reusable_version, write_report

REPORT_ORDER = ("price_stats", "city_demographics", "city_price_extremes")

def write_order(name: str) -> list[Column] | None:
    """Row order of a saved report: by product, by descending resident count, or none."""
    if name == "price_stats":
        return [F.col("product_id")]
    if name == "city_demographics":
        return [F.col("user_cnt").desc(), F.col("city")]
    return None


@dataclass
class ReportInputs:
    """The six input tables of the reports."""

    prices: DataFrame
    watchlist: DataFrame
    cities: DataFrame
    city_bridge: DataFrame
    users: DataFrame
    products: DataFrame


TEXT_SEPARATORS = {"prices": ";", "watchlist": ",", "cities": ";", "city_bridge": "\t", "users": "\t", "products": ";"}
"""What divides the fields in each input's raw text files."""


def text_inputs(spark: SparkSession, paths: dict[str, str], quoted: bool = False, **options: str) -> ReportInputs:
    """The report inputs from headerless text files; ``paths`` names a file, folder or glob for each table.

    CSV reader ``options`` pass through.  With ``quoted``, texts in double
    quotes may hold separators and line breaks; large files are still read by
    several tasks (see :func:`pricepulse.sources.read_quoted`).
    """
    read = read_quoted if quoted else read_delimited
    return ReportInputs(**{name: read(spark, paths[name], INPUTS[name], sep, **options)
                           for name, sep in TEXT_SEPARATORS.items()})


def _build(name: str, inputs: ReportInputs, cells: DataFrame, earlier: dict[str, DataFrame],
           as_of_day: int) -> DataFrame:
    if name == "city_price_extremes":
        return extremes.extremes_from_cells(earlier["city_demographics"], inputs.cities, cells, inputs.products)
    watched = prices.watched_only(cells, inputs.watchlist)
    if name == "price_stats":
        return prices.price_stats_from_cells(watched)
    qualifying = prices.qualifying_city_ids(watched, earlier["price_stats"], inputs.watchlist)
    return demography.city_demographics(qualifying, inputs.cities, inputs.city_bridge, inputs.users, as_of_day)


def run_reports(spark: SparkSession, inputs: ReportInputs, out_dir: str, reuse: bool = False,
                as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Write the three reports below ``out_dir`` and describe what was done.

    Returns one row per report: ``report``, ``action`` ('reused' or
    'recomputed') and ``row_count`` of the report now at its target.
    With ``reuse`` false every report is recomputed and replaced.  The price
    table is read once: all reports are made from the same stored cells.
    """
    out_dir = out_dir.rstrip("/")
    earlier: dict[str, DataFrame] = {}
    actions: dict[str, str] = {}
    still_reusing = reuse
    previous = cells = None
    for name in REPORT_ORDER:
        path = f"{out_dir}/{name}"
        version = reusable_version(spark, path, previous) if still_reusing else None
        if version is not None:
            actions[name] = "reused"
        else:
            still_reusing = False
            if cells is None:
                cells = stored(prices.price_cells(inputs.prices), "price-cells")
            version = write_report(_build(name, inputs, cells, earlier, as_of_day), path, order_by=write_order(name),
                                   built_from=previous)
            actions[name] = "recomputed"
        earlier[name] = read_report(spark, path, REPORTS[name], version=version)
        previous = version
    summaries = [
        earlier[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), F.lit(actions[name]).alias("action"), "row_count")
        for name in REPORT_ORDER
    ]
    return reduce(DataFrame.unionByName, summaries)


def report_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of the three newest finished reports below ``out_dir`` in one table.

    ``report`` names the report; columns that it lacks are null, and ``city``
    holds the city name of the price extremes too.
    """
    reports = [read_report(spark, f"{out_dir.rstrip('/')}/{name}", REPORTS[name])
               .withColumnRenamed("city_name", "city").withColumn("report", F.lit(name)) for name in REPORT_ORDER]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return rows.select("report", *[c for c in rows.columns if c != "report"])


def report_changes(saved_reports: DataFrame) -> DataFrame:
    """Rows that occur more or less often in a report's rerun than in its first run.

    Compares the runs of each edition and report that has both.  Rows are
    equal if all their texts are, to the letter; a null equals only a null.
    Saved rows with a null in any column are ignored.
    """
    rows = saved_reports.dropna(subset=["edition_id", "report", "rerun", "fields"])
    both = rows.groupBy("edition_id", "report").agg(F.count_if("rerun").alias("after"), F.count_if(~F.col("rerun")).alias("before"))
    both = both.where((F.col("after") > 0) & (F.col("before") > 0)).select("edition_id", "report")
    counted = rows.groupBy("edition_id", "report", "fields").agg(
        F.count_if(~F.col("rerun")).alias("rows_before"), F.count_if("rerun").alias("rows_after"))
    return (counted.where(F.col("rows_before") != F.col("rows_after"))
            .join(both, ["edition_id", "report"], "left_semi"))
