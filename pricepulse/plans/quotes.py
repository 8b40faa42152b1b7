"""Dated price quotes: their current values, monthly city indices and product trends.

A quote is one price of a product in an outlet on a day.  It may be
delivered again with a corrected price, so every query starts from the
latest delivered version of each quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.functions import parse_price

ITEM = ["rs_city_id", "outlet_id", "product_id"]
"""What is priced again and again: one product in one outlet of a city."""

QUOTE = ["outlet_id", "rs_city_id", "product_id", "observed_day"]
"""Rows that are equal in these columns are versions of one quote."""

AVERAGE_MONTH_DAYS = 30.4375


def current_quotes(price_quotes: DataFrame) -> DataFrame:
    """One row per quote with its latest and first delivered price; works on batches and streams.

    A version without a delivery time counts as earlier than any other; of
    versions delivered at the same time the highest readable price counts.
    An unreadable latest price withdraws the quote (``price`` is null).
    Rows with a null in the quote's key are ignored.
    """
    rows = price_quotes.dropna(subset=QUOTE).select(*QUOTE, "delivered_at", parse_price("price").alias("price"))
    latest = F.max(F.struct("delivered_at", "price"))
    first = F.min(F.struct(F.col("delivered_at"), F.col("price").isNull().alias("unreadable"),
                           (-F.col("price")).alias("descending"), F.col("price")))
    return rows.groupBy(*QUOTE).agg(latest["price"].alias("price"), first["price"].alias("first_price"),
                                    F.count(F.lit(1)).alias("deliveries"))


def _positive_quotes(price_quotes: DataFrame) -> DataFrame:
    # Versions, months and earlier months of an item are then found without another shuffle.
    by_item = price_quotes.dropna(subset=QUOTE).repartition(*ITEM)
    return current_quotes(by_item).where(F.col("price") > 0).withColumn("price", F.col("price").cast("double"))


def monthly_price_index(price_quotes: DataFrame) -> DataFrame:
    """How each city's prices moved since the month before, in the same outlets and for the same products.

    ``price_index`` is the geometric mean of the items' month-on-month price
    ratios, ``chained_index`` its running product over the city's months.
    An item counts only in months that follow directly on another of its months.
    """
    month = F.trunc(F.date_from_unix_date(F.col("observed_day").try_cast("int")), "month")
    monthly = (_positive_quotes(price_quotes).withColumn("month", month).where(F.col("month").isNotNull())
               .groupBy(*ITEM, "month").agg(F.avg("price").alias("price")))
    of_item = Window.partitionBy(*ITEM).orderBy("month")
    moves = (monthly.withColumn("month_before", F.lag("month").over(of_item))
             .withColumn("price_before", F.lag("price").over(of_item))
             .where(F.col("month_before") == F.add_months("month", -1))
             .withColumn("log_move", F.log(F.col("price") / F.col("price_before"))))
    index = moves.groupBy("rs_city_id", "month").agg(F.count(F.lit(1)).alias("items"),
                                                     F.avg("log_move").alias("log_index"))
    so_far = Window.partitionBy("rs_city_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return index.select("rs_city_id", "month", "items", F.exp("log_index").alias("price_index"),
                        F.exp(F.sum("log_index").over(so_far)).alias("chained_index"))


def product_price_trends(price_quotes: DataFrame) -> DataFrame:
    """Monthly growth factor of each product's price, whichever outlets report when.

    Least squares of ln(price) on the day with one slope per product and a
    level of its own for each outlet: the slope is the sum of the outlets'
    covariances over the sum of their variances, so only one row per outlet
    and product leaves the first aggregate.
    """
    day, log_price = F.col("observed_day").cast("double"), F.log("price")
    outlets = _positive_quotes(price_quotes).groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(day, log_price).alias("together"), F.var_pop(day).alias("spread"))
    slope = F.try_divide(F.sum(F.col("n") * F.col("together")), F.sum(F.col("n") * F.col("spread")))
    return outlets.groupBy("product_id").agg(F.sum("n").alias("quotes"), F.count(F.lit(1)).alias("outlets"),
                                             F.exp(slope * AVERAGE_MONTH_DAYS).alias("monthly_factor"))
