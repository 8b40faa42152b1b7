"""Regional price and demography analytics on Apache Spark.

The library turns raw price observations, a product watchlist, city and
product catalogues, a location crosswalk and a profile snapshot into three
chained reports (price statistics, city demographics and city price
extremes), and joins a shop's price and product files on their key.  Every
step is a lazy DataFrame-in, DataFrame-out function; files are touched only
by the readers in :mod:`pricepulse.sources` and the writers of the reports.
"""

AS_OF_DATE = "2022-10-26"
"""Report date of the demography report: ages are taken on this day."""

AS_OF_DAY = 19291
"""The report date as days since 1970-01-01."""
