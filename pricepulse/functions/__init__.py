"""Column expressions shared by the jobs.

Every function here returns a :class:`pyspark.sql.Column` built from
built-in Spark functions, so the work stays inside whole-stage code
generation; none of them needs a Python UDF.
"""

from pricepulse.functions.demography import (age_days, age_years, birth_day,
                                             mean_age_years, share)
from pricepulse.functions.prices import (exact_mean_two_places, parse_price,
                                         parse_price_decimal, two_places)

__all__ = [
     "age_days", "exact_mean_two_places", "age_years", "birth_day",
     "mean_age_years", "parse_price",
    "parse_price_decimal", "share", "two_places",
]
