"""Ages and gender shares of the demography report.

Ages use plain day arithmetic on the epoch-day birth date, so no session
time zone can move a birthday, and a mean is formed from exact integer day
sums so that partitioning cannot move its truncation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepulse import AS_OF_DAY
from pricepulse.schemas import MONEY

DAYS_PER_YEAR = 365.25


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def birth_day(birth_date: Column | str) -> Column:
    """The calendar date ``birth_date`` days after 1970-01-01 (may be earlier)."""
    return F.date_from_unix_date(_col(birth_date).try_cast("int"))


def age_days(birth_date: Column | str, as_of_day: int = AS_OF_DAY) -> Column:
    """Whole days from the birth date to the report date."""
    return F.lit(as_of_day).cast("long") - _col(birth_date)


def age_years(birth_date: Column | str, as_of_day: int = AS_OF_DAY) -> Column:
    """Age in years of 365.25 days, truncated toward zero; null stays null."""
    return (age_days(birth_date, as_of_day) / F.lit(DAYS_PER_YEAR)).try_cast("int")


def mean_age_years(birth_date: Column | str, as_of_day: int = AS_OF_DAY) -> Column:
    """Aggregate: mean age in years over non-null birth dates, truncated.

    The day sum is an exact integer and is divided once per group, which
    gives the same truncation however the rows were split into partitions.
    """
    days = age_days(birth_date, as_of_day)
    return (F.sum(days) / F.count(days) / F.lit(DAYS_PER_YEAR)).try_cast("int")


def share(part: Column | str, total: Column | str) -> Column:
    """``part / total`` rounded half up to two places; null when total is 0.

    Computed in integer hundredths, so 29 of 200 is exactly 0.15.
    """
    part, total = _col(part), _col(total)
    doubled = part * 200 + total
    hundredths = ((doubled - F.pmod(doubled, total * 2)) / (total * 2)).cast("long")
    value = hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return F.when(total > 0, value.try_cast(MONEY))
