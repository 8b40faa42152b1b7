"""Reading typed prices out of free price text, and rounding for reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricepulse.schemas import EXACT_PRICE, MONEY


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _digits(text: Column | str) -> Column:
    """Price text with a decimal dot; null if it holds a Latin letter.

    The cast alone would read words such as ``NaN`` and ``Infinity`` and
    suffixes such as ``10d`` as numbers.
    """
    return F.when(~_text(text).rlike("[A-Za-z]"), F.translate(_text(text), ",", "."))


def parse_price(text: Column | str) -> Column:
    """Price text with a decimal comma read as a 32-bit float.

    Every comma becomes a dot and the result is cast; outer white space is
    allowed.  Grouped digits (``1 234,50`` or ``1.234,50``), words, numbers
    beyond the range of a 32-bit float, empty and null text give null, so one
    bad row never fails a job or spoils a mean.
    """
    number = _digits(text).try_cast("float")
    # Dividing by 0 gives null; unlike a condition around the number, this parses each text once.
    return F.try_divide(number, F.when(F.abs(number) < float("inf"), 1.0).otherwise(0.0)).cast("float")


def parse_price_decimal(text: Column | str) -> Column:
    """Price text read as an exact decimal with four fractional digits."""
    return _digits(text).try_cast(EXACT_PRICE)


def two_places(value: Column | str) -> Column:
    """Round half up to ``DECIMAL(11,2)``; a value that does not fit is null."""
    return _text(value).try_cast(MONEY)


def exact_mean_two_places(total: Column, count: Column) -> Column:
    """Mean ``total / count`` of exact decimals, rounded half up to two places.

    ``total`` is an exact decimal sum with at most four fractional digits.
    The rounding is done in whole units of 0.0001 with integer arithmetic,
    so a mean sitting exactly on a half cent always rounds away from zero.
    Null when ``count`` is 0.
    """
    units = (F.abs(total) * F.lit(10_000)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = units * 2 + n * 100
    denominator = n * 200
    cents = (numerator - F.pmod(numerator, denominator)) / denominator
    signed = F.when(total < 0, -cents).otherwise(cents)
    return F.when(count > 0, (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).try_cast(MONEY))
