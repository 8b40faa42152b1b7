"""Stacking several key/value tables into one tagged table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(frames_by_tag: dict[str, DataFrame], key: str = "product_id",
                 value: str = "value", tag: str = "source") -> DataFrame:
    """Stack ``(key, value)`` frames as ``(key, tag, value)``, keeping duplicates."""
    parts = [df.select(F.col(key), F.lit(name).alias(tag), F.col(value).alias(value))
             for name, df in frames_by_tag.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
