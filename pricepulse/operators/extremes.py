"""The lowest and highest value of each group with the rows that reach them, from one pass.

Rows are first counted per group and value, before any shuffle.  A count per
end is enough to give back every tied or repeated row later, so the input is
read once, a hot group costs each task one partial row per value, and what
remains of a group is one row however many rows are tied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.session import stored

CHUNK = 128
"""Tied rows of one kind are paired in chunks of this size, so that they can be dealt over tasks."""

RANGE = 1 << 16
"""About so many pairs of rows are dealt together."""

MOST_PARTS = 100_000
"""More chunks of one kind, or ranges of one group, are not made; they get larger instead."""


def value_ends(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """One row per group: both ends of ``value``, how many rows are at each, their sum and number.

    Columns: ``by``, lo, lo_rows, hi, hi_rows, total (as a double) and n.  Null
    values do not count; a group without others has null ends and n = 0.
    """
    counted = df.groupBy(*by, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.col("_value").isNotNull()
    return counted.groupBy(*by).agg(
        F.min("_value").alias("lo"), F.min_by("_rows", "_value").alias("lo_rows"),
        F.max("_value").alias("hi"), F.max_by("_rows", "_value").alias("hi_rows"),
        F.sum(F.col("_value").cast("double") * F.col("_rows")).alias("total"),
        F.coalesce(F.sum(F.when(known, F.col("_rows"))), F.lit(0)).alias("n"))


def at_either_end(ends: DataFrame, by: str) -> DataFrame:
    """The rows of ``ends`` (see :func:`value_ends`) that reach the lowest or highest value of their coarser group ``by``.

    Adds low_rows and high_rows: how many input rows the row stands for at each
    end, 0 where it does not reach it.  A group has one row per kind of input
    row, not one per input row, so one task can hold it.
    """
    group = Window.partitionBy(by)
    low, high = F.min("lo").over(group), F.max("hi").over(group)
    marked = (ends.withColumns({"_low": low, "_high": high})
              .withColumn("low_rows", F.when(F.col("lo") == F.col("_low"), F.col("lo_rows")).otherwise(0))
              .withColumn("high_rows", F.when(F.col("hi") == F.col("_high"), F.col("hi_rows")).otherwise(0)))
    return marked.where((F.col("low_rows") > 0) | (F.col("high_rows") > 0)).drop("_low", "_high")


def repeated(df: DataFrame, times: Column | str) -> DataFrame:
    """Each row of ``df`` as often as ``times`` says; not at all for 0 or null."""
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, F.lit(CHUNK * CHUNK).cast("long")))
    return (df.withColumn("_times", times if isinstance(times, Column) else F.col(times)).where(F.col("_times") > 0)
            .withColumn("_first", first)
            .withColumn("_times", F.least(F.col("_times") - F.col("_first"), F.lit(CHUNK * CHUNK)).cast("int"))
            .withColumn("_first", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).drop("_first", "_times"))


def _numbered_chunks(marked: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """The rows at both ends in chunks, numbered from 0 within each group and end."""
    ends = F.array(*[F.struct(F.lit(high).alias("high"), F.col("hi" if high else "lo").alias("value"),
                              F.col("high_rows" if high else "low_rows").alias("rows")) for high in (False, True)])
    size = F.greatest(F.lit(CHUNK), F.ceil(F.col("_end.rows") / MOST_PARTS)).cast("long")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_end.rows") - 1, F.col("_size")))
    split = (marked.where(F.col(by).isNotNull()).select(by, *columns, F.explode(ends).alias("_end"))
             .where("_end.rows > 0").withColumn("_size", size).withColumn("_first", first))
    number = F.row_number().over(Window.partitionBy(by, "_end.high").orderBy(*columns, "_first")).cast("long") - 1
    return split.select(by, *columns, F.col("_end.value").alias("value"), F.col("_end.high").alias("_high"),
                        F.least("_size", F.col("_end.rows") - F.col("_first")).alias("_rows"), number.alias("_number"))


def pair_extremes(marked: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Every lowest row paired with every highest row of the same group (m x n rows).

    ``marked`` comes from :func:`at_either_end`.  The pairs of a group are
    numbered; ranges of numbers are dealt over all tasks, and each number is
    turned back into a low and a high row.  So a group with very many ties is
    spread like any other, and repeated rows still repeat pairs.  Columns: ``by``,
    then ``columns`` and ``value`` of both rows with prefixes ``low_`` and
    ``high_``.  Null groups never pair.
    """
    chunks = stored(_numbered_chunks(marked, by, columns), "extremes")

    def side(high: bool, name: str) -> DataFrame:
        renamed = [F.col(c).alias(f"{name}_{c}") for c in (*columns, "value")]
        return chunks.where(F.col("_high") == high).select(
            by, *renamed, F.col("_rows").alias(f"_{name}_rows"), F.col("_number").alias(f"_{name}"))

    low, high = side(False, "low"), side(True, "high")
    sizes = chunks.groupBy(by).agg(
        F.count_if(~F.col("_high")).alias("_lows"), F.count_if("_high").alias("_highs"),
        F.sum(F.when(~F.col("_high"), F.col("_rows"))).cast("double").alias("_low_rows"),
        F.sum(F.when(F.col("_high"), F.col("_rows"))).alias("_high_rows"))
    sizes = sizes.withColumn("_pairs", F.col("_lows") * F.col("_highs"))
    parts = F.least(F.lit(MOST_PARTS), F.col("_low_rows") * F.col("_high_rows") / RANGE)
    span = F.greatest(F.lit(1), F.least("_pairs", F.ceil(F.col("_pairs") / parts))).cast("long")
    ranges = (sizes.withColumn("_span", span)
              .withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pairs") - 1, F.col("_span"))))
              .repartition(by, "_start"))
    last = F.least(F.col("_start") + F.col("_span"), F.col("_pairs")) - 1
    pairs = (ranges.withColumn("_pair", F.explode(F.sequence("_start", last)))
             .select(by, F.expr("_pair div _highs").alias("_low"), F.expr("_pair % _highs").alias("_high"))
             .join(low, [by, "_low"]).join(high, [by, "_high"]))
    return repeated(pairs, F.col("_low_rows") * F.col("_high_rows")).drop("_low", "_high", "_low_rows", "_high_rows")
