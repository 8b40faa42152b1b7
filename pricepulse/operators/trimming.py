"""Repeated removal of outliers more than ``k`` standard deviations from the mean.

Values are first collapsed to (group, value, multiplicity) cells, which
shrinks repeated prices to one row each; every round then computes the
mean and the population standard deviation of the remaining cells per
group and marks the cells outside the band with the round number.  Cells
are checkpointed every round.  A group is settled at its first round that
removes nothing, and the loop ends when no group removes anything.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.session import checkpoint_root


def trim_cells(values: DataFrame, key: str, value: str, k: float = 3.0) -> DataFrame:
    """Cells ``(key, value, n, removed_in)``; ``removed_in`` is null for kept cells."""
    checkpoint_root(values.sparkSession)
    cells = (values.where(F.col(value).isNotNull())
             .groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("removed_in", F.lit(None).cast("int"))
             .checkpoint())
    x = F.col(value).cast("double")
    for round_no in count(1):
        kept = cells.where(F.col("removed_in").isNull())
        means = kept.groupBy(key).agg((F.sum(F.col("n") * x) / F.sum("n")).alias("m"))
        spread = (kept.join(means, key)
                  .groupBy(key, "m")
                  .agg(F.sqrt(F.sum(F.col("n") * (x - F.col("m")) ** 2) / F.sum("n")).alias("s")))
        outside = F.col("removed_in").isNull() & (F.abs(x - F.col("m")) > F.lit(k) * F.col("s"))
        cells = (cells.join(spread, key, "left")
                 .withColumn("removed_in", F.when(outside, F.lit(round_no)).otherwise(F.col("removed_in")))
                 .drop("m", "s")
                 .checkpoint())
        if cells.where(F.col("removed_in") == round_no).limit(1).count() == 0:
            return cells


def trimmed_summary(cells: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: kept and removed counts, removing rounds, and mean/min/max of the kept values."""
    kept = F.col("removed_in").isNull()
    x = F.col(value).cast("double")
    return cells.groupBy(key).agg(
        F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(~kept, F.col("n")).otherwise(0)).alias("removed_rows"),
        F.coalesce(F.max("removed_in"), F.lit(0)).alias("rounds"),
        (F.sum(F.when(kept, F.col("n") * x)) / F.sum(F.when(kept, F.col("n")))).alias("trimmed_mean"),
        F.min(F.when(kept, F.col(value))).alias("trimmed_min"),
        F.max(F.when(kept, F.col(value))).alias("trimmed_max"))
