"""Join helpers.

A side is broadcast only after its size has been checked.  The check counts
the rows of the side itself or of a cheaper table that bounds it (for
example the fixed catalogue a derived id list is drawn from).  Above the
limit the side is returned unchanged, and Spark falls back to a shuffled
join, which adaptive execution may still turn into a broadcast from the
measured shuffle size.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 2_000_000
"""Largest row count that is broadcast to every executor."""

_counted: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Rows of ``df``, counted once per DataFrame object (a bound checked twice costs one job)."""
    if df not in _counted:
        _counted[df] = df.count()
    return _counted[df]


def bounded_broadcast(df: DataFrame, max_rows: int | None = None,
                      bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` if ``bound`` (or ``df`` itself) has at most ``max_rows`` rows.

    ``max_rows`` defaults to :data:`DEFAULT_BROADCAST_ROWS` as set at call time.
    """
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    rows = row_count(bound if bound is not None else df)
    return F.broadcast(df) if rows <= limit else df


def skew_join(left: DataFrame, right: DataFrame, key: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Inner equi-join on ``key`` that spreads keys with very many joined rows over tasks.

    A key that joins to more than ``rows_per_bucket`` rows is hot, whichever side
    its lines are on.  Its lines of both sides are dealt over a grid: a left row falls in one grid row and is
    copied to every grid column, a right row the other way round, so each pair
    meets exactly once.  The larger side is cut into more parts.  The table of
    hot keys is stored once and broadcast only if it is small.  The result
    has the columns of both sides, ``key`` once.
    """
    checkpoint_root(left.sparkSession)

    def counted(side: DataFrame, name: str) -> DataFrame:
        return side.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(name))

    tasks = F.ceil(F.col("_l") * F.col("_r") / F.lit(rows_per_bucket))
    across = F.least(F.col("_l"), F.greatest(F.lit(1.0), F.ceil(F.sqrt(tasks * F.col("_l") / F.col("_r")))))
    hot = (counted(left, "_l").join(counted(right, "_r"), key).where(F.col("_l") * F.col("_r") > rows_per_bucket)
           .select(key, across.cast("int").alias("_rows"), F.ceil(tasks / across).cast("int").alias("_columns"))
           .checkpoint())
    hot = bounded_broadcast(hot)
    position = F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(hot, key, "left")
                .withColumn(f"{own}_at", F.pmod(position, F.coalesce(own, F.lit(1))).cast("int"))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)))
                .drop("_rows", "_columns"))

    return (dealt(left, "_rows", "_columns").join(dealt(right, "_columns", "_rows"), [key, "_rows_at", "_columns_at"])
            .drop("_rows_at", "_columns_at"))
