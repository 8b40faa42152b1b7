"""Least-squares effects of two kinds of ids on a value, fitted over the cluster.

The model is ``value = a[row id] + b[column id]``, weighted by how many
observations a cell stands for.  The column effects are eliminated; what
remains for the row effects is solved by conjugate gradients, scaled by the
diagonal.  Each step is two joins and two grouped sums over the cells, so no
task ever holds more than its share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.session import stored

TOLERANCE = 1e-13
"""The fit ends when the last correction of every effect is smaller, relative to the largest effect (or 1)."""

MOST_STEPS = 2000


class NotConvergedError(ArithmeticError):
    """Raised when the fit does not reach its tolerance."""


def _left_over(cells: DataFrame, own: Column, top: Column) -> DataFrame:
    """Per row id (``i``): the weighted sum of what is left of a value after taking each column's mean away.

    ``own`` is the value of a cell and ``top`` that of the heaviest cell of its
    column.  Only differences from ``top`` are averaged, so nothing cancels when one
    cell outweighs all others of its column a billion times.
    """
    cells = cells.select("i", "j", "n", "total", (own - top).alias("v"))
    means = cells.groupBy("j").agg((F.sum(F.col("n") * F.col("v")) / F.first("total")).alias("mean"))
    return cells.join(means, "j").groupBy("i").agg(F.sum(F.col("n") * (F.col("v") - F.col("mean"))).alias("left"))


def _applied(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """The reduced normal equations applied to column ``u`` of ``vector``, as column ``left`` by ``i``."""
    own = vector.select("i", F.col("u").alias("own"))
    top = vector.select(F.col("i").alias("top_i"), F.col("u").alias("top"))
    return _left_over(cells.join(own, "i").join(top, "top_i"), F.col("own"), F.col("top"))


def two_way_effects(cells: DataFrame, row: str, column: str, tolerance: float = TOLERANCE,
                    most_steps: int = MOST_STEPS) -> tuple[DataFrame, DataFrame]:
    """Effects (id, observations, effect) of the ids in ``row`` and in ``column``.

    ``cells`` has one row per pair of ids that was observed, with ``n``, its number of
    observations, and ``s``, the sum of their values.  Effects are fixed up to a
    constant in each connected group of ids.  Raises :class:`NotConvergedError` after
    ``most_steps`` steps.
    """
    named = cells.select(F.col(row).alias("i"), F.col(column).alias("j"), F.col("n").cast("double").alias("n"),
                         (F.col("s") / F.col("n")).alias("y"))
    heaviest = F.max(F.struct("n", "i", "y"))
    columns = named.groupBy("j").agg(F.sum("n").alias("total"), heaviest.alias("top"))
    cells = stored(named.join(columns, "j").select("i", "j", "n", "y", "total", F.col("top.i").alias("top_i"),
                                                   F.col("top.y").alias("top_y")), "effects")

    weight = F.sum(F.col("n") * (F.col("total") - F.col("n")) / F.col("total"))
    zero = F.lit(0.0)
    state = (_left_over(cells, F.col("y"), F.col("top_y")).join(cells.groupBy("i").agg(weight.alias("d")), "i")
             .select("i", "d", zero.alias("x"), F.col("left").alias("r"), zero.alias("p"), zero.alias("q"), zero.alias("w")))
    scaled = F.when(F.col("d") > 0, F.col("r") / F.col("d")).otherwise(0.0)
    state = stored(state.withColumn("u", scaled), "effects")
    alpha = beta = before = 0.0
    for _ in range(most_steps):
        # One pass gives the equations applied to the scaled residual u; both products then give the next step.
        state = stored(state.drop("w").join(_applied(cells, state).withColumnRenamed("left", "w"), "i"), "effects")
        along, bent, change, largest = state.agg(F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")),
                                                 F.max(F.abs("u")), F.max(F.abs("x"))).first()
        if not change or change <= tolerance * max(1.0, largest):
            break
        beta = along / before if before else 0.0
        alpha = along / (bent - beta * along / alpha) if before else along / bent
        before = along
        state = (state.withColumns({"p": F.col("u") + beta * F.col("p"), "q": F.col("w") + beta * F.col("q")})
                 .withColumns({"x": F.col("x") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("q")})
                 .withColumn("u", scaled))
    else:
        raise NotConvergedError(f"effects still change by {change} after {most_steps} steps")

    fitted = cells.join(state.select("i", "x"), "i")
    rows = fitted.groupBy("i").agg(F.sum("n").cast("long").alias("observations"), F.first("x").alias("effect"))
    left = F.sum(F.col("n") * (F.col("y") - F.col("x"))) / F.sum("n")
    others = fitted.groupBy("j").agg(F.sum("n").cast("long").alias("observations"), left.alias("effect"))
    return rows.withColumnRenamed("i", "id"), others.withColumnRenamed("j", "id")
