"""Connected components of a two-sided graph by minimum-label propagation.

Nodes are the ids of two separate id spaces (``left`` and ``right``); an
edge joins a left id to a right id.  Every node ends with the smallest
right id of its component.  Each round is two joins and two grouped
minimums over the edge table; labels are checkpointed to the shared
checkpoint folder every round, so lineage stays short and a lost executor
recomputes at most one round.  The number of rounds grows with the
component diameter, not with the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.session import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component labels of both sides: ``(left, label)`` and ``(right, label)`` frames.

    Null ids and repeated edges are ignored.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(left, right).distinct().checkpoint())
    right_labels = pairs.select(right).distinct().withColumn("label", F.col(right)).checkpoint()
    while True:  # labels only ever fall, so this ends
        left_labels = (pairs.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label")))
        updated = (pairs.join(left_labels, left).groupBy(right).agg(F.min("label").alias("label"))
                   .checkpoint())
        changed = (updated.join(right_labels.withColumnRenamed("label", "before"), right)
                   .where(F.col("label") != F.col("before")).limit(1).count())
        right_labels = updated
        if changed == 0:
            break
    left_labels = (pairs.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
                   .checkpoint())
    return left_labels, right_labels
