"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.storage import settled


def component_labels(links: DataFrame) -> DataFrame:
    """doc_id and label (the smallest id of its component) of every id in ``links`` (a, b).

    Alternates two steps until no link changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  All paths
    shrink towards the smallest id, so the links end as stars after a number of
    rounds that grows with the logarithm of the longest path, and it always
    ends.  Each round is written to the shared work area; links spread over the
    cluster by node, with partial minimums before each shuffle.
    """
    links = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "components")
    while True:
        mirrored = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _passed_on(mirrored, "b > a")
        small = settled(_passed_on(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "b <= a"),
                        "components")
        if _checksum(small) == _checksum(links):
            break
        links = small
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("doc_id"), F.col("b").alias("label")).distinct())


def _passed_on(edges: DataFrame, which: str) -> DataFrame:
    """Link each node's chosen neighbours, and the node itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    return (joined.where(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
