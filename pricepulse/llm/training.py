"""What the two text classifiers share: the split for testing, a bounded sample to learn from, and Adam."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXCERPT = 20_000
"""Of a longer text, an excerpt of so many characters is learned from; texts are always scored whole."""


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of them, by the checksum of the id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 5 == 0, F.lit(False))


def examples(documents: DataFrame, labels: DataFrame, per_label: int,
             excerpt: int = EXCERPT) -> tuple[list[str], np.ndarray, list]:
    """Texts, their label's number and the labels in order, for the driver to learn from.

    ``labels`` holds (doc_id, label).  At most ``per_label`` documents of each label are
    taken, by hash of the id, and none that is held out; equal tables
    give equal examples.  A text of more than ``excerpt`` characters gives as many from
    a place that its id chooses, so at most ``per_label * excerpt`` characters of a label are learned from.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "label").distinct()
    # A bound on the hash leaves little more than is needed, so that no task sorts all documents of a label.
    share = F.xxhash64("doc_id").cast("double") / 2.0 ** 64 + 0.5
    sizes = F.broadcast(known.groupBy("label").agg(F.count("*").alias("size")))
    few = known.join(sizes, "label").where(share * F.col("size") <= per_label + 8 * per_label ** 0.5 + 32)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("doc_id", "label")
    length = F.char_length("text")
    first = F.pmod(F.xxhash64("doc_id"), F.greatest(length - excerpt, F.lit(0)) + 1).cast("int") + 1
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(length > 0)
            .select("doc_id", "label", F.when(length > excerpt, F.substring("text", first, F.lit(excerpt)))
                    .otherwise(F.col("text")).alias("text")).collect())
    rows.sort(key=lambda row: (row["doc_id"], row["label"], row["text"]))
    names = sorted({row["label"] for row in rows})
    return [row["text"] for row in rows], np.array([names.index(row["label"]) for row in rows], int), names


class Adam:
    """Gradient steps with a running mean and scale per weight."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.scale = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, gradient in gradients.items():
            self.mean[k] += 0.1 * (gradient - self.mean[k])
            self.scale[k] += 0.001 * (gradient ** 2 - self.scale[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            scale = self.scale[k] / (1 - 0.999 ** self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(scale) + 1e-8)
