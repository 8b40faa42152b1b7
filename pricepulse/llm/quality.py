"""Scoring text quality with a byte-level convolutional network in numpy.

Learned filters run over overlapping chunks of eight bytes that cover the whole
text.  Each filter's strongest answer in the text is kept, and these maxima are
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricepulse.llm.text_arrays import parts, text_rows
from pricepulse.llm.training import Adam, examples, held_out

CHUNK, STRIDE = 8, 4
EMBEDDING, FILTERS = 6, 16
PER_LABEL = 1500
"""Labelled documents of each quality that the network learns from, at most."""

THRESHOLD = 0.3


def _chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all chunks (past a text's end: 0) and each text's first chunk; an empty text has one blank chunk."""
    counts = np.maximum(-(-np.diff(starts) // STRIDE), 1)
    first = np.cumsum(counts) - counts
    begin = np.repeat(starts[:-1] - first * STRIDE, counts) + np.arange(int(counts.sum())) * STRIDE
    padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[np.minimum(begin, len(data))]
    ends = np.repeat(starts[1:], counts)
    late = np.flatnonzero(begin + CHUNK > ends)
    chunks[late] *= (begin[late, None] + np.arange(CHUNK) < ends[late, None]).astype(np.uint8)
    return chunks, first


@dataclass
class QualityNetwork:
    """Weights: byte embedding, filters and their bias, and how the maxima are combined."""

    weights: dict[str, np.ndarray]

    def _answers(self, chunks: np.ndarray) -> np.ndarray:
        seen = self.weights["embedding"][chunks].reshape(len(chunks), -1)
        return seen @ self.weights["filters"]

    def score(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text."""
        chunks, first = _chunks(data, starts)
        strongest = np.maximum.reduceat(self._answers(chunks), first, axis=0) if len(first) else np.zeros((0, FILTERS))
        hidden = np.maximum(strongest + self.weights["bias"], 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights["out"] + self.weights["level"], -30, 30).astype(float)))


def learn_quality(texts: list[str], good: np.ndarray, rounds: int = 12, batch: int = 32, seed: int = 0) -> QualityNetwork:
    """Fit the network by gradient steps; both qualities weigh as they occur in ``good``.

    Only the chunk that gave a filter's maximum passes its error back.
    """
    random = np.random.default_rng(seed)
    network = QualityNetwork({
        "embedding": random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        "filters": random.normal(0, 0.2, (CHUNK * EMBEDDING, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32), "out": random.normal(0, 0.3, FILTERS).astype(np.float32),
        "level": np.zeros(1, np.float32)})
    weights, adam = network.weights, Adam(network.weights, 0.01)
    rows = [_chunks(*text_rows(pa.array([text], pa.string())))[0] for text in texts]
    for turn in range(rounds):
        adam.rate = 0.01 * (1 - turn / rounds)
        order = random.permutation(len(texts))
        for some in np.split(order, np.arange(batch, len(order), batch)):
            chunks = np.concatenate([rows[i] for i in some])
            first = np.cumsum([0] + [len(rows[i]) for i in some])
            answers = network._answers(chunks)
            best = np.array([first[i] + answers[first[i]:first[i + 1]].argmax(axis=0) for i in range(len(some))])
            raw = np.take_along_axis(answers, best, axis=0) + weights["bias"]
            hidden = np.maximum(raw, 0)
            guess = 1 / (1 + np.exp(-np.clip(hidden @ weights["out"] + weights["level"], -30, 30)))
            error = ((guess - good[some]) / len(some)).astype(np.float32)
            back = np.outer(error, weights["out"]) * (raw > 0)
            seen = weights["embedding"][chunks[best]].reshape(len(some), FILTERS, -1)
            to_bytes = np.einsum("if,cf->ifc", back, weights["filters"]).reshape(len(some), FILTERS, CHUNK, EMBEDDING)
            embedding = np.zeros_like(weights["embedding"])
            np.add.at(embedding, chunks[best], to_bytes)
            adam.step({"embedding": embedding, "filters": np.einsum("ifc,if->cf", seen, back), "bias": back.sum(axis=0),
                       "out": hidden.T @ error, "level": np.array([error.sum()], np.float32)})
    return network


def with_quality(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL,
                 column: str = "score") -> DataFrame:
    """``documents`` with the probability that each text is of good quality; a column of that name is replaced.

    ``labels`` has (doc_id, quality); the network learns on the driver from at
    most ``per_label`` documents of each quality, none of them held out.  Every
    whole text is scored; null counts as empty.  Without labels of both
    qualities all scores are 0.5.
    """
    texts, good, names = examples(documents, labels.select("doc_id", F.col("quality").alias("label")), per_label)
    network = None
    if len(names) > 1:
        network = documents.sparkSession.sparkContext.broadcast(learn_quality(texts, good))
    kept = [c for c in documents.columns if c.lower() != column.lower()]
    schema = StructType([documents.schema[c] for c in kept] + [StructField(column, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            scores = network.value.score(*text_rows(part.column("text"))) if network else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*kept, column])

    return documents.select(*[f"`{c}`" for c in kept]).mapInArrow(score, schema)


def quality_scores(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3 on) of every document."""
    return with_quality(documents.select("doc_id", "text"), labels, per_label).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """The rows of ``documents`` whose score reaches the threshold."""
    scored = with_quality(documents, labels, per_label, "_quality")
    return scored.where(F.col("_quality") >= THRESHOLD).drop("_quality")
