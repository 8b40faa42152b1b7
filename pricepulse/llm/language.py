"""Language of texts from a bidirectional gated recurrent network over bytes, in numpy.

A text is read in segments, forwards and backwards.  The two states at each byte
label that byte with a probability per language, and the document takes the mean
over all its bytes.  The network learns by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.text_arrays import PART_BYTES, parts, text_rows
from pricepulse.llm.training import Adam, examples, held_out

SEGMENT = 64
STATES = 8
PER_LANGUAGE = 400
"""Documents of each language that the network learns from, at most."""

UNKNOWN = "und"


def _segments(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as (place, segment), past a text's end 0; how many places count; and each segment's text."""
    counts = -(-np.diff(starts) // SEGMENT)
    row = np.repeat(np.arange(len(counts)), counts)
    begin = starts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT
    length = np.minimum(starts[row + 1] - begin, SEGMENT)
    padded = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])
    codes = np.lib.stride_tricks.sliding_window_view(padded, SEGMENT)[begin]
    short = np.flatnonzero(length < SEGMENT)
    codes[short] *= (np.arange(SEGMENT) < length[short, None]).astype(np.uint8)
    return np.ascontiguousarray(codes.T), length, row


def _step(inputs: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for all segments: new state, gates, candidate and what the candidate's gate scales."""
    n = STATES
    own = recurrent @ state
    gates = 0.5 * np.tanh(0.5 * (inputs[:2 * n] + own[:2 * n])) + 0.5
    keep, reset = gates[:n], gates[n:]
    candidate = np.tanh(inputs[2 * n:] + reset * own[2 * n:])
    return candidate + keep * (state - candidate), keep, reset, candidate, own[2 * n:]


@dataclass
class LanguageNetwork:
    """Per direction: inputs by byte, recurrent weights and output weights; and the output's bias."""

    names: list[str]
    weights: dict[str, np.ndarray]

    def position_answers(self, codes: np.ndarray) -> np.ndarray:
        """Unscaled log-probabilities as (place, language, segment)."""
        out = np.empty((len(codes), len(self.names), codes.shape[1]), np.float32)
        out[:] = self.weights["level"][:, None]
        for way, places in (("on", range(len(codes))), ("back", range(len(codes) - 1, -1, -1))):
            state = np.zeros((STATES, codes.shape[1]), np.float32)
            for t in places:
                inputs = np.take(self.weights[f"{way}_in"], codes[t], axis=1)
                state = _step(inputs, self.weights[f"{way}_state"], state)[0]
                out[t] += self.weights[f"{way}_out"] @ state
        return out

    def score(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean probability of each language (columns) over the bytes of each text; 0 for an empty text."""
        codes, length, row = _segments(data, starts)
        total = np.zeros((len(starts) - 1, len(self.names)))
        for low in range(0, len(row), 4096):
            own = slice(low, low + 4096)
            answers = self.position_answers(codes[:, own])
            shares = np.exp(answers - answers.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            shares *= (np.arange(SEGMENT)[:, None] < length[own])[:, None]
            np.add.at(total, row[own], shares.sum(axis=0).T)
        return total / np.maximum(np.diff(starts), 1)[:, None]


def _gradients(network: LanguageNetwork, codes: np.ndarray, length: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean log loss over all places."""
    weights, n = network.weights, STATES
    answers = network.position_answers(codes)
    error = np.exp(answers - answers.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[:, truth, np.arange(len(truth))] -= 1
    error *= ((np.arange(len(codes))[:, None] < length) / length.sum()).astype(np.float32)[:, None]
    found = {k: np.zeros_like(w) for k, w in weights.items()}
    found["level"] = error.sum(axis=(0, 2))
    for way, places in (("on", range(len(codes))), ("back", range(len(codes) - 1, -1, -1))):
        recurrent, out, trace = weights[f"{way}_state"], weights[f"{way}_out"], []
        state = np.zeros((n, codes.shape[1]), np.float32)
        for t in places:
            after = _step(np.take(weights[f"{way}_in"], codes[t], axis=1), recurrent, state)
            trace.append((t, state, *after))
            state = after[0]
        later = np.zeros_like(state)
        for t, before, state, keep, reset, candidate, scaled in reversed(trace):
            found[f"{way}_out"] += error[t] @ state.T
            own = later + out.T @ error[t]
            to_candidate = own * (1 - keep) * (1 - candidate ** 2)
            to_keep = own * (before - candidate) * keep * (1 - keep)
            to_reset = to_candidate * scaled * reset * (1 - reset)
            to_own = np.concatenate([to_keep, to_reset, to_candidate * reset])
            to_inputs = np.concatenate([to_keep, to_reset, to_candidate])
            found[f"{way}_state"] += to_own @ before.T
            np.add.at(found[f"{way}_in"].T, codes[t], to_inputs.T)
            later = own * keep + recurrent.T @ to_own
    return found


def learn_languages(texts: list[str], truth: np.ndarray, names: list[str], steps: int = 250, batch: int = 192,
                    seed: int = 0) -> LanguageNetwork:
    """Fit the network on segments of ``texts``, equally many of each language in a batch on average."""
    random = np.random.default_rng(seed)
    weights = {"level": np.zeros(len(names), np.float32)}
    for way in ("on", "back"):
        weights |= {f"{way}_in": random.normal(0, 0.5, (3 * STATES, 256)).astype(np.float32),
                    f"{way}_state": random.normal(0, 0.3, (3 * STATES, STATES)).astype(np.float32),
                    f"{way}_out": random.normal(0, 0.3, (len(names), STATES)).astype(np.float32)}
    network, adam = LanguageNetwork(names, weights), Adam(weights, 0.02)
    codes, length, row = _segments(*text_rows(pa.array(texts, pa.string())))
    label = truth[row]
    chance = (1 / np.bincount(label, minlength=len(names)).clip(1))[label]
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps)
        some = random.choice(len(row), batch, p=chance / chance.sum())
        adam.step(_gradients(network, codes[:, some], length[some], label[some]))
    return network


def document_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """doc_id, held_out, lang_pred and score (the language's mean probability) of every document.

    Learns on the driver from at most ``per_language`` documents of each
    language in ``lang``, none of them held out, and reads every whole text.
    A null text or one without letters is ``und`` with score 0, as is every
    text if no document has a language.
    """
    texts, truth, names = examples(documents, documents.select("doc_id", F.col("lang").alias("label")), per_language)
    network = None
    if names:
        network = documents.sparkSession.sparkContext.broadcast(learn_languages(texts, truth, names))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, part_bytes=PART_BYTES // 2):
            scores = network.value.score(*text_rows(part.column("text")))
            best = scores.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lettered"), pa.array(names, pa.string()).take(pa.array(best)),
                 pa.array(scores[np.arange(len(best)), best], pa.float64())], names=["doc_id", "lettered", "lang", "score"])

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if network is None:
        rows = rows.select("doc_id", F.lit(False).alias("lettered"), F.lit("").alias("lang"), F.lit(0.0).alias("score"))
    else:
        rows = rows.mapInArrow(label, "doc_id long, lettered boolean, lang string, score double")
    return rows.select("doc_id", held_out().alias("held_out"),
                       F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("lettered"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"))
