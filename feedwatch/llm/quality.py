"""Text quality by a small convolutional network over bytes, in numpy.

Every text is cut into chunks that overlap by a filter's width and cover all of it. A filter sums one
learned number for each of the eight bytes under it; each chunk keeps every filter's largest value.
The mean over the chunks goes through a logistic layer, which gives one probability for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.sampling import labelled_sample
from feedwatch.llm.shingles import text_chunks

TAPS = 8
FILTERS = 16
#: Filters start at every second byte; a chunk has so many starts.
STRIDE = 2
STARTS = 128
#: Sample for fitting: texts of each label, and the longest text used.
PER_LABEL = 2500
LONGEST = 20_000


@dataclass
class QualityModel:
    """``taps[o, b]``: what byte b at place o adds to each filter."""

    taps: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def _layout(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Filter starts of all texts, the first start of each chunk, and each text's chunks."""
        starts = np.maximum(-(-(np.diff(at) - TAPS) // STRIDE) + 1, 1)
        before = np.concatenate([[0], np.cumsum(starts)])
        position = np.repeat(at[:-1] - before[:-1] * STRIDE, starts) + np.arange(before[-1]) * STRIDE
        chunks = -(-starts // STARTS)
        first = np.concatenate([[0], np.cumsum(chunks)])
        chunk = np.repeat(before[:-1] - first[:-1] * STARTS, chunks) + np.arange(first[-1]) * STARTS
        return position, chunk, first, np.repeat(at[1:], starts)

    def pooled(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        position, chunk, first, end = self._layout(at)
        padded = np.concatenate([data, np.zeros(TAPS, dtype=np.uint8)])
        value = np.zeros((len(position), FILTERS), dtype=np.float32)
        for o in range(TAPS):
            byte = np.where(position + o < end, padded[position + o], 0)  # past the end of a text: zero
            value += self.taps[o].take(byte, axis=0)
        return np.maximum.reduceat(value, chunk, axis=0), value, position, chunk, first

    def probabilities(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        top, _, _, _, first = self.pooled(data, at)
        mean = np.add.reduceat(np.tanh(top + self.shift), first[:-1], axis=0) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.weights + self.bias).astype(np.float64)))


def fit(sample: list[tuple[str, int]], epochs: int = 4, rate: float = 0.03, seed: int = 3) -> QualityModel:
    """Train on (text, 0 or 1) rows, one text at a time, with steps scaled by past slopes (Adagrad)."""
    rng = np.random.default_rng(seed)
    m = QualityModel(rng.normal(0, 0.08, (TAPS, 256, FILTERS)).astype(np.float32), np.full(FILTERS, -0.3, np.float32),
                     rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    past = {"taps": np.full(m.taps.shape, 1e-8, np.float32), "shift": np.full(FILTERS, 1e-6, np.float32), "weights": np.full(FILTERS, 1e-6, np.float32)}
    past_bias = 1e-6
    texts = [(np.frombuffer(text.encode(), dtype=np.uint8), int(label)) for text, label in sample]
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            data, label = texts[i]
            at = np.array([0, len(data)])
            top, value, position, chunk, first = m.pooled(data, at)
            hidden = np.tanh(top + m.shift)
            mean = hidden.mean(axis=0)
            slope = np.float32(1 / (1 + np.exp(-float(mean @ m.weights + m.bias))) - label)
            inner = slope * m.weights * (1 - hidden**2) / len(hidden)
            # Only the place that gave a chunk's largest value learns from it.
            bounds = np.append(chunk, len(position))
            best = np.stack([a + value[a:b].argmax(axis=0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            places = position[best]
            for o in range(TAPS):
                byte = np.where(places + o < len(data), data[np.minimum(places + o, len(data) - 1)], 0).astype(np.int64)
                cell = (byte * FILTERS + np.arange(FILTERS)).ravel()
                cells, where = np.unique(cell, return_inverse=True)
                total = np.bincount(where, inner.ravel()).astype(np.float32)
                flat, squares = m.taps[o].reshape(-1), past["taps"][o].reshape(-1)
                squares[cells] += total**2
                flat[cells] -= rate * total / np.sqrt(squares[cells])
            for name, change in (("shift", inner.sum(axis=0)), ("weights", slope * mean)):
                past[name] += change**2
                getattr(m, name)[:] -= rate * change / np.sqrt(past[name])
            past_bias += float(slope) ** 2
            m.bias -= rate * float(slope) / past_bias**0.5
    return m


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Fit on a bounded sample of ``labelled``; None if no row has a label of 0 or 1."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    sample = labelled_sample(rows.filter(F.col("label").isin(0, 1)), PER_LABEL, LONGEST)
    return fit(sample) if sample else None


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, to every row.

    A null text counts as empty; an empty text gets the network's value for no bytes. Without a model
    every score is 0.5. A column named ``score`` is replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            column = pa.Array.from_pandas(batch, type=pa.string())
            if shared.value is None:
                yield pd.Series(np.full(len(batch), 0.5))
            else:
                yield pd.Series(np.concatenate([shared.value.probabilities(data, at) for _, data, at in text_chunks(column, 1 << 18)] or [np.zeros(0)]))

    return docs.withColumn("score", probability(F.col(text_col).cast("string")))
