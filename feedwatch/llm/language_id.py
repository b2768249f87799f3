"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter sequences of three and four bytes, which are
hashed to rows of one table. A softmax over that mean gives a probability for each language. Both are
trained by stochastic gradient descent in numpy on a bounded sample. Held-back texts of the sample
then set the temperature of the softmax and the probability below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.sampling import labelled_sample
from feedwatch.llm.shingles import text_chunks

UNDETERMINED = "und"
BITS = 16
SIZE = 16
#: Sample for fitting: texts of each language, and the longest text used.
PER_LANGUAGE = 1500
LONGEST = 20_000
#: Share of held-back texts that may fall under the rejection threshold.
REJECTED = 0.001

#: Bytes as the model sees them: lower case; all ASCII but letters is a word boundary, 0.
_BYTE = np.zeros(256, dtype=np.uint32)
_BYTE[97:123] = np.arange(97, 123)
_BYTE[65:91] = np.arange(97, 123)
_BYTE[128:] = np.arange(128, 256)


def _subwords(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the subwords that start at each byte, for three and then four bytes. Row 0
    stands for none: a boundary inside, or the end of the text."""
    b = np.zeros(len(data) + 3, dtype=np.uint32)
    b[: len(data)] = _BYTE[data]
    n = len(data)
    b0, b1, b2, b3 = b[:n], b[1 : n + 1], b[2 : n + 2], b[3 : n + 3]
    three = b0 | b1 << np.uint32(8) | b2 << np.uint32(16)
    left = np.repeat(at[1:], np.diff(at)) - np.arange(n)
    rows = []
    for value, valid in ((three, (b1 > 0) & (left >= 3)), (three | b3 << np.uint32(24), (b1 > 0) & (b2 > 0) & (left >= 4))):
        row = (value * np.uint32(0x9E3779B1) ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
        rows.append(np.where(valid, np.maximum(row, 1), 0).astype(np.int64))
    return rows[0], rows[1]


@dataclass
class LanguageModel:
    """``table`` holds each subword's share of the languages' scores: embedding times softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Unscaled scores, a row for each text."""
        rows = _subwords(data, at)
        before = [np.concatenate([[0], np.cumsum(r > 0)]) for r in rows]
        n = sum(x[at[1:]] - x[at[:-1]] for x in before)
        full = np.flatnonzero(np.diff(at))
        total = np.zeros((len(at) - 1, len(self.languages)))
        for k in range(len(self.languages) if len(full) else 0):
            column = np.ascontiguousarray(self.table[:, k])
            total[full, k] = np.add.reduceat(column[rows[0]] + column[rows[1]], at[:-1][full], dtype=np.float64)
        return total / np.maximum(n, 1)[:, None] + self.bias

    def probabilities(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return _softmax(self.scores(data, at) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: list[tuple[str, str]], epochs: int = 4, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Train on (text, language) rows; every fifth row is held back for calibration."""
    languages = sorted({label for _, label in sample})
    rng = np.random.default_rng(seed)
    bags = []
    for text, label in sample:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        rows, counts = np.unique(np.concatenate(_subwords(data, np.array([0, len(data)]))), return_counts=True)
        counts = counts[rows > 0]
        bags.append((rows[rows > 0], (counts / max(counts.sum(), 1)).astype(np.float32)[:, None], languages.index(label)))
    held = bags[::5] if len(bags) >= 50 else bags
    learn = [bag for i, bag in enumerate(bags) if i % 5] if len(bags) >= 50 else bags
    embedding = rng.normal(0, 0.1, (1 << BITS, SIZE)).astype(np.float32)
    weights = rng.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(len(learn)):
            rows, share, label = learn[i]
            own = embedding[rows]
            mean = (own * share).sum(axis=0)
            slope = _softmax(mean @ weights + bias)
            slope[label] -= 1
            # Shares are small, so the table takes larger steps than the weights.
            embedding[rows] = own - 20 * step * share * (weights @ slope)
            weights -= step * 0.05 * np.outer(mean, slope)
            bias -= step * 0.01 * slope
    embedding[0] = 0
    model = LanguageModel(languages, embedding @ weights, bias.astype(np.float64))
    scores = np.array([(model.table[rows] * share).sum(axis=0) + bias for rows, share, _ in held], dtype=np.float64)
    labels = np.array([label for *_, label in held])
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 4, 0.5)}
    model.temperature = float(min(loss, key=loss.get))
    model.threshold = float(min(np.quantile(_softmax(scores / model.temperature).max(axis=1), REJECTED), 0.5))
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on a bounded sample of the labelled rows of ``docs``; None if no row has a label."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = labelled_sample(rows, PER_LANGUAGE, LONGEST)
    return fit(sample) if sample else None


def _predict(column: pa.Array, model: LanguageModel | None) -> Iterator[tuple[list[str], np.ndarray]]:
    for first, data, at in text_chunks(column):
        n = len(at) - 1
        letters = np.concatenate([[0], np.cumsum((_BYTE[data] > 0) & (data < 128))])
        has = letters[at[1:]] > letters[at[:-1]]
        for i in np.flatnonzero(~has & (np.diff(at) > 0)):
            has[i] = any(c.isalpha() for c in column[first + int(i)].as_py())
        if model is None:
            yield [UNDETERMINED] * n, np.zeros(n)
            continue
        p = model.probabilities(data, at)
        best = p.argmax(axis=1)
        yield [model.languages[k] if h else UNDETERMINED for k, h in zip(best, has, strict=True)], np.where(has, p[np.arange(n), best], 0.0)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    ``lang_pred`` is ``und``, with score 0, where the text is null, empty or has no letter, or where
    there is no model. Columns of these two names are replaced; all others pass through.
    """
    rest = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    place = rest.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_predict(batch.column(place), shared.value))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([x for names, _ in found for x in names], pa.string()), pa.array(np.concatenate([p for _, p in found]))],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    return rest.mapInArrow(run, f"{schema}, lang_pred string, score double")


def known_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages.

    Rejected are texts that are null or have no letter, and those whose probability lies below the
    model's calibrated threshold. Without a model, every text with a letter stays.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # so that no column of docs is replaced
    found = identify(docs.toDF(*names), model, names[docs.columns.index(text_col)])
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= (model.threshold if model else 0.0))
    return found.filter(known).select(*names).toDF(*docs.columns)
