"""How likely texts are under a neural model of word sequences.

A log-bilinear model predicts each word from those before it: the embeddings of the previous words, each
weighted by its distance, add up to a prediction, and the likeness to it scores every word. The model is
trained by noise-contrastive estimation, first on a bounded sample and then by every task on its own texts;
the tasks' models are averaged. Scores are normalised: matrix products give those of all outputs.

Frequent words have an output each. All others share outputs by their ending, and within one they are as likely as
their add-one frequency among all training texts. So the probabilities of all words, one unknown word for each
ending included, add up to one. Word counts cover all training texts. Frequent ones are sent to the tasks;
the rare words of the texts are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import written
from feedwatch.llm.texts import split_words, text_parts

#: Words with an output of their own, outputs for the endings of all others, and letters of an ending.
OUTPUTS, ENDINGS, ENDING = 320, 256, 3
#: Outputs of a group.
GROUP = 24
#: Size of the embeddings, previous words that a prediction uses, and noise words for each real one.
SIZE, CONTEXT, NOISE = 16, 8, 8
#: Words whose counts are sent to every task; those of rarer words are joined.
SENT_WORDS = 200_000
#: Sample for the first fit: texts, the longest one used, and rounds over them.
SAMPLE, LONGEST, ROUNDS = 1500, 20_000, 2
#: How far a training step goes at first.
RATE = 0.1
#: Words of a training or scoring step, and bytes of texts that are read together.
STEP, TEXT_BYTES = 8192, 1 << 21
#: Distinct words of several parts that a task adds up before it passes them on.
COUNTED = 800_000
#: The word that ends a text.
END = ""


def _endings(words: pa.Array) -> np.ndarray:
    """A number for the last bytes of each word."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    number = np.zeros(len(words), dtype=np.int64)
    for k in range(1, ENDING + 1):
        at = ends[1:] - k
        number = number * 257 + np.where(at >= ends[:-1], data[np.maximum(at, 0)], 0)
    return number * 2_654_435_761 % 4_294_967_291 % ENDINGS


@dataclass
class Vocabulary:
    """Counts of the training texts: frequent words by falling count, and sums over all words."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    @cached_property
    def own(self) -> int:
        return min(OUTPUTS, len(self.words))

    @cached_property
    def frequency(self) -> np.ndarray:
        """Share of each output among all words, with one more for an unknown word of each ending."""
        n = np.concatenate([self.counts[: self.own], self.ending_tokens + 1.0])
        return n / n.sum()

    def shares(self) -> np.ndarray:
        """Add-one total of each ending's words, as log10."""
        return np.log10(self.ending_tokens + self.ending_words + 1.0)


@dataclass
class Texts:
    """Texts as rows of outputs, one after the other, with the end of each and room for its context before it."""

    outputs: np.ndarray
    place: np.ndarray  # of each token in ``outputs``
    text: np.ndarray  # of each token
    distinct: pa.Array
    word: np.ndarray  # of each token, in ``distinct``
    known: np.ndarray  # each distinct word's place in the vocabulary, or -1


def _coded(texts: pa.Array, v: Vocabulary) -> Texts:
    words, ends = split_words(pc.ascii_lower(texts.cast(pa.string())))
    coded = words.dictionary_encode()
    distinct = pa.concat_arrays([coded.dictionary, pa.array([END])])
    known = pc.fill_null(pc.index_in(distinct, v.words), -1).to_numpy().astype(np.int64)
    output = np.where((known >= 0) & (known < v.own), known, v.own + _endings(distinct))
    docs = len(texts)
    at_end = ends[1:] + np.arange(docs)
    word = np.full(len(words) + docs, len(distinct) - 1)
    text = np.repeat(np.arange(docs), np.diff(ends) + 1)
    word[np.delete(np.arange(len(word)), at_end)] = coded.indices.to_numpy()
    place = np.arange(len(word)) + (text + 1) * CONTEXT
    outputs = np.full(len(word) + (docs + 1) * CONTEXT, v.own + ENDINGS)
    outputs[place] = output[word]
    return Texts(outputs, place, text, distinct, word, known)


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` that belong to the same of ``n`` rows."""
    order = np.argsort(rows.astype(np.int16), kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    out = np.zeros((n, values.shape[1]), dtype=np.float32)
    out[rows[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return out


def _contrast(p: np.ndarray, target: np.ndarray, out: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step of noise-contrastive estimation: how predictions and outputs should move so that targets are told
    from ``NOISE`` noise words each. Outputs are few, so the noise is summed over all of them instead of drawn."""
    against = -out
    against[:, -1] += np.log(noise)
    with np.errstate(over="ignore"):
        true = np.exp(p @ against.T)
    true += 1
    np.reciprocal(true, out=true)
    pull = true * -noise
    rows = np.arange(len(p))
    pull[rows, target] += 1 - true[rows, target]
    return pull @ out, pull.T @ p


def _chosen(p: np.ndarray, target: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Log probability of each target among all outputs."""
    scores = p @ out.T
    scores -= scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(p)), target] - np.log(np.exp(scores).sum(axis=1))


class Model:
    """Embeddings of previous words, weights of their distances, and outputs with a bias each.

    Outputs stand in groups of GROUP. A prediction first chooses a group and then an output in it, so few
    scores have to be normalised for a word.
    """

    def __init__(self, v: Vocabulary, weights: list[np.ndarray] | None = None):
        share = v.frequency
        self.outputs = len(share)
        first = np.arange(0, self.outputs, GROUP)
        groups = np.add.reduceat(share, first)
        within = share / np.repeat(groups, np.diff(first, append=self.outputs))
        if weights is None:
            words = np.random.default_rng(1).normal(0, 0.3, (self.outputs + 1, SIZE))
            words[self.outputs] = 0
            weights = [words, np.full((CONTEXT, SIZE), 1 / CONTEXT), *(np.pad(np.log(x)[:, None], ((0, 0), (SIZE, 0))) for x in (groups, within))]
        self.weights = [w.astype(np.float32) for w in weights]
        self.steps = [np.full_like(w, 1e-3) for w in self.weights]
        self.noise = [(NOISE * x).astype(np.float32) for x in (groups, within)]

    def _predictions(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of a stretch of outputs, and the prediction for each but the first CONTEXT, with a 1 for the bias."""
        words, distance = self.weights[0][outputs], self.weights[1]
        n = len(outputs) - CONTEXT
        total = np.zeros((n, SIZE), dtype=np.float32)
        for k in range(CONTEXT):
            total += words[CONTEXT - 1 - k :][:n] * distance[k]
        return words, np.concatenate([total, np.ones((n, 1), np.float32)], 1)

    def _grouped(self, target: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Places of the targets of each group, and the group's outputs."""
        group = (target // GROUP).astype(np.int16)
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.noise[0]) + 1))
        for g in np.flatnonzero(np.diff(ends)):
            yield order[ends[g] : ends[g + 1]], slice(g * GROUP, (g + 1) * GROUP)

    def train(self, outputs: np.ndarray, rate: float) -> None:
        for at in range(CONTEXT, len(outputs), STEP):
            part = outputs[at - CONTEXT : at + STEP]
            words, predicted = self._predictions(part)
            real = np.flatnonzero(part[CONTEXT:] < self.outputs)
            if not len(real):
                continue
            target, p = part[CONTEXT:][real], predicted[real]
            _, distance, groups, out = self.weights
            pull, to_groups = _contrast(p, target // GROUP, groups, self.noise[0])
            to_out = np.zeros_like(out)
            for rows, members in self._grouped(target):
                more, to_out[members] = _contrast(p[rows], target[rows] % GROUP, out[members], self.noise[1][members])
                pull[rows] += more
            moved = np.zeros((len(predicted), SIZE), dtype=np.float32)
            moved[real] = pull[:, :SIZE]
            to_words, to_distance, n = np.zeros_like(words), np.empty_like(distance), len(predicted)
            for k in range(CONTEXT):
                near = slice(CONTEXT - 1 - k, CONTEXT - 1 - k + n)
                to_words[near] += moved * distance[k]
                to_distance[k] = np.einsum("ij,ij->j", moved, words[near])
            to_context = _sums(part, to_words, self.outputs + 1)
            to_context[self.outputs] = 0
            for w, s, g in zip(self.weights, self.steps, (to_context, to_distance, to_groups, to_out), strict=True):
                g /= len(real)
                s += g * g
                w += rate * g / np.sqrt(s)

    def log10_probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Of each output after those before it; the first CONTEXT, and room between texts, have none."""
        found = np.zeros(len(outputs))
        _, _, groups, out = self.weights
        for at in range(CONTEXT, len(outputs), STEP):
            part = outputs[at - CONTEXT : at + STEP]
            real = np.flatnonzero(part[CONTEXT:] < self.outputs)
            target, p = part[CONTEXT:][real], self._predictions(part)[1][real]
            chosen = _chosen(p, target // GROUP, groups)
            for rows, members in self._grouped(target):
                chosen[rows] += _chosen(p[rows], target[rows] % GROUP, out[members])
            found[at + real] = chosen
        return found / np.log(10)


def _counts(texts: DataFrame) -> DataFrame:
    """``word, n`` of all ``text``, the end of each text included."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for whole in batches:
            for batch in text_parts(whole, 0, TEXT_BYTES):
                words, _ = split_words(pc.ascii_lower(batch.column(0).cast(pa.string())))
                word, n = words.value_counts().flatten()
                found += [pa.table({"word": word, "n": n}), pa.table({"word": [END], "n": [len(batch)]})]
                rows += len(word)
                if rows > COUNTED:
                    yield from added_up(found)
                    found, rows = [], 0
        if found:
            yield from added_up(found)

    def added_up(found: list[pa.Table]) -> list[pa.RecordBatch]:
        return pa.concat_tables(found).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    return texts.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    frequent = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow().combine_chunks()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
        for batch in batches:
            ending = _endings(batch.column(0).cast(pa.string()))
            words += np.bincount(ending, minlength=ENDINGS)
            np.add.at(tokens, ending, batch.column(1).to_numpy())
        yield pa.RecordBatch.from_pydict({"ending": np.arange(ENDINGS), "tokens": tokens, "words": words})

    sums = np.zeros((ENDINGS, 2), dtype=np.int64)
    for r in counts.mapInArrow(add_up, "ending long, tokens long, words long").groupBy("ending").agg(F.sum("tokens"), F.sum("words")).collect():
        sums[r[0]] = r[1:]
    words = pa.concat_arrays([c.cast(pa.string()) for c in frequent["word"].chunks] or [pa.array([], pa.string())])
    n = frequent["n"].to_numpy()
    tokens, distinct = (int(x) for x in sums.sum(axis=0))
    own = words.slice(0, OUTPUTS)
    np.subtract.at(sums, _endings(own), np.stack([n[:OUTPUTS], np.ones(len(own), np.int64)], 1))
    return Vocabulary(words, n, tokens, distinct, sums[:, 0], sums[:, 1])


@dataclass
class LanguageModel:
    """A fitted model, and the stored counts of all training words."""

    vocabulary: Vocabulary
    weights: list[np.ndarray]
    counts: DataFrame


def train(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Fit the model to all texts. Without any, every text is scored by its length alone.

    The first fit, on the driver, uses ``SAMPLE`` texts of up to ``LONGEST`` characters; then all tasks go on
    with their own texts, and their models are averaged by their numbers of words.
    """
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    counts = written(_counts(texts), "word-counts")
    v = _vocabulary(counts)
    first = Model(v)
    sample = texts.filter(F.length("text").between(1, LONGEST)).select("text", F.xxhash64("text").alias("h")).orderBy("h").limit(SAMPLE)
    rows = [r.text for r in sample.toLocalIterator()]
    if rows:
        outputs = _coded(pa.array(rows), v).outputs
        for k in range(ROUNDS):
            first.train(outputs, RATE / (k + 1))
    start = first.weights

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Model(v, start), 0
        for whole in batches:
            for batch in text_parts(whole, 0, TEXT_BYTES):
                x = _coded(batch.column(0), v)
                model.train(x.outputs, RATE / 2)
                seen += len(x.word)
        if seen:
            values = np.concatenate([[1.0], *(w.ravel() for w in model.weights)]) * seen
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values)), "value": values})

    cells = texts.mapInArrow(go_on, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    weights = start
    if len(cells):
        mean = (cells["value"].to_numpy() / cells["value"][0].as_py())[1:].astype(np.float32)
        parts = np.split(mean, np.cumsum([w.size for w in start])[:-1])
        weights = [part.reshape(w.shape) for part, w in zip(parts, start, strict=True)]
    return LanguageModel(v, weights, counts)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text, its end included.

    A-Z are read as a-z, and words are set apart by white space of ASCII. Returns one row for each row of
    ``docs``: ``id, n_tokens`` (words and the end), ``n_known`` (those that the training texts hold),
    ``base_score`` (from add-one frequencies alone) and ``score`` (from the model). A null, empty or blank
    text is scored by its end. Rows that share an id stay apart; other columns are not returned.
    """
    v, weights = model.vocabulary, model.weights
    kind = docs.schema[id_col].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, row, shares = Model(v, weights), TaskContext.get().partitionId() << 33, v.shares()
        seen = np.log10(np.append(v.counts, 0) + 1.0)
        for whole in batches:
            for batch in text_parts(whole, 1, TEXT_BYTES):
                x = _coded(batch.column(1), v)
                n, texts = len(batch), x.text
                own = (x.known >= 0) & (x.known < v.own)
                within = np.where(own, 0, seen[x.known] - shares[_endings(x.distinct)])
                found = fitted.log10_probabilities(x.outputs)[x.place] + within[x.word]
                rare = np.flatnonzero(x.known[x.word] < 0)
                ends = np.searchsorted(texts[rare], np.arange(n + 1))
                sizes = np.bincount(texts, minlength=n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0), pa.array(sizes), pa.array(sizes - np.diff(ends)),
                    pa.array(np.bincount(texts, seen[x.known][x.word], n)), pa.array(np.bincount(texts, found, n)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x.distinct.take(pa.array(x.word[rare])))],
                    names=["row", "id", "n_tokens", "n_known", "seen", "score", "rare"])
                row += n

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = written(texts.mapInArrow(add_up, f"row long, id {kind}, n_tokens long, n_known long, seen double, score double, rare array<string>"), "scores")
    # The tasks took rare words for unknown ones; what their counts add is the same in both scores.
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    more = rare.join(model.counts, "word").groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"))
    more_known, more_seen = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0))
    total = float(np.log10(v.tokens + v.distinct + 1.0))
    return scored.join(more, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + more_known).alias("n_known"),
        (F.col("seen") + more_seen - F.col("n_tokens") * total).alias("base_score"), (F.col("score") + more_seen).alias("score"))
