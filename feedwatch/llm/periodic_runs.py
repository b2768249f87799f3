"""Stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with some period at least twice and that no neighbouring word
continues. To find all runs, every text is cut into overlapping blocks of 4, 8, 16 ... words. A run holds
a block of a length near its period, and the same words again one period later. So each block looks for its
next occurrences within a window of three lengths: equal blocks stand next to each other in a suffix
array, and a wavelet tree over it gives those that follow a place, in order. Occurrences that follow each
other at one distance give that distance as a candidate period; any others give one each. A candidate is
extended to both sides as far as its period lasts.

Many texts are searched together, with a word of its own after each. Memory is about 300 bytes for a word of
the longest text; work grows with its length times the logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.texts import split_words, text_parts

#: Words of a run at least, and words of the smallest blocks.
SHORTEST, BLOCK = 12, 4
#: Texts are searched together until they hold so many bytes.
TEXT_BYTES = 1 << 20
#: Candidates that are extended at a time.
CANDIDATES = 1 << 20


class Repeats:
    """Equal stretches of words: for each power of two, a number that equal stretches of that length share,
    and a suffix array in which equal stretches are neighbours."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        bits = n.bit_length()
        self.places = np.argsort(words, kind="stable")
        ordered = words[self.places]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank = np.empty(n, dtype=np.int64)
        rank[self.places] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        self.ranks = [rank.astype(np.int32)]
        size = 1
        while True:
            # Only stretches that have an equal are told apart further.
            alone = first & np.concatenate([first[1:], [True]])
            slots = np.flatnonzero(~alone)
            if not len(slots):
                break
            at = self.places[slots]
            after = at + size
            key = (rank[at] << bits) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            if 3 * bits < 64:
                packed = np.sort((key << bits) | at)
                key, at = packed >> bits, packed & ((1 << bits) - 1)
            else:
                order = np.argsort(key, kind="stable")
                key, at = key[order], at[order]
            self.places[slots] = at
            new = np.concatenate([[True], key[1:] != key[:-1]])
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
            first[slots] = new
            self.ranks.append(rank.astype(np.int32))
            size *= 2

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal from places i and j on, for i < j."""
        n, count = len(self.places), np.zeros(len(i), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, b = self.ranks[level], j + count
            inside = np.minimum(b, n - 1)
            count += ((rank[np.minimum(i + count, n - 1)] == rank[inside]) & (b < n)) * (1 << level)
        return count

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal before places i and j, for i < j."""
        count = np.zeros(len(i), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, a = self.ranks[level], i - count - (1 << level)
            count += ((rank[np.maximum(a, 0)] == rank[np.maximum(j - count - (1 << level), 0)]) & (a >= 0)) * (1 << level)
        return count


class WaveletTree:
    """Whole numbers from 0 up, with the sorted order of any range of them."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, len(values).bit_length()) - 1, -1, -1):
            high = (values >> bit) & 1 == 1
            ones = np.concatenate([[0], np.cumsum(high)]).astype(np.int32)
            self.levels.append((bit, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~high], values[high]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each range are below ``limit``."""
        count = np.zeros(len(low), dtype=np.int64)
        count[limit >> (self.levels[0][0] + 1) > 0] = -1
        whole = high - low
        for bit, ones, zeros in self.levels:
            a, b = ones[low], ones[high]
            one = (limit >> bit) & 1 == 1
            count += np.where(one & (count >= 0), high - low - (b - a), 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return np.where(count < 0, whole, count)

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number of each range that k others precede in order."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones[low], ones[high]
            left = high - low - (b - a)
            one = k >= left
            k = np.where(one, k - left, k)
            value += one * (1 << bit)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return value


def _candidates(repeats: Repeats) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of blocks, and places where the same words come again within three lengths."""
    n, tree = len(repeats.places), None
    for level in range(BLOCK.bit_length() - 1, len(repeats.ranks)):
        length = 1 << level
        at = np.arange(0, n, length // 2)
        low = repeats.ranks[level][at].astype(np.int64)
        size = np.bincount(repeats.ranks[level], minlength=n)[low]
        at, low, high = at[size > 1], low[size > 1], (low + size)[size > 1]
        if not len(at):
            continue
        tree = tree or WaveletTree(repeats.places)
        found = tree.below(low, high, at + 1)
        more = found < high - low
        at, low, high, found = at[more], low[more], high[more], found[more]
        again = tree.smallest(low, high, found)
        near = again < at + 3 * length
        at, low, high, again = at[near], low[near], high[near], again[near]
        if not len(at):
            continue
        yield at, again
        # As long as the first distance lasts, its multiples are no periods of their own.
        lasting = again + repeats.ahead(at, again) - length
        found = tree.below(low, high, np.maximum(lasting, again) + 1)
        count = np.maximum(tree.below(low, high, at + 3 * length) - found, 0)
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // CANDIDATES)) + 1):
            pick = np.repeat(part, count[part])
            if len(pick):
                nth = np.arange(len(pick)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
                yield at[pick], tree.smallest(low[pick], high[pick], found[pick] + nth)


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs among ``words`` (numbers): rows of start, length and smallest period, by start and period."""
    runs = [np.zeros((0, 3), dtype=np.int64)]
    if len(words) >= SHORTEST:
        repeats = Repeats(words)
        for at, again in _candidates(repeats):
            period = again - at
            start = at - repeats.behind(at, again)
            length = again + repeats.ahead(at, again) - start
            long = length >= np.maximum(SHORTEST, 2 * period)
            runs.append(np.unique(np.stack([start, length, period], 1)[long], axis=0))
    every = np.concatenate(runs)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # One stretch may be found under multiples of its period as well.
    first = np.concatenate([[True], (every[1:, :2] != every[:-1, :2]).any(axis=1)])[: len(every)]
    every = every[first]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    words, ends = split_words(texts)
    codes = words.dictionary_encode()
    n, docs = len(words), len(texts)
    # A word of its own ends each text.
    place = np.arange(n) + np.repeat(np.arange(docs), np.diff(ends))
    whole = np.arange(n + docs) + n
    whole[place] = codes.indices.to_numpy()
    start, length, period = find_runs(whole).T
    doc = np.searchsorted(ends[1:] + np.arange(docs), start, side="left")
    again = np.zeros(n + docs + 1, dtype=np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    kept = np.cumsum(again)[:-1][place] == 0
    kept_ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept))), " ")
    run = pa.StructArray.from_arrays([pa.array(start - ends[doc] - doc), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(docs + 1)), pa.int32()), run)
    return runs, collapsed, np.diff(ends)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of 12 words or more in each text, and the text with each run cut to its first period.

    Words are set apart by white space of ASCII and are equal only if they are written alike; they are
    numbered from 0. Returns one row for each row of ``docs``: ``id, n_words, runs`` (an array of ``start,
    length, period`` in words, by start and period) and ``collapsed`` (the words left, joined by one space). A
    null, empty or blank text has no runs and an empty ``collapsed``. Rows that share an id stay apart; other
    columns are not returned.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_parts(whole, 1, TEXT_BYTES):
                runs, collapsed, sizes = _search(batch.column(1).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), runs, collapsed], names=["id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
