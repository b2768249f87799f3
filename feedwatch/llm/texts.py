"""Texts in Arrow batches: parts of a bounded size, and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_parts(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts in ``column`` have about ``size`` bytes together; one at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy())
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and where each text's words start and end among them. Words are
    set apart by white space of ASCII; a null or blank text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.not_equal(words, "")
    return words.filter(real), np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[ends]
