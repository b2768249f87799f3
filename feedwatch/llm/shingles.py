"""Word and shingle hashes of whole texts, computed on the raw bytes of an Arrow column.

A word is a run of bytes other than the separators; ``A``-``Z`` are lower-cased. Every word and
every run of ``width`` words gets a 64-bit hash, in array operations over many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are hashed together until they hold so many bytes; one longer text is hashed alone.
CHUNK_BYTES = 1 << 20

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[list(WHITESPACE)] = True
_powers: dict[int, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive texts, about chunk_bytes at a time."""
    data, at = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk_bytes, side="right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text (one more entry
    than texts)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~_SEPARATOR[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    edges = at[(at > 0) & (at < n)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside[:n] & ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    end = np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power(_P, n), out=total[1:], dtype=np.uint64)
    words = (total[end] - total[start]) * _power(_P_INVERSE, n)[start]
    return mix64(words + (end - start).astype(np.uint64)), np.searchsorted(start, at, side="left")


def shingle_hashes(words: np.ndarray, counts_before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, in order, and the number of runs
    before each text. A text of fewer words, but not none, has one run: all of its words."""
    per_text = np.diff(counts_before)
    runs = np.where(per_text >= width, per_text - width + 1, np.minimum(per_text, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    if before[-1] == 0:
        return np.zeros(0, np.uint64), before
    first = np.repeat(counts_before[:-1] - before[:-1], runs) + np.arange(before[-1])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(before[-1], np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        out += padded[first + k] * np.uint64(factor)
    short = np.flatnonzero((per_text < width) & (per_text > 0))
    for i in short:  # the words after a short text belong to the next one
        value = np.uint64(per_text[i])
        for w in words[counts_before[i] : counts_before[i + 1]]:
            value = mix64(np.array([value ^ w]))[0]
        out[before[i]] = value
    return mix64(out), before


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, hashes, offsets): each text's distinct shingle hashes, ascending."""
    for first, data, at in text_chunks(column):
        hashes, before = shingle_hashes(*word_hashes(data, at), width)
        text = np.repeat(np.arange(len(at) - 1), np.diff(before))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        keep = np.ones(len(hashes), dtype=bool)
        keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[keep], text[keep]
        yield first, hashes, np.searchsorted(text, np.arange(len(at)), side="left")
