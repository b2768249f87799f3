"""Compress token ids with an adaptive context-mixing range coder.

Ids are coded in blocks. Each block starts from an empty model and carries a checksum, so any block
can be read without the others. A block is cut into streams, which advance together: one array
operation codes an id of every stream, and all streams teach the same model.

The model has three orders. The last two ids, and the last id alone, each predict one next id from
what followed them before. How reliable both were so far selects learned odds for "the longer context
is right", "the shorter one is right" and "neither". In the last case the id itself is coded with the
frequencies of all ids seen in the block so far. A block lists its distinct ids first, and the
model knows these only.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Most streams of a block, ids in a full stream, and ids in a full block.
STREAMS = 2048
STEPS = 512
BLOCK = STREAMS * STEPS

#: Odds are shares of 2**20. A stream's interval is kept at 2**28 to 2**60; digits have 32 bits.
_SHARE = 20
_LEAST = 1 << 28
_WHOLE = 1 << 60
_PAIRS = 1 << 18
_HEAD = struct.Struct("<IIIII")  # ids, distinct ids, bytes that follow, and checksums of these and of the ids
HEAD_BYTES = _HEAD.size


class _Model:
    """What a block has taught so far. Coding and decoding make the same calls in the same order."""

    def __init__(self, span: int, streams: int):
        self.span = span
        self.last = self.older = np.zeros(streams, dtype=np.int64)
        # What followed a context: an id, times four, plus how far to trust it (0 to 3).
        self.after = (np.zeros(span, dtype=np.int64), np.zeros(_PAIRS, dtype=np.int64))
        self.seen, self.new = np.zeros(span, dtype=np.int64), []
        self.results = np.ones(96, dtype=np.int64)
        self.steps, self.due = 0, 1
        self._renew()

    def _renew(self) -> None:
        """Turn counts into shares; every id and every result keeps a share of at least one."""
        whole = 1 << _SHARE
        if self.new:
            self.seen += np.bincount(np.concatenate(self.new), minlength=self.span)
            self.new = []
        self.ids = np.zeros(self.span + 1, dtype=np.int64)
        np.cumsum(1 + (self.seen * ((whole - self.span) / max(int(self.seen.sum()), 1))).astype(np.int64), out=self.ids[1:])
        self.ids[-1] = whole
        before = np.cumsum(self.results.reshape(32, 3), axis=1)
        odds = np.zeros((32, 4), dtype=np.int64)
        odds[:, 1:] = before * whole // before[:, -1:]
        self.odds = odds.ravel()

    def predict(self, active: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each running stream: the shorter and the longer context's id, and where their odds stand."""
        last, older = self.last[:active], self.older[:active]
        self.keys = (last, (older * 40503 + last * 2654435761 >> 7) & (_PAIRS - 1))
        self.cells = a, b = self.after[0].take(last), self.after[1].take(self.keys[1])
        short, long = a >> 2, b >> 2
        self.row = (a & 3) << 3 | (b & 3) << 1 | (short == long)
        return short, long, self.row << 2

    def learn(self, ids: np.ndarray, result: np.ndarray) -> None:
        for key, cell, after in zip(self.keys, self.cells, self.after, strict=True):
            trust = cell & 3
            after[key] = np.where(cell >> 2 == ids, cell + (trust < 3), np.where(trust > 0, cell - 1, ids << 2))
        self.results += np.bincount(self.row * 3 + result, minlength=96)
        self.new.append(ids)
        self.older, self.last = self.last, ids
        self.steps += 1
        if self.steps >= self.due:  # often at first, then every 16 steps
            self.due += min(1 + self.steps // 4, 16)
            self._renew()


def _shape(n: int) -> tuple[int, np.ndarray]:
    """The number of streams for n ids, and the first id of each stream (with the end)."""
    streams = max(1, min(STREAMS, -(-n // STEPS)))
    return streams, np.linspace(0, n, streams + 1).astype(np.int64)


def _order(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Streams from the longest to the shortest, and how many are still running at each step."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    return order, np.searchsorted(-length[order], -np.arange(length.max()), side="left")


def encode_block(ids: np.ndarray) -> bytes:
    """Compress 1 to BLOCK ids below 2**19."""
    ids = np.ascontiguousarray(ids, dtype=np.int64)
    if not 0 < len(ids) <= BLOCK or ids.max() >= 1 << (_SHARE - 1) or ids.min() < 0:
        raise ValueError("a block holds 1 to BLOCK ids from 0 to 2**19 - 1")
    check = zlib.crc32(ids.astype("<u4").tobytes())
    names = np.flatnonzero(np.bincount(ids))
    rank = np.zeros(names[-1] + 1, dtype=np.int64)
    rank[names] = np.arange(len(names))
    ids, span = rank[ids], len(names)
    streams, bounds = _shape(len(ids))
    order, running = _order(bounds)
    first = bounds[:-1][order]
    model = _Model(span, streams)
    low, width = np.zeros(streams, np.int64), np.full(streams, _WHOLE)
    # At most a digit for each of the two choices of an id, and one at the end.
    digits = np.zeros((2 * len(running) + 2) * streams, dtype=np.int64)
    end = np.arange(streams)  # where each stream's next digit goes; its digits are ``streams`` apart

    def choose(lane: np.ndarray | slice, start: np.ndarray, stop: np.ndarray) -> None:
        unit = width[lane] >> _SHARE
        l, w = low[lane] + unit * start, unit * (stop - start)
        at = end[lane]
        over = np.flatnonzero(l >= _WHOLE)
        if len(over):
            digits[at[over] - streams] += 1
            l[over] -= _WHOLE
        out = np.flatnonzero(w < _LEAST)
        if len(out):
            rest, gone = l[out], at[out]
            digits[gone] = rest >> 28
            at[out] = gone + streams
            end[lane] = at
            l[out] = (rest & (_LEAST - 1)) << 32
            w[out] <<= 32
        low[lane], width[lane] = l, w

    for step, active in enumerate(running.tolist()):
        now = ids[first[:active] + step]
        short, long, row = model.predict(active)
        result = np.where(now == long, 0, 2 - (now == short))
        choose(slice(0, active), model.odds.take(row + result), model.odds.take(row + result + 1))
        missed = np.flatnonzero(result == 2)
        if len(missed):
            choose(missed, model.ids.take(now[missed]), model.ids.take(now[missed] + 1))
        model.learn(now, result)
    # One more digit names a number inside what is left of the interval.
    last = low + (_LEAST - 1)
    over = np.flatnonzero(last >= _WHOLE)
    digits[end[over] - streams] += 1
    digits[end] = last % _WHOLE >> 28
    used = end // streams + 1
    digits = digits.reshape(-1, streams)
    for k in range(len(digits) - 1, 0, -1):  # carries
        digits[k - 1] += digits[k] >> 32
        digits[k] &= (1 << 32) - 1
    body = names.astype("<u4").tobytes() + used.astype("<u2").tobytes() + digits.T[np.arange(len(digits)) < used[:, None]].astype("<u4").tobytes()
    return _HEAD.pack(len(ids), span, len(body), zlib.crc32(body), check) + body


def body_bytes(head: bytes) -> int:
    """How many bytes follow a block's head."""
    return _HEAD.unpack(head)[2]


def decode_block(data: bytes | memoryview, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block that starts at ``at``, and the place after it. Damage raises ValueError."""
    n, span, size, check, check_ids = _HEAD.unpack_from(data, at)
    body = data[at + _HEAD.size : at + _HEAD.size + size]
    if len(body) != size or zlib.crc32(body) != check:
        raise ValueError("damaged block")
    streams, bounds = _shape(n)
    order, running = _order(bounds)
    first = bounds[:-1][order]
    names = np.frombuffer(body, "<u4", span).astype(np.int64)
    used = np.frombuffer(body, "<u2", streams, offset=4 * span).astype(np.int64)
    digits = np.zeros((int(used.max()) + 3, streams), dtype=np.int64)
    digits.T[np.arange(len(digits)) < used[:, None]] = np.frombuffer(body, "<u4", offset=4 * span + 2 * streams)
    model = _Model(span, streams)
    # A stream's interval is 60 bits long, so 4 bits of each digit wait for the next one.
    code, width = digits[0] << 28 | digits[1] >> 4, np.full(streams, _WHOLE)
    digits, end = digits.ravel(), np.arange(streams) + streams

    def shares(lane: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        unit = width[lane] >> _SHARE
        return unit, np.minimum((code[lane].view(np.uint64) // unit.view(np.uint64)).view(np.int64), (1 << _SHARE) - 1)

    def take(lane: np.ndarray | slice, unit: np.ndarray, start: np.ndarray, stop: np.ndarray) -> None:
        c, w = code[lane] - unit * start, unit * (stop - start)
        out = np.flatnonzero(w < _LEAST)
        if len(out):
            at = end[lane]
            gone = at[out]
            c[out] = c[out] << 32 | (digits[gone] & 15) << 28 | digits[gone + streams] >> 4
            at[out] = gone + streams
            end[lane] = at
            w[out] <<= 32
        code[lane], width[lane] = c, w

    ids = np.zeros(n, dtype=np.int64)
    for step, active in enumerate(running.tolist()):
        short, long, row = model.predict(active)
        unit, share = shares(slice(0, active))
        result = (share >= model.odds.take(row + 1)).astype(np.int64) + (share >= model.odds.take(row + 2))
        take(slice(0, active), unit, model.odds.take(row + result), model.odds.take(row + result + 1))
        now = np.where(result == 0, long, short)
        missed = np.flatnonzero(result == 2)
        if len(missed):
            unit, share = shares(missed)
            found = np.searchsorted(model.ids, share, side="right") - 1
            take(missed, unit, model.ids.take(found), model.ids.take(found + 1))
            now[missed] = found
        ids[first[:active] + step] = now
        model.learn(now, result)
    ids = names[ids]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check_ids:
        raise ValueError("damaged block")
    return ids, at + _HEAD.size + size
