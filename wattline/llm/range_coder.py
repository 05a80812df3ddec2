"""Adaptive context-mixing range coder for sequences of token ids.

A block is coded on its own: the model starts afresh, and a checksum guards the
result. The ids of a block are cut into lanes that advance together, one id of
each lane a step, so that NumPy codes thousands of ids at once with one model.

For each id the model mixes three predictions: the id that last followed the two
ids before it (order 2), the id that last followed the one before it (order 1),
and the frequencies of all ids so far (order 0). The weights of the three depend
on how often the contexts predicted right lately, and adapt as well.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
WEIGHT_BITS = 12
_HEADER = "<4sIIII"  # name, ids, alphabet, words of code, checksum of the ids
_NAME = b"CMR1"
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class _Model:
    def __init__(self, alphabet: int):
        self.alphabet = alphabet
        self.bits = max(16, alphabet.bit_length() + 2)
        self.counts = np.zeros(alphabet, np.int64)
        self.new = []  # ids that the frequencies don't hold yet
        # For each context of order 1 and 2 the id that last followed it, times 4, plus the trust in it (0 to 3).
        self.next = [np.zeros(alphabet, np.int64), np.zeros(1 << 18, np.int64)]
        self.used = np.ones((16, 3), np.int64)
        self.steps = 0
        self.spread()

    def spread(self) -> None:
        """Frequencies of order 0; every id keeps a place."""
        if self.new:
            self.counts += np.bincount(np.concatenate(self.new), minlength=self.alphabet)
            self.new = []
        room = (1 << self.bits) - self.alphabet
        self.freq = 1 + self.counts * room // max(1, int(self.counts.sum()))
        if not self.counts.any():
            self.freq += room // self.alphabet
        self.freq[0] += (1 << self.bits) - self.freq.sum()
        self.start = np.cumsum(self.freq) - self.freq

    def look(self, one: np.ndarray, two: np.ndarray):
        """Predict from the contexts; returns where the weights of the three orders stand in ``weight`` and ``edge``."""
        self.at = [one, (two * 40503 + one * 60493) & ((1 << 18) - 1)]
        self.held = [table.take(at) for table, at in zip(self.next, self.at)]
        self.said, self.sure = [h >> 2 for h in self.held], [h & 3 for h in self.held]
        room = (1 << WEIGHT_BITS) - 3
        share = 1 + self.used * room // self.used.sum(1, keepdims=True)
        share[:, 2] += (1 << WEIGHT_BITS) - share.sum(1)
        self.weight, self.edge = share.ravel(), (np.cumsum(share, 1) - share).ravel()
        self.group = self.sure[0] * 12 + self.sure[1] * 3
        return self.group

    def learn(self, ids: np.ndarray, order: np.ndarray) -> None:
        self.used += 8 * np.bincount(self.group + order, minlength=48).reshape(16, 3)
        if self.used.sum() > 1 << 20:
            self.used = self.used // 2 + 1
        for k in (0, 1):
            held, right, trust = self.held[k], self.said[k] == ids, self.sure[k]
            self.next[k][self.at[k]] = np.where(right, held + (trust < 3), np.where(trust > 0, held - 1, ids << 2))
        self.new.append(ids.copy())
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self.spread()


class _Range:
    """Interval of each lane. A lane gives off, or takes in, at most one 32-bit word a symbol."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.size = np.full(lanes, np.iinfo(np.uint64).max)

    def narrow(self, lanes: np.ndarray, start: np.ndarray, freq: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Lanes whose leading word is settled, and these words."""
        unit = self.size.take(lanes) >> np.uint64(bits)
        low, size = self.low.take(lanes) + unit * start.astype(np.uint64), unit * freq.astype(np.uint64)
        settled = size <= _LOW
        # An interval across a word's edge is cut there, so no carry can reach words already given off.
        at = np.flatnonzero(settled)
        near, left = low[at], size[at]
        left = np.minimum(left, (_LOW ^ (near & _LOW)) + np.uint64(1))
        low[at], size[at] = near << _WORD, left << _WORD
        self.low[lanes], self.size[lanes] = low, size
        return lanes[at], near >> _WORD


def encode(ids: np.ndarray, alphabet: int) -> bytes:
    """One block with all ``ids`` (each below ``alphabet``)."""
    ids = np.asarray(ids, np.int64)
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    grid = np.concatenate([ids, np.zeros(lanes * steps - len(ids), np.int64)]).reshape(lanes, steps).T.copy()
    model, span, every = _Model(alphabet), _Range(lanes), np.arange(lanes)
    one = two = np.zeros(lanes, np.int64)
    who, what = [], []
    for now in grid:
        group = model.look(one, two)
        order = np.where(model.said[1] == now, 1, np.where(model.said[0] == now, 0, 2))
        rest = np.flatnonzero(order == 2)
        for lane, word in (span.narrow(every, model.edge.take(group + order), model.weight.take(group + order), WEIGHT_BITS),
                           span.narrow(rest, model.start.take(now[rest]), model.freq.take(now[rest]), model.bits)):
            who.append(lane)
            what.append(word)
        model.learn(now, order)
        one, two = now, one
    who += [every, every]
    what += [span.low >> _WORD, span.low & _LOW]
    who, what = np.concatenate(who), np.concatenate(what)
    # A reader holds two words of each lane. So these come first, and then, whenever a lane
    # gave off a word, the one that the reader needs next.
    order = np.argsort(who, kind="stable")
    place = np.empty(len(who), np.int64)
    place[order] = np.arange(len(who))
    first = np.searchsorted(who[order], every)
    code = what[order[np.concatenate([first, first + 1, place[:len(who) - 2 * lanes] + 2])]].astype("<u4")
    return struct.pack(_HEADER, _NAME, len(ids), alphabet, len(code), zlib.crc32(ids.astype("<u4").tobytes())) + code.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    if len(block) < struct.calcsize(_HEADER) or block[:4] != _NAME:
        raise ValueError("not a block of token ids")
    _, count, alphabet, size, check = struct.unpack_from(_HEADER, block)
    if len(block) != struct.calcsize(_HEADER) + 4 * size:
        raise ValueError("the block is cut off")
    code = np.frombuffer(block, "<u4", size, struct.calcsize(_HEADER)).astype(np.uint64)
    lanes = max(1, min(LANES, count // 64))
    model, span, every = _Model(alphabet), _Range(lanes), np.arange(lanes)
    held, read = (code[:lanes] << _WORD) | code[lanes:2 * lanes], 2 * lanes
    one = two = np.zeros(lanes, np.int64)
    grid = np.zeros((-(-count // lanes), lanes), np.int64)

    def place(lane: np.ndarray, bits: int) -> np.ndarray:
        unit = span.size[lane] >> np.uint64(bits)
        return np.minimum((held[lane] - span.low[lane]) // unit, np.uint64((1 << bits) - 1)).astype(np.int64)

    def take(lane: np.ndarray, start: np.ndarray, freq: np.ndarray, bits: int) -> None:
        nonlocal read
        lane, _ = span.narrow(lane, start, freq, bits)
        if read + len(lane) > len(code):
            raise ValueError("the block is damaged")
        held[lane] = (held[lane] << _WORD) | code[read:read + len(lane)]
        read += len(lane)

    spread = None
    for now in grid:
        group = model.look(one, two)
        at = place(every, WEIGHT_BITS)
        order = (at >= model.edge.take(group + 1)).astype(np.int64) + (at >= model.edge.take(group + 2))
        take(every, model.edge.take(group + order), model.weight.take(group + order), WEIGHT_BITS)
        rest = np.flatnonzero(order == 2)
        if spread is not model.freq:
            spread, ids_at = model.freq, np.repeat(np.arange(alphabet), model.freq)
        now[:] = np.where(order == 1, model.said[1], model.said[0])
        now[rest] = ids_at[place(rest, model.bits)]
        take(rest, model.start.take(now[rest]), model.freq.take(now[rest]), model.bits)
        model.learn(now, order)
        one, two = now, one
    ids = grid.T.reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("the block is damaged")
    return ids
