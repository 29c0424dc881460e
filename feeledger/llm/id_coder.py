"""A compact form for blocks of token ids: arithmetic coding with adaptive predictions.

Three models predict the next id. The order-2 and the order-1 model each name the id that
last followed the same two ids, or the same one; the order-0 model knows how often each id
has occurred in the block. Their predictions are mixed by how often each was right so far
at its current confidence, and the mixture drives a range coder.

A block is cut into lanes that are coded side by side with numpy, one id of every lane a
step. All lanes share the block's models, which learn after every step, so encoder and
decoder always know the same. Blocks start afresh and carry a checksum: each can be read
alone. All arithmetic is in whole numbers and gives the same bytes on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sIIII")
_LANES, _LEAST_STEPS = 4096, 64
_PAIRS = 1 << 18
_LEVELS = 4
_U = np.uint64
_WORD, _LOW = _U(32), _U(0xFFFFFFFF)


class _Models:
    """What a block's earlier ids say about the next id of every lane."""

    def __init__(self, ids: int, lanes: int):
        self.last, self.older = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.guess = [np.full(ids, -1, np.int64), np.full(_PAIRS, -1, np.int64)]
        self.level = [np.zeros(ids, np.int64), np.zeros(_PAIRS, np.int64)]
        self.right, self.tried = np.ones((2, _LEVELS), np.int64), np.full((2, _LEVELS), 2)
        self.counts, self.fresh, self.step = np.ones(ids, np.int64), [], 0
        self._count()

    def _count(self) -> None:
        if self.fresh:
            self.counts += 32 * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            self.fresh = []
        self.used = self.counts.astype(_U)  # what the coder goes by until the next call
        self.ends = np.cumsum(self.counts)
        self.starts = (self.ends - self.counts).astype(_U)
        self.total = _U(self.ends[-1])

    def predict(self) -> None:
        """Set each lane's two guesses and their shares of 65536."""
        self.places = [self.last, (self.older * 40503 + self.last) & (_PAIRS - 1)]
        self.guesses = [g[p] for g, p in zip(self.guess, self.places)]
        self.levels = [v[p] for v, p in zip(self.level, self.places)]
        odds = self.right * 58982 // self.tried
        two = odds[1][self.levels[1]]
        two[self.guesses[1] < 0] = 0
        one = odds[0][self.levels[0]] * (65536 - two) >> 16
        one[(self.guesses[0] < 0) | (self.guesses[0] == self.guesses[1])] = 0
        self.two, self.one = two.astype(_U), one.astype(_U)

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            hit = ids == self.guesses[k]
            self.tried[k] += np.bincount(self.levels[k], minlength=_LEVELS)
            self.right[k] += np.bincount(self.levels[k][hit], minlength=_LEVELS)
            self.guess[k][self.places[k]] = ids
            self.level[k][self.places[k]] = np.where(hit, np.minimum(self.levels[k] + 1, _LEVELS - 1), 0)
        self.older, self.last = self.last, ids
        self.fresh.append(ids)
        self.step += 1
        if self.step % 8 == 0 or self.step in (1, 2, 4):
            self._count()


def _settle(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Lanes whose upper 32 bits are final; a small range across a border is cut there."""
    same = (low ^ (low + (size - _U(1)))) >> _WORD == 0
    across = ~same & (size >> _WORD == 0)
    size[across] = (_LOW - (low[across] & _LOW)) + _U(1)
    return np.flatnonzero(same | across)


def _shift(low: np.ndarray, size: np.ndarray, at: np.ndarray) -> None:
    low[at] <<= _WORD
    size[at] = np.minimum(size[at], _LOW) << _WORD


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ids below ``vocabulary``."""
    n = len(ids)
    lanes = min(_LANES, max(1, n // _LEAST_STEPS))
    steps = -(-n // lanes)
    rows = np.zeros(lanes * steps, np.int64)
    rows[:n] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    models = _Models(vocabulary, lanes)
    low, size = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    owners, words = [], []
    for own in rows:
        models.predict()
        unit = size >> _U(16)
        by_two, by_one = own == models.guesses[1], own == models.guesses[0]
        by_one &= ~by_two
        rest = _U(65536) - models.two - models.one
        part = rest * unit // models.total
        count = models.used[own]
        low += np.where(by_two, _U(0), np.where(by_one, models.two * unit, (
            models.two + models.one) * unit + models.starts[own] * part))
        size = np.where(by_two, models.two * unit, np.where(by_one, models.one * unit, count * part))
        at = _settle(low, size)
        owners.append(at)
        words.append(low[at] >> _WORD)
        _shift(low, size, at)
        models.learn(own)
    owners.append(np.arange(lanes))
    words.append((low >> _WORD) + (low & _LOW > 0))
    owners = np.concatenate(owners)
    body = np.concatenate(words).astype("<u4")[np.argsort(owners, kind="stable")].tobytes()
    sizes = np.bincount(owners, minlength=lanes).astype("<u4").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEADER.pack(_MAGIC, vocabulary, n, lanes, check) + sizes + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block; raises ValueError if they don't match its checksum."""
    magic, vocabulary, n, lanes, check = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    sizes = np.frombuffer(block, "<u4", lanes, _HEADER.size).astype(np.int64)
    body = np.frombuffer(block, "<u4", offset=_HEADER.size + 4 * lanes).astype(_U)
    body = np.append(body, _U(0))
    ends = np.cumsum(sizes)
    place = ends - sizes

    def following(at: np.ndarray) -> np.ndarray:
        inside = place[at] < ends[at]
        found = np.where(inside, body[np.where(inside, place[at], len(body) - 1)], _U(0))
        place[at] += 1
        return found

    every = np.arange(lanes)
    code = following(every) << _WORD
    code |= following(every)
    models = _Models(vocabulary, lanes)
    low, size = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    out = np.empty((-(-n // lanes), lanes), np.int64)
    for step in range(len(out)):
        models.predict()
        unit = size >> _U(16)
        gap = code - low
        edge = models.two * unit
        edges = edge + models.one * unit
        by_two, by_one = gap < edge, gap < edges
        part = (_U(65536) - models.two - models.one) * unit // models.total
        value = np.minimum(np.where(by_one, _U(0), gap - edges) // part, models.total - _U(1))
        own = np.where(by_two, models.guesses[1], models.guesses[0])
        other = np.flatnonzero(~by_one)
        other = other[np.argsort(value[other])]  # ascending values are found in half the time
        own[other] = np.searchsorted(models.ends, value[other].astype(np.int64), side="right")
        by_one &= ~by_two
        low += np.where(by_two, _U(0), np.where(by_one, edge, edges + models.starts[own] * part))
        size = np.where(by_two, edge, np.where(by_one, models.one * unit, models.used[own] * part))
        at = _settle(low, size)
        _shift(low, size, at)
        code[at] = code[at] << _WORD | following(at)
        models.learn(own)
        out[step] = own
    ids = out.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids
