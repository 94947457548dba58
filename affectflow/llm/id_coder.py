"""An adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes of consecutive ids, which are coded side by side: each step handles
the next id of every lane with a few numpy operations.  The lanes share one model, which
learns from every finished step, in the decoder as in the encoder:

* order 2 and order 1: the id that last followed the previous two ids, and the previous one,
  each with a confidence from 0 to 3;
* order 0: how often each id has occurred in the block.

The confidences select the weights with which the three predictions are mixed.  The range
coder first codes which prediction is used, then, for order 0, the id by its frequency.
Every block starts with a new model and ends with a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"idc1"
_CHOICE_BITS, _ID_BITS, _CONTEXT_BITS = 16, 20, 18
_U32 = np.uint64(32)


class _Model:
    def __init__(self, lanes: int, vocabulary: int):
        self.previous = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.guess = [np.zeros(vocabulary, np.int64), np.zeros(1 << _CONTEXT_BITS, np.int64)]
        self.trust = [np.zeros(vocabulary, np.int64), np.zeros(1 << _CONTEXT_BITS, np.int64)]
        self.choices = np.ones((32, 3), np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self._weigh()
        self._rank()

    def _weigh(self) -> None:
        room = (1 << _CHOICE_BITS) - 3
        shares = 1 + self.choices * room // self.choices.sum(axis=1, keepdims=True)
        self.bounds = np.zeros((32, 4), np.int64)
        np.cumsum(shares, axis=1, out=self.bounds[:, 1:])
        self.bounds[:, 3] = 1 << _CHOICE_BITS

    def _rank(self) -> None:
        room = (1 << _ID_BITS) - len(self.counts)
        shares = 1 + self.counts * room // max(1, int(self.counts.sum()))
        self.cumulated = np.concatenate(([0], np.cumsum(shares)))
        self.cumulated[-1] = 1 << _ID_BITS

    def predict(self) -> None:
        """Look up both guesses and the mixing context for the next id of every lane."""
        self.at = [self.previous, (self.before * 40503 + self.previous * 9973) & ((1 << _CONTEXT_BITS) - 1)]
        self.one, self.two = self.guess[0][self.at[0]], self.guess[1][self.at[1]]
        self.context = (self.trust[1][self.at[1]] * 4 + self.trust[0][self.at[0]]
                        + 16 * (self.one == self.two))
        self.limits = self.bounds[self.context]

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        for guess, trust, at, said in zip(self.guess, self.trust, self.at, (self.one, self.two)):
            level, hit = trust[at], said == ids
            guess[at] = np.where(hit | (level > 0), said, ids)
            trust[at] = np.where(hit, np.minimum(level + 1, 3), np.maximum(level - 1, 0))
        self.choices += np.bincount(self.context * 3 + choice, minlength=96).reshape(32, 3)
        self._weigh()
        self.before, self.previous = self.previous, ids

    def count(self, ids: np.ndarray) -> None:
        self.counts += np.bincount(ids.reshape(-1), minlength=len(self.counts))
        self._rank()


def _recount(step: int) -> bool:
    """After steps 1, 2, 4, 8, 16 and then every 32 the order-0 frequencies are renewed."""
    return step % 32 == 0 or step < 32 and step & (step - 1) == 0


class _Writer:
    def __init__(self, lanes: int, steps: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 2**64 - 1, np.uint64)
        self.words = np.zeros((lanes, 2 * steps + 2), np.uint64)
        self.used = np.zeros(lanes, np.int64)

    def code(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self.range >> np.uint64(bits)
        low = self.low + unit * start.astype(np.uint64)
        carry = np.flatnonzero(low < self.low)
        self.words[carry, self.used[carry] - 1] += np.uint64(1)
        self.low, self.range = low, unit * size.astype(np.uint64)
        full = np.flatnonzero(self.range < np.uint64(2**32))
        self._put(full)
        self.range[full] <<= _U32

    def _put(self, lanes: np.ndarray) -> None:
        self.words[lanes, self.used[lanes]] = self.low[lanes] >> _U32
        self.used[lanes] += 1
        self.low[lanes] <<= _U32

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        every = np.arange(len(self.low))
        self._put(every)
        self._put(every)
        for k in range(int(self.used.max()) - 1, 0, -1):
            self.words[:, k - 1] += self.words[:, k] >> _U32
        taken = np.arange(self.words.shape[1]) < self.used[:, None]
        return self.used, self.words[taken].astype(np.uint32)


class _Reader:
    def __init__(self, used: np.ndarray, words: np.ndarray):
        self.words = np.append(words, np.zeros(1, np.uint32)).astype(np.uint64)
        self.at = np.cumsum(used) - used + 2
        self.value = (self.words[self.at - 2] << _U32) | self.words[self.at - 1]
        self.range = np.full(len(used), 2**64 - 1, np.uint64)

    def peek(self, bits: int) -> np.ndarray:
        self.unit = self.range >> np.uint64(bits)
        return (self.value // self.unit).astype(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        self.value -= self.unit * start.astype(np.uint64)
        self.range = self.unit * size.astype(np.uint64)
        empty = np.flatnonzero(self.range < np.uint64(2**32))
        self.value[empty] = (self.value[empty] << _U32) | self.words[self.at[empty]]
        self.at[empty] += 1
        self.range[empty] <<= _U32


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One self-contained block; every id must be below ``vocabulary``, which is at most 2**19."""
    if vocabulary > 1 << 19 or len(ids) and int(ids.max()) >= vocabulary:
        raise ValueError("ids must be below the vocabulary size, and that at most 2**19")
    lanes = min(4096, max(1, len(ids) // 128))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, writer, counted = _Model(lanes, vocabulary), _Writer(lanes, steps), 0
    rows = np.arange(lanes)
    for step in range(steps):
        if step and _recount(step):
            model.count(grid[counted:step])
            counted = step
        now = grid[step]
        model.predict()
        choice = np.where(now == model.two, 0, np.where(now == model.one, 1, 2))
        start = model.limits[rows, choice]
        writer.code(start, model.limits[rows, choice + 1] - start, _CHOICE_BITS)
        plain = choice == 2
        start = np.where(plain, model.cumulated[now], 0)
        writer.code(start, np.where(plain, model.cumulated[now + 1], 1 << _ID_BITS) - start, _ID_BITS)
        model.learn(now, choice)
    used, words = writer.finish()
    return b"".join([_HEAD.pack(_MAGIC, len(ids), vocabulary, lanes, zlib.crc32(ids.astype("<u4").tobytes())),
                     used.astype("<u4").tobytes(), words.astype("<u4").tobytes()])


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    magic, n, vocabulary, lanes, checksum = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    used = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", -1, _HEAD.size + 4 * lanes)
    if len(words) != used.sum():
        raise ValueError("a block of token ids is cut short")
    steps = -(-n // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    model, reader, counted = _Model(lanes, vocabulary), _Reader(used, words), 0
    rows = np.arange(lanes)
    for step in range(steps):
        if step and _recount(step):
            model.count(grid[counted:step])
            counted = step
        model.predict()
        value = reader.peek(_CHOICE_BITS)
        choice = (value >= model.limits[:, 1]).astype(np.int64) + (value >= model.limits[:, 2])
        start = model.limits[rows, choice]
        reader.take(start, model.limits[rows, choice + 1] - start)
        value = reader.peek(_ID_BITS)
        plain = np.flatnonzero(choice == 2)
        now = np.where(choice == 0, model.two, model.one)
        now[plain] = np.searchsorted(model.cumulated, value[plain], "right") - 1
        start = np.zeros(lanes, np.int64)
        size = np.full(lanes, 1 << _ID_BITS)
        start[plain] = model.cumulated[now[plain]]
        size[plain] = model.cumulated[now[plain] + 1] - start[plain]
        reader.take(start, size)
        model.learn(now, choice)
        grid[step] = now
    ids = grid.T.reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
