"""Whole Arrow batches of text as numpy arrays: UTF-8 bytes, words, shingles and slice hashes.

Everything here works on the UTF-8 bytes of many documents at once.  Slices are hashed with
a polynomial modulo 2**64 whose byte values come from a fixed random table, so the hash of any
slice is one subtraction and one multiplication, wherever the slice stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space and the control characters 9 to 13 separate words; everything else belongs to a word.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, *range(9, 14)]] = True

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, joined, and the n + 1 offsets between them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes, so work arrays stay small.

    A text longer than the limit forms a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class SliceHash:
    """Hashes of arbitrary slices of one byte array, each in constant time.

    The powers of the base are kept for later arrays, but not beyond ``SLICE_BYTES`` of them, so
    one very long text does not enlarge a worker for good.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        n = len(data)
        if len(self._powers) <= n:
            steps = np.full(n + 1, _BASE, np.uint64)
            steps[0] = 1
            self._powers = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 2**64)
            self._inverses = np.cumprod(steps)
            if n <= SLICE_BYTES:
                SliceHash._powers, SliceHash._inverses = self._powers, self._inverses
        self._sums = np.zeros(n + 1, np.uint64)
        values = (_LOWER_VALUES if fold_case else _BYTE_VALUES)[data]
        np.cumsum(values * self._powers[:n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


#: As SEPARATORS, with the ASCII punctuation added.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SEPARATORS
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 word offsets of the documents."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each document the sorted distinct hashes of its runs of ``size`` words.

    A-Z count as a-z.  A document with fewer words has its whole word sequence as its one
    shingle; a document without words has none.
    """
    starts, ends, bounds = words(data, offsets)
    hashed = SliceHash(data, fold_case=True)(starts, ends)
    runs = np.zeros(max(0, len(hashed) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + hashed[k:len(hashed) - size + 1 + k])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                value = mix(value * np.uint64(5) + hashed[k:k + 1])
            out.append(value)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, weight: str | None = None,
                 limit: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups from rows that arrive sorted by ``key``.

    Groups are gathered until their summed ``weight`` (rows, without one) reaches ``limit``.
    """
    held: list[pa.RecordBatch] = []
    load = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        values = keys.to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.concatenate(([bool(held) and keys[0].as_py() != held[-1].column(key)[-1].as_py()],
                                              values[1:] != values[:-1])))
        sizes = np.ones(len(values)) if weight is None else batch.column(weight).to_numpy(zero_copy_only=False)
        sums = np.concatenate(([0], np.cumsum(sizes)))
        start = 0
        for cut in cuts.tolist():
            if load + sums[cut] - sums[start] >= limit:
                if cut > start:
                    held.append(batch.slice(start, cut - start))
                if held:
                    yield pa.Table.from_batches(held).combine_chunks()
                held, load, start = [], 0, cut
        held.append(batch.slice(start))
        load += sums[-1] - sums[start]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
