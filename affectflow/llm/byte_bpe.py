"""Byte-level BPE encoding and decoding of whole texts, with vectorised pre-tokenisation.

Text is split where the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|
\\s+(?!\\S)|\\s+`` would split it, but without running a pattern: every character becomes a class,
every class a function on the eight states of a small automaton, and a scan composes these
functions, which is associative, over many rows of characters at once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import itertools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.llm.textarrays import SLICE_BYTES, slices

# Character classes: letter, number, other, space or white space before a visible character,
# other white space, apostrophe before one or two letters of a contraction.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_BLANK, BLANK, SHORT, LONG = range(8)
# States after a character: the next one opens a token, inside a run of letters, numbers,
# others or blanks, after a space that may join the next run, one or two letters still owed.
OPEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, OWES_ONE, OWES_TWO = range(8)

_AFTER = np.array([IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, OPEN, IN_BLANKS, OWES_ONE, OWES_TWO], np.uint8)
_JOINS = {(IN_LETTERS, LETTER), (JOINING, LETTER), (IN_NUMBERS, NUMBER), (JOINING, NUMBER), (IN_BLANKS, BLANK),
          *((state, kind) for state in (IN_OTHERS, JOINING) for kind in (OTHER, SHORT, LONG))}
_ROW = 64
# Longer words are merged by a heap of pairs instead of a search through all of them.
_LONG_WORD = 256


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Opens a token? by state and class; function of each class; composition table; values."""
    opens = np.ones((8, 16), bool)
    steps = np.empty((16, 8), np.uint8)
    for kind, state in itertools.product(range(8), range(8)):
        after = _AFTER[kind]
        if state in (OWES_ONE, OWES_TWO):
            opens[state, kind], after = False, OPEN if state == OWES_ONE else OWES_ONE
        elif (state, kind) in _JOINS:
            opens[state, kind] = False
            after = IN_OTHERS if kind in (SHORT, LONG) else after
        steps[kind, state] = after
        # The first character of a document: as in state OPEN, whatever came before.
        steps[kind + 8, state] = _AFTER[kind]
    found = {tuple(range(8)): 0}
    for row in steps.tolist():
        found.setdefault(tuple(row), len(found))
    generators = list(found)
    pending = list(found)
    while pending:
        f = pending.pop()
        for g in generators:
            h = tuple(g[x] for x in f)
            if h not in found:
                found[h] = len(found)
                pending.append(h)
    values = np.array(list(found), np.uint8)
    table = np.empty((len(found), len(found)), np.uint16)
    for i, f in enumerate(values):
        table[i] = [found[tuple(row)] for row in values[:, f].tolist()]
    return opens, np.array([found[tuple(x)] for x in steps.tolist()], np.uint16), table, values


@functools.cache
def _kinds() -> np.ndarray:
    """The class of every code point, with BLANK for all white space."""
    names = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds = np.full(len(names), OTHER, np.uint8)
    kinds[names == "L"] = LETTER
    kinds[names == "N"] = NUMBER
    kinds[names == "Z"] = BLANK
    kinds[[9, 10, 11, 12, 13, 0x85]] = BLANK
    return kinds


def _scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compositions of all functions up to each place, by a scan over rows of ``_ROW`` places."""
    n = len(functions)
    if n <= _ROW:
        return np.fromiter(itertools.accumulate(functions.tolist(), lambda f, g: table[f, g]), np.uint16, n)
    grid = np.zeros(-(-n // _ROW) * _ROW, np.uint16)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(-1, _ROW).T)
    for k in range(1, _ROW):
        grid[k] = table[grid[k - 1], grid[k]]
    before = _scan(grid[-1], table)[:-1]
    grid[:, 1:] = table[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def token_slices(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of documents joined at ``offsets``."""
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    opens, steps, table, values = _automaton()
    kinds = _kinds()[points]
    first = np.zeros(n + 3, bool)
    first[offsets] = True
    first[n:] = True
    visible = np.zeros(n + 1, bool)
    visible[:n] = kinds != BLANK
    last = (kinds == BLANK) & visible[1:] & ~first[1:n + 1]
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero((points == 39) & ~first[1:n + 1])
    if len(quotes):
        one = points[quotes + 1]
        two = np.where(first[quotes + 2], 0, points[np.minimum(quotes + 2, n - 1)])
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    states = np.empty(n, np.uint8)
    states[0] = OPEN
    states[1:] = values[_scan(steps[kinds + 8 * first[:n].astype(np.uint8)], table), OPEN][:-1]
    return np.flatnonzero(opens[states, kinds] | first[:n])


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings.

    Each distinct pre-token is merged once; up to ``cache_size`` results are remembered, and the
    memory starts anew when it is full.
    """

    def __init__(self, ranks: dict[bytes, int], cache_size: int = 150_000):
        self.ranks = ranks
        self.pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self._cache_size = cache_size
        self._cache: dict[bytes, tuple[int, ...]] = {}

    @classmethod
    @functools.cache
    def load(cls, text: str) -> ByteBpe:
        """From the lines of a rank file: base64 of a byte string, a space and its rank."""
        pairs = (line.split() for line in text.splitlines() if line.strip())
        return cls({base64.b64decode(piece): int(rank) for piece, rank in pairs})

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Join the neighbouring pair of lowest rank, leftmost first, until no pair has a rank."""
        ranks = self.ranks
        if word in ranks:
            return (ranks[word],)
        if len(word) > _LONG_WORD:
            return self._merge_long(word)
        parts = [word[i:i + 1] for i in range(len(word))]
        none = len(ranks) + 256
        pairs = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
        while pairs and (least := min(pairs)) != none:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            pairs.pop(i)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return tuple(ranks[p] for p in parts)

    def _merge_long(self, word: bytes) -> tuple[int, ...]:
        """The same joins in n log n time: the pairs wait in a heap, the parts are linked by their ends."""
        ranks, n = self.ranks, len(word)
        ends = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            # A part that was joined to the one before it has no end; a pair may have grown since.
            if not middle or middle == n or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                if (rank := ranks.get(word[start:ends[end]])) is not None:
                    heapq.heappush(pairs, (rank, start, ends[end]))
            if start and (rank := ranks.get(word[before[start]:end])) is not None:
                heapq.heappush(pairs, (rank, before[start], end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[word[start:ends[start]]])
            start = ends[start]
        return tuple(ids)

    def encode_batch(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The token ids of each text; null has none."""
        texts = [t or "" for t in texts]
        joined = "".join(texts)
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = token_slices(points, offsets)
        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.concatenate(([0], np.cumsum(widths)))[np.append(starts, len(points))].tolist()
        data, cache = joined.encode(), self._cache
        bounds = np.searchsorted(starts, offsets).tolist()
        for a, b in zip(bounds, bounds[1:]):
            ids: list[int] = []
            for i in range(a, b):
                word = data[places[i]:places[i + 1]]
                found = cache.get(word)
                if found is None:
                    if len(cache) >= self._cache_size:
                        cache.clear()
                    found = cache[word] = self.merge(word)
                ids += found
            yield ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def read_ranks(spark, path: str) -> str:
    """The text of a rank file in any store that Spark reads."""
    return spark.read.format("binaryFile").load(path).first()["content"].decode("ascii")


def encode_documents(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``ids_sha256``, ``decoded_sha256`` and ``n_tokens``.

    ``ranks`` is the text of a rank file.  Whole texts are encoded; a null text is encoded as an
    empty one.  ``ids_sha256`` digests the decimal ids joined by spaces, ``decoded_sha256`` the
    bytes that the ids decode to.  Columns of ``docs`` with these names are replaced.
    """
    new = ["n_tokens", "token_ids", "ids_sha256", "decoded_sha256"]
    kept = docs.select([c for c in docs.columns if c not in new])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.load(shared.value)
        digits = [str(i) for i in range(len(bpe.pieces))]
        # The code-point arrays of a slice take about 80 bytes a character.
        for batch in slices(batches, text_col, SLICE_BYTES // 2):
            rows = []
            for ids in bpe.encode_batch(batch.column(text_col).to_pylist()):
                written = " ".join([digits[i] for i in ids]).encode()
                rows.append((len(ids), np.array(ids, np.int32), hashlib.sha256(written).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            counts, ids, first, second = zip(*rows)
            bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                 pa.array(first), pa.array(second)], [*batch.schema.names, *new])

    schema = kept.select("*", F.lit(0).cast("long").alias(new[0]), F.array(F.lit(0)).alias(new[1]),
                         F.lit("").alias(new[2]), F.lit("").alias(new[3])).schema
    return kept.mapInArrow(encode, schema)
