"""Groups spelling variants: words of a corpus that differ by one letter, led by the frequent form.

One edit changes the letter counts of a word in at most two places by one each.  Words of one
length are therefore kept in k-d trees over their letter counts, and a word searches the trees of
its own length and of the next one.  Boxes that lack more letters, or hold more, than one edit can
explain are pruned; the order of the letters is verified for what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.llm.staging import staged
from affectflow.llm.textarrays import utf8, whole_groups

# Letters of the words that one task holds as a tree at once, about.
CELL_LETTERS = 1 << 18
# Words sampled to place the cuts between cells; they decide balance, never results.
SAMPLE = 1 << 16
# Candidate pairs are verified in blocks of about this many.
BLOCK = 1 << 19

_PLACES = np.full(256, 0, np.int64)
_PLACES[97:123] = np.arange(26)
_PLACES[0xC0:] = np.arange(26, 90)
DIMENSIONS = 90


def letters(column: pa.Array, length: int) -> np.ndarray:
    """One row of code points (all below 256) for each word of a column of equally long words."""
    data, _ = utf8(column)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[first]
    wide = codes >= 0xC0
    codes[wide] = (codes[wide] & 3) << 6 | data[first[wide] + 1] & 63
    return codes.reshape(-1, length)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word; counts above 255 stay there, which never parts close words."""
    places = np.arange(len(words))[:, None] * DIMENSIONS + _PLACES[words]
    counts = np.bincount(places.ravel(), minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, DIMENSIONS)


@cache
def _gap(low: int, high: int) -> np.ndarray:
    """For each count, the letters that a box from ``low`` to ``high`` has more, and 4 times those it has fewer."""
    counts = np.arange(256)
    return (np.clip(low - counts, 0, 2) + 4 * np.clip(counts - high, 0, 2)).astype(np.int8)


class CountTree:
    """A k-d tree over letter counts; its leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grown(points, np.arange(len(points)), leaf_size)

    def _grown(self, points: np.ndarray, rows: np.ndarray, leaf_size: int):
        if len(rows) > leaf_size:
            part = points[rows[::max(1, len(rows) // 256)]]
            place = int(part.var(axis=0).argmax())
            values = points[rows, place]
            middle = int(np.median(values))
            cut = min((middle - 1, middle), key=lambda c: abs(2 * np.count_nonzero(values <= c) - len(values)))
            below = values <= cut
            if 0 < np.count_nonzero(below) < len(rows):
                return (place, cut, self._grown(points, rows[below], leaf_size), self._grown(points, rows[~below], leaf_size))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def reached(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves whose box holds a place with at most ``more`` additional and ``fewer`` missing letters
        (each 0 or 1), with the rows of ``points`` that reach it."""
        # Two bits count the additional letters of the box so far, the next two the missing ones.
        over = (0b0011, 0b0010)[more] | (0b1100, 0b1000)[fewer]
        columns = np.ascontiguousarray(points.T)
        todo = [(self._root, np.arange(len(points)), np.zeros(len(points), np.int8), {})]
        while todo:
            node, rows, distance, box = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            place, cut, left, right = node
            low, high = box.get(place, (0, 255))
            own = columns[place][rows]
            for child, low_, high_ in ((left, low, cut), (right, cut + 1, high)):
                farther = distance + (_gap(low_, high_) - _gap(low, high))[own]
                near = np.flatnonzero((farther & over) == 0)
                todo.append((child, rows[near], farther[near], {**box, place: (low_, high_)}))


def first_letters(words: np.ndarray) -> np.ndarray:
    """The first eight letters of each word, one in each byte of a number; the first is the lowest."""
    out = np.zeros((len(words), 8), np.uint8)
    out[:, :min(8, words.shape[1])] = words[:, :8]
    return out.view("<u8").ravel()


def unequal_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number 1 in each byte in which two numbers differ."""
    x = a ^ b
    for k in (4, 2, 1):
        x |= x >> np.uint64(k)
    return x & np.uint64(0x0101010101010101)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether equally long words differ in exactly one letter."""
    return np.count_nonzero(a != b, axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether dropping one letter of ``long`` gives ``short``."""
    front = np.cumprod(short == long[:, :-1], axis=1, dtype=np.int8).sum(axis=1)
    back = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1)
    return front + back >= short.shape[1]


def near_pairs(tree: CountTree, words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` and of ``words`` (those of ``tree``) that are one edit apart.  The others
    are as long as the words, or one letter shorter."""
    shorter = others.shape[1] < words.shape[1]
    own, front, shifted = first_letters(others), first_letters(words), first_letters(words[:, 1:])
    used = np.uint64((1 << 8 * min(8, others.shape[1])) - 1)
    found, held, size = [], [], 0

    def verified() -> None:
        a, b = (np.concatenate(x) for x in zip(*held))
        held.clear()
        apart = unequal_letters(own[a], front[b])
        if shorter:
            # From the first unequal letter on, the longer word must continue one letter later.
            after = ~((apart & -apart) - np.uint64(1))
            likely = (own[a] ^ shifted[b]) & after & used == 0
        else:
            likely = np.bitwise_count(apart) <= 1
        a, b = a[likely], b[likely]
        rows = max(1, 8 * BLOCK // words.shape[1])
        for start in range(0, len(a), rows):
            x, y = a[start:start + rows], b[start:start + rows]
            good = (one_inserted if shorter else one_replaced)(others[x], words[y])
            found.append((x[good], y[good]))

    for leaf, rows in tree.reached(letter_counts(others), 1, 0 if shorter else 1):
        members = tree.leaves[leaf]
        step = max(1, BLOCK // len(members))
        for start in range(0, len(rows), step):
            part = rows[start:start + step]
            held.append((np.repeat(part, len(members)), np.tile(members, len(part))))
            size += len(part) * len(members)
            if size >= BLOCK:
                verified()
                size = 0
    if held:
        verified()
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(words: pa.Array, ends: np.ndarray, near: pa.Array, near_n: np.ndarray, partners: np.ndarray) -> pa.RecordBatch:
    """For each word with partners: their number and the most frequent one, the first in order among equals."""
    order = np.lexsort((partners, -near_n[partners], ends))
    ends, partners = ends[order], partners[order]
    first = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
    counts = np.diff(np.append(first, len(ends)))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(ends[first])), pa.array(counts), near.take(pa.array(partners[first])),
         pa.array(near_n[partners[first]])], ["word", "n_near", "form", "form_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each cell; rows arrive by cell, and by word within it."""
    for cell in whole_groups(batches, "cell"):
        size = cell.column("length").to_numpy()
        home = cell.column("home").to_numpy()
        if not home.any():
            continue
        length = int(size[home][0])
        column, n = cell.column("word").combine_chunks(), cell.column("n").to_numpy()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        part = lambda rows: (column.filter(pa.array(rows)), n[rows])
        words, n_words = part(home)
        codes = letters(words, length)
        tree = CountTree(letter_counts(codes), 32)
        for shorter in (False, True):
            others, n_others = part((size < length) if shorter else (size == length))
            if not len(others):
                continue
            a, b = near_pairs(tree, codes, letters(others, length - shorter))
            if len(a):
                yield _best(others, a, words, n_words, b)
                if shorter:
                    yield _best(words, b, others, n_others, a)


def _routed(words: DataFrame) -> DataFrame:
    """Every word in its own cell and in those that can hold words one edit away: cell, home, length, word, n."""
    total = words.count()
    share = min(1.0, SAMPLE / max(1, total))
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").limit(2 * SAMPLE)
    by_length: dict[int, list[str]] = {}
    for row in picked.collect():
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    trees = {k: CountTree(letter_counts(letters(pa.array(v), k)), max(1, int(CELL_LETTERS * share / k)))
             for k, v in by_length.items()}
    alone = CountTree(np.zeros((1, DIMENSIONS), np.uint8), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy()
            for length in np.unique(size).tolist():
                part = batch.filter(pa.array(size == length))
                points = letter_counts(letters(part.column("word"), length))
                own = np.zeros(len(points), np.int64)
                tree = trees.get(length, alone)
                for cell, rows in tree.reached(points, 0, 0):
                    own[rows] = cell
                for target, fewer in ((length, 1), (length + 1, 0)):
                    for cell, rows in trees.get(target, alone).reached(points, 1, fewer):
                        home = own[rows] == cell if target == length else np.zeros(len(rows), bool)
                        sent = part.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), target << 32 | cell)), pa.array(home), *sent.columns],
                            ["cell", "home", "length", "word", "n"])

    return words.select("length", "word", "n").mapInArrow(route, "cell long, home boolean, length int, word string, n long")


def corpus_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_n: int = 2) -> DataFrame:
    """``word, n`` for the maximal runs of Latin letters (up to U+00FF) in whole texts, A-Z as a-z."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}"), F.lit(0))
    spelt = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return spelt.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_n)


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_n: int = 2,
                      factor: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the corpus.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  The
    ``form`` of a word is its most frequent near word (the first in code-point order among equals)
    if that is at least ``factor`` times as frequent, else null; ``root`` follows the forms to the
    last one.  Null and empty texts have no words; repeated rows count again; a corpus without
    words gives an empty result.
    """
    words = staged(corpus_words(docs, text_col, least_letters, least_n).withColumn("length", F.length("word")), "words")
    found = (_routed(words).repartition("cell").sortWithinPartitions("cell", "word")
             .mapInArrow(_near_words, "word string, n_near long, form string, form_n long"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    leads = -F.col("best.less") >= factor * F.col("n")
    variants = staged(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "variants")
    return variants.join(_roots(variants), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(variants: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form.  Each round doubles the steps that a word has taken."""
    steps = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(steps.join(ahead, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps
