"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Suffixes are classified as smaller or larger than their successor.  The leftmost smaller ones are
sorted by their substrings and, while some of these are equal, by the recursively doubled runs of
their names; all other suffixes are then induced from them.  Induction walks over the buckets of first symbols
and moves whole runs of a bucket at once instead of single suffixes.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  The last symbol must be 0 and the only 0."""
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int64)
    rising = np.zeros(n, bool)
    change = np.flatnonzero(symbols[:-1] != symbols[1:])
    following = change[np.searchsorted(change, np.arange(n - 1))]
    rising[:-1] = symbols[following] < symbols[following + 1]
    rising[-1] = True
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    ends = np.cumsum(np.bincount(symbols))
    order = _induced(symbols, rising, ends, leftmost)
    place = np.full(n, -1)
    place[leftmost] = np.arange(len(leftmost))
    chosen = order[place[order] >= 0]
    names = np.empty(len(leftmost), np.int64)
    names[place[chosen]] = np.cumsum(np.concatenate(([False], _differ(symbols, leftmost, place, chosen))))
    if names.max() + 1 == len(names):
        ranked = leftmost[np.argsort(names)]
    else:
        ranked = leftmost[_order_of_names(names)]
    return _induced(symbols, rising, ends, ranked)


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a string of names.

    Each round of the recursion names runs twice as long as the last one by the names of their
    two halves, and sorts only the runs that are still equal to others.
    """
    n = len(names)
    order = np.argsort(names, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    fresh = np.concatenate(([True], names[order[1:]] != names[order[:-1]]))
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) + 1
    open_places = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
    width = 1
    while len(open_places):
        runs = order[open_places]
        first, second = rank[runs], rank[np.minimum(runs + width, n)]
        turn = np.argsort(first * (n + 1) + second, kind="stable")
        runs, first, second = runs[turn], first[turn], second[turn]
        order[open_places] = runs
        fresh = np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        rank[runs] = np.maximum.accumulate(np.where(fresh, open_places, 0)) + 1
        open_places = open_places[~fresh | ~np.append(fresh[1:], True)]
        width *= 2
    return order


def _differ(symbols: np.ndarray, leftmost: np.ndarray, place: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Whether each leftmost-smaller substring differs from the one sorted before it."""
    lengths = np.diff(leftmost, append=len(symbols) - 1) + 1
    a, b = chosen[:-1], chosen[1:]
    size_a, size_b = lengths[place[a]], lengths[place[b]]
    differ = size_a != size_b
    active = np.flatnonzero(~differ)
    k = 0
    while len(active):
        unequal = symbols[a[active] + k] != symbols[b[active] + k]
        differ[active[unequal]] = True
        k += 1
        active = active[~unequal & (size_a[active] > k)]
    return differ


def _induced(symbols: np.ndarray, rising: np.ndarray, ends: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes, induced from the leftmost smaller ones in the order given."""
    order = np.full(len(symbols), -1, np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    seeds = leftmost[np.argsort(symbols[leftmost], kind="stable")]
    bounds = np.searchsorted(symbols[seeds], np.arange(len(ends) + 1))

    def push(sources: np.ndarray, want: bool, heads: np.ndarray, step: int) -> None:
        found = sources[sources > 0] - 1
        found = found[rising[found] == want]
        if not len(found):
            return
        keys = symbols[found]
        if len(found) > 1:
            turn = np.argsort(keys, kind="stable")
            found, keys = found[turn], keys[turn]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(first, append=len(keys))
        rank = np.arange(len(keys)) - np.repeat(first, sizes)
        order[heads[keys] + step * rank] = found
        heads[keys[first]] += step * sizes

    heads = starts.copy()
    for c in range(len(ends)):
        done = starts[c]
        while done < heads[c]:
            now, done = done, heads[c]
            push(order[now:done], False, heads, 1)
        if bounds[c] < bounds[c + 1]:
            push(seeds[bounds[c]:bounds[c + 1]], False, heads, 1)
    larger = heads.copy()
    heads = ends - 1
    order[0] = len(symbols) - 1
    for c in range(len(ends) - 1, -1, -1):
        done = ends[c] - 1
        while done > heads[c]:
            now, done = done, heads[c]
            push(order[done + 1:now + 1][::-1], True, heads, -1)
        if starts[c] < larger[c]:
            push(order[starts[c]:larger[c]][::-1], True, heads, -1)
    order[0] = len(symbols) - 1
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order`` the length it shares with the one before it.

    Lengths are found in text order: where both suffixes follow the same symbol, the shared prefix
    is one shorter than at the place before, so only the other places compare symbols.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (symbols[:-1] != symbols[before[1:] - 1])
    fresh = np.flatnonzero(fresh & (before >= 0))
    padded = np.concatenate((symbols.astype(np.uint64), np.zeros(4, np.uint64)))
    packed = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
    length = np.zeros(n, np.int64)
    a, b, k, active = fresh, before[fresh], 0, np.arange(len(fresh))
    found = np.zeros(len(fresh), np.int64)
    while len(active):
        active = active[packed[np.minimum(a[active] + k, n)] == packed[np.minimum(b[active] + k, n)]]
        k += 4
        found[active] = k
    for _ in range(4):
        at_a, at_b = np.minimum(a + found, n), np.minimum(b + found, n)
        found += padded[at_a] == padded[at_b]
    length[fresh] = found
    last = np.zeros(n, np.int64)
    last[fresh] = fresh
    last = np.maximum.accumulate(last)
    shared = np.maximum(length[last] - (np.arange(n) - last), 0)
    shared[before < 0] = 0
    return shared[order]
