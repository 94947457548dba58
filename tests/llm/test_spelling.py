"""Spelling variants against plain loops over small corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from affectflow.llm import spelling
from affectflow.llm.spelling import CountTree, letter_counts, letters, near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts: list[str | None]) -> dict:
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= 2 and len(w) >= 7}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def test_variants_equal_plain_loops(spark, monkeypatch):
    rng = random.Random(8)
    stems = ["straßen", "maladies", "aaaaaaab", "aaaaaaba", "ÀÉÿ×÷þaaa", "possible", "abcdefghijklmnop"]
    words = []
    for stem in stems:
        words += [stem] * 150
        for _ in range(40):
            w = list(stem)
            for _ in range(rng.choice([1, 1, 2])):
                i = rng.randrange(len(w))
                w[i:i + rng.choice([0, 1])] = rng.choice(["", "a", "é", "x"])
            words += ["".join(w)] * rng.choice([1, 2, 3, 14])
    words += ["q" * 300] * 2 + ["q" * 301] * 30 + ["SHORT", "short", "Possible"]
    words += ["possible"] * 150 + ["possiblex"] * 25 + ["possiblexz"] * 2
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) + "." for i in range(0, len(words), 50)] + [None, "", "1234567 Āā", "x1y"]
    texts += texts[:2]
    df = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    expected = plain_variants(texts)
    assert any(v[0] and v[0] != v[1] for v in expected.values())
    for cell in (spelling.CELL_LETTERS, 60):
        monkeypatch.setattr(spelling, "CELL_LETTERS", cell)
        assert {r[0]: tuple(r)[1:] for r in spelling_variants(df).collect()} == expected
    assert spelling_variants(df.where("text = ''")).count() == 0


def test_tree_search_finds_every_near_pair():
    rng = np.random.default_rng(9)
    draw = lambda n, k: sorted({"".join(rng.choice(list("abcdé"), k)) for _ in range(n)})
    long, same, short = draw(700, 9), draw(700, 9), draw(700, 8)
    codes = letters(pa.array(long), 9)
    tree = CountTree(letter_counts(codes), 5)
    for others in (same, short):
        a, b = near_pairs(tree, codes, letters(pa.array(others), len(others[0])))
        found = {(others[i], long[j]) for i, j in zip(a, b)}
        assert len(found) == len(a) and found == {(x, y) for x in others for y in long if one_edit(x, y)}
