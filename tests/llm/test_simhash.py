"""SimHash fingerprints and their groups against plain loops over small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from affectflow.llm import simhash
from affectflow.llm.simhash import close_documents, close_links, fingerprint


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_roots(values: list[int], radius: int = 2) -> dict[int, int]:
    root = {v: v for v in values}
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root.update({k: low for k, r in root.items() if r == high})
    return root


ODD = ["", None, " \t\n", "one", "ONE", "one two", "É é\xa0x ÀB", "a\x1cb c d e", "x " * 20000]


@pytest.mark.parametrize("text", ODD + ["The cat sat on the mat, the cat sat on the mat."])
def test_fingerprint_equals_a_loop(text):
    assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") * 3 for _ in range(400)]
    texts = ODD + [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 400, 20)] + ["one"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one", "clash"), (5, "one two", "clash")]
    got = close_documents(spark.createDataFrame(rows, "doc_id long, text string, id string")).collect()
    marks = {t: plain_fingerprint(t) for _, t, _ in rows}
    root = plain_roots(list(marks.values()))
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[root[marks[t]]] = min(i, least.get(root[marks[t]], i))
    expected = sorted(((i, marks[t], least[root[marks[t]]]) for i, t, _ in rows), key=repr)
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in got), key=repr) == expected
    assert close_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_in_blocks_connect_what_all_pairs_connect(spark):
    """Chains of close fingerprints in one population count, cut into many small blocks."""
    rng = random.Random(4)
    values = {0xFFFF, 0, 2**64 - 1, 2**63}
    for _ in range(30):
        v = rng.getrandbits(64)
        for _ in range(12):
            values.add(v)
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = plain_roots(sorted(values))
    for rows in (2, simhash.TILE_ROWS):
        groups = {v: {v} for v in values}
        for r in close_links(df, 2, rows).collect():
            a, b = r["a"] % 2**64, r["b"] % 2**64
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for v in groups[a]:
                    groups[v] = groups[a]
        assert {v: min(g) for v, g in groups.items()} == expected
