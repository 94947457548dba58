"""Conversation repair against an exhaustive search over all edits.  The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from affectflow.llm import conversations as cv


def cheapest(codes: str) -> tuple[int, str]:
    """The least (cost, edits) by trying all edits in order of cost."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, edits, i, last = heapq.heappop(todo)
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in after[last]:
            if role != "s":
                heapq.heappush(todo, (cost + 2, edits + "I", i, role))
            if i < len(codes) and codes[i] != "x":
                if codes[i].lower() == role:
                    heapq.heappush(todo, (cost + codes[i].isupper(), edits + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(todo, (cost + 2 + codes[i].isupper(), edits + "R", i + 1, role))
        if i < len(codes):
            heapq.heappush(todo, (cost + 3, edits + "D", i + 1, last))


def best(found: dict) -> tuple[int, str]:
    return min(found[k] for k in ("--", "-a") if k in found)


def test_alignment_equals_exhaustive_search():
    for n in range(6):
        for codes in map("".join, itertools.product("xsuaSAo", repeat=n)):
            assert best(cv.aligned(codes)) == cheapest(codes), codes


def test_joined_segments_equal_the_whole():
    rng = random.Random(2)
    for _ in range(300):
        codes = "".join(rng.choice("xsuauauaSUAo") for _ in range(rng.randrange(1, 40)))
        cuts = sorted(rng.choices(range(len(codes) + 1), k=3))
        parts = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)]) if a < b]
        assert best(cv.joined([cv.aligned(p) for p in parts])) == best(cv.aligned(codes)) == cheapest(codes), codes


def plain_report(rows: list[tuple]) -> tuple:
    """Faults and repair of one conversation by plain loops."""
    rows = sorted(rows, key=lambda r: [(v is not None, v) for v in r])
    seen, codes, count = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        core = re.sub(r"[\x20\x09-\x0D]+", "", text or "")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        code = (role or " ")[:1] if (role or " ")[:1] in ("s", "u", "a") else "o"
        codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
        if fault:
            count[fault] += 1
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest(codes)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *count.values(), illegal, cost, audit, lines


@pytest.mark.parametrize("segment", [3, cv.SEGMENT])
def test_report_equals_plain_loops(spark, monkeypatch, segment):
    monkeypatch.setattr(cv, "SEGMENT", segment)
    rng = random.Random(7)
    texts = ["Yes.", "No! ", "cut off", "", " \n", None, "Line\nbreak?", "é."] + [f"Number {i}." for i in range(60)]
    rows = []
    for conv in [1, 2, 3, 4, None]:
        for i in range(100 if conv == 1 else rng.randrange(1, 9)):
            role = ["user", "assistant"][i % 2] if rng.random() < .8 else rng.choice(["system", "user", None, "tool"])
            rows += [(conv, rng.choice([i, i, i, i + 1, None]), role, rng.choice(texts), "clash")] * rng.choice([1, 1, 1, 2])
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    ids = spark.createDataFrame([(c,) for c in [1, 1, 2, 3, 4, 5, None]], "conv_id long")
    expected = {c: plain_report([r[1:4] for r in rows if r[0] == c]) for c in [1, 2, 3, 4, None]}
    expected[5] = (0, 0, 0, 0, 0, 0, "", [])
    got = {r[0]: tuple(r)[1:] for r in cv.repair_report(df, ids).collect()}
    assert got == {c: (*e[:-1], hashlib.sha256("\n".join(e[-1]).encode()).hexdigest()) for c, e in expected.items()}
    if segment == cv.SEGMENT == 3:
        ordered = cv.ordered_turns(df)
        turns = cv.repaired_turns(ordered, cv.conversation_audits(ordered)).collect()
        for conv, e in expected.items():
            mine = sorted((r["turn"], f"{r['role']}:{r['text']}") for r in turns if r["conv"]["id"] == conv)
            assert mine == list(enumerate(e[-1]))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cv.repair_report(none, none.select("conv_id")).count() == 0
