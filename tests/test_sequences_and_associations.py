"""Consecutive rows of hot groups, word-emotion associations and segments, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from affectflow.operators.associations import token_class_associations
from affectflow.operators.metrics import segment_metrics


def test_token_class_associations_equal_plain_counts(spark):
    rng = random.Random(6)
    docs = [([rng.choice("abcdefg") for _ in range(rng.randrange(6))], rng.choice(["joy", "fear", "neutral", None]))
            for _ in range(300)] + [(None, "joy"), (["a", None, "a"], "fear")]
    df = spark.createDataFrame(docs, "tokens array<string>, label string")
    kept = [(set(t or []) - {None}, c) for t, c in docs if c]
    n, classes = len(kept), Counter(c for _, c in kept)
    tokens = Counter(t for ts, _ in kept for t in ts)
    joint = Counter((t, c) for ts, c in kept for t in ts)
    expected = {(t, c): (tokens[t], classes[c], k, math.log(k * n / (tokens[t] * classes[c])))
                for (t, c), k in joint.items() if tokens[t] >= 70}
    got = {(r["token"], r["class"]): tuple(r)[2:] for r in token_class_associations(df, "tokens", "label", 70).collect()}
    assert got.keys() == expected.keys() and 0 < len({t for t, _ in got}) < 7
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_segments_keep_null_values_apart_from_unused_dimensions(spark):
    rows = [("m", "a", "a", "x", None), ("m", "a", "b", None, None), ("m", "b", "b", "x", "p"), ("n", "a", "b", "y", "p")]
    df = spark.createDataFrame(rows, "model string, label string, prediction string, size string, place string")
    got = {(r["model"], r["dimension"], r["value"]): (r["rows"], r["accuracy"], round(r["accuracy_gap"], 6))
           for r in segment_metrics(df, ["model"], ["size", "place"]).collect()}
    assert got == {("m", "size", "x"): (2, 1.0, round(1 / 3, 6)), ("m", "size", None): (1, 0.0, round(-2 / 3, 6)),
                   ("m", "place", None): (2, 0.5, round(-1 / 6, 6)), ("m", "place", "p"): (1, 1.0, round(1 / 3, 6)),
                   ("n", "size", "y"): (1, 0.0, 0.0), ("n", "place", "p"): (1, 0.0, 0.0)}
