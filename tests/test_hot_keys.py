"""Hot keys: one key, class or word carries a third or more of all rows.

Each operator is compared with a plain-Python version on rows the test builds,
so results stay whole and exact when the data is heavily skewed.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from affectflow.constants import LEXICON_CATEGORIES
from affectflow.operators.lexicon import emotion_counts
from affectflow.operators.posts import latest_revision
from affectflow.operators.splits import DEFAULT_SEED, stratified_split


def test_latest_revision_with_one_hot_post(spark):
    rng = random.Random(7)
    rows = []
    # Post 1 holds about half the rows: many revisions, each delivered several times.
    for rev in range(400):
        rows += [(1, rev, f"hot {rev}")] * 3
    for pid in range(2, 600):
        for rev in range(rng.randint(1, 3)):
            rows += [(pid, rev, f"p{pid} r{rev}")] * rng.randint(1, 2)
    rows.append((600, 0, None))
    df = spark.createDataFrame(rows, "post_id bigint, revision int, text string").repartition(8)
    got = {r["post_id"]: (r["revision"], r["text"]) for r in latest_revision(df).collect()}
    want = {}
    for pid, rev, text in rows:
        if pid not in want or rev > want[pid][0]:
            want[pid] = (rev, text)
    assert got == want


def _quotas(sizes: dict[str, int], share: float) -> dict[str, int]:
    n = sum(sizes.values())
    t = math.ceil(share * n)
    base = {c: t * k // n for c, k in sizes.items()}
    extra = t - sum(base.values())
    order = sorted(sizes, key=lambda c: (-((t * sizes[c]) % n), c))
    return {c: base[c] + (1 if i < extra else 0) for i, c in enumerate(order)}


def test_stratified_split_with_a_dominant_class(spark):
    rng = random.Random(11)
    labels = ["joy"] * 2000 + [rng.choice(["anger", "fear", "sadness", "trust"]) for _ in range(1500)]
    labels += ["disgust", "disgust"]
    rows = list(enumerate(labels))
    df = spark.createDataFrame(rows, "post_id bigint, label string").repartition(8)
    got = {r["post_id"]: r["split"] for r in stratified_split(df, "label", "post_id").collect()}

    sizes = Counter(labels)
    quotas = _quotas(sizes, 0.2)
    want = {}
    for cls in sizes:
        members = [pid for pid, lab in rows if lab == cls]
        ranked = sorted(members, key=lambda p: (
            hashlib.md5(f"{DEFAULT_SEED}:{p}".encode()).hexdigest(), p))
        for i, pid in enumerate(ranked):
            want[pid] = "test" if i < quotas[cls] else "train"
    assert got == want


def test_emotion_counts_with_a_hot_word(spark):
    # A tiny lexicon; "good" is both joy and trust and appears in most posts.
    lex = spark.createDataFrame(
        [("good", "joy"), ("good", "trust"), ("awful", "disgust"), ("awful", "anger"),
         ("storm", "fear")], "word string, category string")
    rng = random.Random(3)
    vocab = ["good"] * 6 + ["awful", "storm", "plain", "words"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(800)]
    texts += [None, "", "GOOD, good... Good!"]
    df = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, text string").repartition(8)
    got = {r["post_id"]: tuple(r[c] for c in LEXICON_CATEGORIES)
           for r in emotion_counts(df, lex).collect()}

    cats = {"good": ["joy", "trust"], "awful": ["disgust", "anger"], "storm": ["fear"]}
    want = {}
    for pid, text in enumerate(texts):
        # Matching keeps case: only the lower-case "good" is a lexicon word.
        words = (text or "").replace(",", " ").replace(".", " ").replace("!", " ").split()
        c = Counter(cat for w in words for cat in cats.get(w, []))
        want[pid] = tuple(c.get(cat, 0) for cat in LEXICON_CATEGORIES)
    assert got == want
    assert df.where(F.col("text").contains("good")).count() > len(texts) // 3
