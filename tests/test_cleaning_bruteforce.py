"""Text jobs against a plain-Python version of the same rules, over every post."""

from __future__ import annotations

import re
import unicodedata

import pytest
import regex

from affectflow.operators.posts import latest_revision
from affectflow.plans import text_jobs
from affectflow.sources import tables

EMOJI = re.compile("[\U0001F600-\U0001F64F\U0001F300-\U0001F5FF\U0001F680-\U0001F6FF"
                   "\U0001F1E0-\U0001F1FF]+")
TOKEN = regex.compile(r"[\p{L}\p{N}\p{M}_]+|[^\p{L}\p{N}\p{M}_\s]")


def normalize(t):
    return unicodedata.normalize("NFKC", (t or "").lower().strip())


def noise(s, emojis=False):
    s = re.sub(r"(?:http|www\.)\S+", "", s)
    s = re.sub(r"<[^>\n]*>", "", s)
    if emojis:
        s = EMOJI.sub("", s)
    return re.sub(r"[^a-zA-Z]+", " ", s).strip(" ")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    import os
    return os.path.join(data_root(), request.param)


def raw_texts(spark, folder):
    posts = latest_revision(tables.read_posts(spark, folder)).select("post_id", "text")
    return {r["post_id"]: r["text"] for r in posts.collect()}


def test_normalize_and_noise(spark, folder):
    texts = raw_texts(spark, folder)
    norm = {r["post_id"]: r["normalized"] for r in text_jobs.normalize_text(spark, folder).collect()}
    noisy = {r["post_id"]: r for r in text_jobs.remove_noise(spark, folder).collect()}
    for pid, t in texts.items():
        n = normalize(t)
        assert norm[pid] == n, pid
        assert noisy[pid]["cleaned"] == noise(n), pid
        assert noisy[pid]["cleaned_no_emoji"] == noise(n, True), pid


def test_tokens(spark, folder):
    texts = raw_texts(spark, folder)
    got = {r["post_id"]: r["tokens"] for r in text_jobs.tokenize_posts(spark, folder).collect()}
    for pid, t in texts.items():
        assert got[pid] == TOKEN.findall((t or "").strip()), pid


def python_tokens(spark, folder):
    lemmas = {}
    for r in tables.read_lemma_forms(spark, folder).collect():
        if r["word"] is not None:
            lemmas[r["word"]] = min(lemmas.get(r["word"], r["lemma"]), r["lemma"])
    stops = {r["word"] for r in tables.read_stop_words(spark, folder).collect()}
    out = {}
    for pid, t in raw_texts(spark, folder).items():
        c = noise(normalize(t))
        toks = [lemmas.get(w, w) for w in c.split(" ")] if c else []
        out[pid] = (toks, [w for w in toks if w not in stops])
    return out


def test_preprocess_tokens(spark, folder):
    want = python_tokens(spark, folder)
    for r in text_jobs.preprocess_tokens(spark, folder).collect():
        assert (r["tokens_keep_stop"], r["tokens"]) == want[r["post_id"]], r["post_id"]


def test_tfidf_vocabulary_and_idf(spark, folder):
    import math
    from collections import Counter
    from affectflow.plans import feature_jobs
    term = regex.compile(r"[\p{L}\p{N}_]{2,}")
    docs = [" ".join(toks) for _, toks in python_tokens(spark, folder).values()]
    dfc, total = Counter(), Counter()
    for d in docs:
        uni = term.findall(d.lower())
        terms = uni + [f"{a} {b}" for a, b in zip(uni, uni[1:])]
        total.update(terms)
        dfc.update(set(terms))
    n = len(docs)
    kept = [t for t in dfc if 5 <= dfc[t] <= 0.85 * n]
    top = sorted(sorted(kept), key=lambda t: -total[t])[:5000]
    want = {t: (i, dfc[t], math.log((1 + n) / (1 + dfc[t])) + 1) for i, t in enumerate(sorted(top))}
    got = {r["term"]: (r["term_index"], r["df"], r["idf"])
           for r in feature_jobs.idf_weights(spark, folder).collect()}
    assert set(got) == set(want)
    for t, (i, d, idf) in want.items():
        assert got[t][:2] == (i, d) and got[t][2] == pytest.approx(idf, abs=1e-12)
