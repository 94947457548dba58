"""Dictionary lookups inside rows: no shuffle, and the results of a join with the same dictionary."""

from __future__ import annotations

import pytest

from affectflow.operators import cleaning, features, lexicon

DOCS = [(1, ["aa", "bb", "aa", "zz"]), (2, []), (3, None), (4, ["zz", None]), (5, ["bb"])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "id long, tokens array<string>")


def both_ways(monkeypatch, module, call):
    """The rows found inside the documents, which are not shuffled, and those of the way for large dictionaries."""
    inside = call()
    assert "Exchange" not in inside._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(module, "is_small", lambda df: False)
    rows = [sorted(df.collect(), key=lambda r: r["id"]) for df in (inside, call())]
    assert rows[0] == rows[1]
    return rows[0]


def test_mean_vectors(spark, docs, monkeypatch):
    vectors = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0])], "word string, vector array<float>")
    found = both_ways(monkeypatch, features, lambda: features.mean_vectors(docs, "id", "tokens", vectors, 2))
    assert [(r["embedding"], r["known_tokens"]) for r in found] == [
        ([2 / 3, 1.0], 3), ([0.0, 0.0], 0), ([0.0, 0.0], 0), ([0.0, 0.0], 0), ([0.0, 3.0], 1)]


def test_lemmas(spark, docs, monkeypatch):
    lemmas = spark.createDataFrame([("aa", "a"), ("yy", "y"), (None, "n")], "word string, lemma string")
    found = both_ways(monkeypatch, cleaning, lambda: cleaning.replace_by_lemma(docs, lemmas, "id", "tokens", "lemmas"))
    assert [r["lemmas"] for r in found] == [["a", "bb", "a", "zz"], [], [], ["zz", None], ["bb"]]


def test_emotion_counts(spark, docs, monkeypatch):
    pairs = spark.createDataFrame([("aa", "joy"), ("aa", "positive"), ("bb", "fear")], "word string, category string")
    found = both_ways(monkeypatch, lexicon, lambda: lexicon.emotion_counts(docs, pairs, "id", tokens_col="tokens"))
    assert [(r["joy"], r["positive"], r["fear"], r["anger"]) for r in found] == [
        (2, 2, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 0)]


def test_terms_are_counted_inside_documents(spark):
    texts = spark.createDataFrame([(1, "aa bb aa bb"), (2, None), (3, "cc")], "id long, text string")
    counts = features.ngram_counts(texts, "id", "text")
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {(r["id"], r["term"], r["n"], r["count"]) for r in counts.collect()} == {
        (1, "aa", 1, 2), (1, "bb", 1, 2), (1, "aa bb", 2, 2), (1, "bb aa", 2, 1), (3, "cc", 1, 1)}
