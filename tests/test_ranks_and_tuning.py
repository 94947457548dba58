"""Exact ranks over many hash ranges, term statistics outside folds, and the tuning job's laws."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from affectflow.operators import features as fx
from affectflow.operators import splits as sp
from affectflow.plans.tuning_jobs import tune_tfidf_logistic


def test_ranks_over_many_ranges_equal_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(sp, "RANGE_ROWS", 37)
    rows = [(i, "big" if i % 5 else "small") for i in range(2000)] + [(7, "big"), (9001, "single")]
    df = spark.createDataFrame(rows, "id long, label string")
    groups = defaultdict(list)
    for i, label in rows:
        groups[label].append((hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    expected = sorted((label, i, rank) for label, g in groups.items() for rank, (_, i) in enumerate(sorted(g), 1))
    got = sorted((r["label"], r["id"], r["__rank"]) for r in sp.rank_by_hash(df, ["label"], "id").collect())
    assert got == expected


def test_random_split_takes_an_exact_share_by_key(spark):
    df = spark.range(101).withColumnRenamed("id", "key")
    parts = [{r["key"]: r["part"] for r in sp.random_split(df.repartition(n), "key").collect()} for n in (1, 9)]
    assert parts[0] == parts[1] and list(parts[0].values()).count("test") == 21


def test_term_statistics_outside_each_fold(spark):
    texts = ["red red blue", "blue green", "red green blue green", "", None, "yellow red"]
    df = spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], "fold int, text string")
    stats = {r["term"]: r for r in fx.fold_term_statistics(df, "text", "fold", 3).collect()}
    for fold in range(4):
        some = df.where(f"fold <> {fold}")
        direct = {r["term"]: (r["df"], r["total_count"]) for r in
                  fx.term_statistics(fx.with_terms(some, "text", "terms"), "terms").collect()}
        shared = {t: (r["left_out"][fold] if fold < 3 else (r["df"], r["total_count"])) for t, r in stats.items()}
        assert {t: tuple(s) for t, s in shared.items() if s[0]} == direct


def test_tuning_ranks_all_points_and_scores_the_winner(spark, sf001):
    rows = tune_tfidf_logistic(spark, sf001, sizes=(100, 800), strengths=(1.0,), k=2).collect()
    assert sorted((r["max_features"], r["c"], r["rank"]) for r in rows)[0][:2] == (100, 1.0)
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == [1, 2] and ordered[0]["cv_mean"] >= ordered[1]["cv_mean"]
    assert 0 < ordered[0]["test_f1_macro"] <= 1 and ordered[1]["test_f1_macro"] is None
