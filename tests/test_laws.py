"""Laws the jobs promise, checked on the test tables at sf0.01."""

from __future__ import annotations

import math
import os
import re
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from affectflow.functions.text import PY_WHITESPACE
from affectflow.operators.posts import latest_revision, validation_reason
from affectflow.plans import (ingest_jobs, model_jobs, text_jobs)
from affectflow.sources import tables
from affectflow.streaming import hourly
from affectflow.plans.common import lexicon

LETTERS = re.compile(r"^([A-Za-z]+( [A-Za-z]+)*)?$")


def test_cleaning_laws(spark, sf001):
    rows = text_jobs.preprocess_tokens(spark, sf001).collect()
    stops = {r["word"] for r in tables.read_stop_words(spark, sf001).collect()}
    for r in rows:
        it = iter(r["tokens_keep_stop"])
        assert all(t in it for t in r["tokens"])
        assert not stops.intersection(r["tokens"])
    for r in text_jobs.remove_noise(spark, sf001).collect():
        assert LETTERS.match(r["cleaned"]) and LETTERS.match(r["cleaned_no_emoji"])


def test_tokens_cover_text(spark, sf001):
    toks = text_jobs.tokenize_posts(spark, sf001)
    prep = text_jobs.prepare_post_text(spark, sf001)
    for r in toks.join(prep, "post_id").collect():
        assert "".join(r["tokens"]) == "".join(ch for ch in r["text_prepared"] if ch not in PY_WHITESPACE)


def test_normalize_ascii_law(spark, sf001):
    posts = latest_revision(tables.read_posts(spark, sf001)).select("post_id", "text")
    norm = text_jobs.normalize_text(spark, sf001)
    for r in posts.join(norm, "post_id").collect():
        t = r["text"] or ""
        if t.isascii():
            assert r["normalized"] == t.lower().strip()


def _check_scored(rows):
    labels = [r["label"] for r in rows]
    majority = max(labels.count(x) for x in set(labels)) / len(rows)
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert acc > majority
    return acc


def test_tfidf_logistic_laws(spark, sf001):
    rows = model_jobs.train_tfidf_logistic(spark, sf001).collect()
    _check_scored(rows)
    classes = sorted({r["label"] for r in rows})
    for r in rows:
        assert r["prediction"] == classes[max(range(len(classes)), key=lambda i: r["probability"][i])]


def test_emotion_logistic_accuracy(spark, sf001):
    assert _check_scored(model_jobs.train_emotion_logistic(spark, sf001).collect()) >= 0.8


def test_save_load_round_trip(spark, sf001):
    rows = model_jobs.model_save_load(spark, sf001).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def _split_source(spark, folder, parts=3):
    """The posts table cut into several files delivered in a scrambled order."""
    src = tempfile.mkdtemp(prefix="posts-src-")
    posts = tables.read_posts(spark, folder)
    bucket = F.pmod(F.xxhash64("post_id", "revision", "ingested_at"), F.lit(parts))
    for i in range(parts):
        posts.where(bucket == i).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    return src


def test_hourly_stream_matches_batch(spark, sf001):
    src = _split_source(spark, sf001)
    base = tempfile.mkdtemp(prefix="hourly-")
    got = hourly.hourly_emotion_counts(spark, os.path.join(src, "part*") + "/*.parquet",
                                       lexicon(spark, sf001), base)
    posts = tables.read_posts(spark, sf001).where(
        (F.col("revision") == 1)
        & (F.col("ingested_at") - F.col("posted_at") <= F.expr("INTERVAL 2 HOURS")))
    from affectflow.operators.lexicon import with_dominant_emotion
    firsts = posts.dropDuplicates(["post_id"]).select("post_id", "posted_at", "text")
    want = with_dominant_emotion(firsts, lexicon(spark, sf001)).groupBy(
        F.date_trunc("hour", "posted_at").alias("window_start"), "dominant_emotion").count()
    final = sorted(map(tuple, got.collect()))
    assert final == sorted(map(tuple, want.collect()))

    # Finished windows hold their final counts, also where posts arrived after they were written.
    finished = sorted(map(tuple, hourly.finished_windows(spark, base).collect()))
    assert finished, "no window finished"
    windows = {w for w, _, _ in finished}
    assert finished == [row for row in final if row[0] in windows]


def test_upsert_law(spark, sf001):
    out = ingest_jobs.upsert_post_revisions(spark, sf001).collect()
    latest = {r["post_id"]: r["revision"] for r in
              latest_revision(tables.read_posts(spark, sf001)).select("post_id", "revision").collect()}
    for r in out:
        assert r["new_revision"] == latest[r["post_id"]]
        assert r["action"] in ("insert", "update", "unchanged")


def _latest_valid(spark, folder):
    posts = tables.read_posts(spark, folder)
    return latest_revision(posts.where(validation_reason().isNull()))


def test_probabilities_and_labels_agree(spark, sf001):
    probs = model_jobs.predict_probabilities(spark, sf001)
    per_post = probs.groupBy("post_id").agg(F.sum("probability").alias("s"),
                                            F.count(F.lit(1)).alias("k"),
                                            F.max_by("class", "probability").alias("top"))
    rows = per_post.collect()
    ks = {r["k"] for r in rows}
    assert len(ks) == 1
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in rows)
    labels = {r["post_id"]: r["prediction"] for r in model_jobs.predict_labels(spark, sf001).collect()}
    assert len(labels) == len(rows)
    assert sum(labels[r["post_id"]] == r["top"] for r in rows) == len(rows)


def test_embedding_pipeline_from_raw_text(spark, sf001, tmp_path):
    """The embedding featurizer equals the relational combined features, and a saved
    embedding pipeline reloads and predicts the same from raw text."""
    from pyspark.ml import PipelineModel
    from affectflow.ml import classifiers as clf
    from affectflow.ml.stages import EmbeddingFeaturizer
    from affectflow.plans.feature_jobs import clean_vectors
    from affectflow.plans.text_jobs import lemma_table, stop_table
    corpus = model_jobs.weak_label_corpus(spark, sf001)
    train, test = model_jobs._split_parts(corpus)
    vectors, dim = clean_vectors(spark, sf001)
    stage = EmbeddingFeaturizer.from_tables(lemma_table(spark, sf001), stop_table(spark, sf001),
                                            lexicon(spark, sf001), vectors, dim)
    got = {r.post_id: r.features.toArray() for r in stage.transform(test).collect()}
    want = {r.post_id: r.features.toArray() for r in
            model_jobs.feature_corpus(spark, sf001, corpus, "combined").where("split = 'test'").collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]).max() < 1e-9 for k in got)
    stages, _ = clf.fit_logistic(stage.transform(train), "features", "dominant_emotion", 1.0)
    model = PipelineModel([stage, *stages])
    path = str(tmp_path / "embedding_model")
    model.save(path)
    before = sorted(model_jobs._score(model, test).select("post_id", "prediction").collect())
    after = sorted(model_jobs._score(PipelineModel.load(path), test).select(
        "post_id", "prediction").collect())
    assert before == after


def test_processed_csv_keeps_every_row_and_text(spark, sf001):
    columns = tables.read_posts(spark, sf001).columns
    out = text_jobs.write_processed_csv(spark, sf001)
    assert out.select(columns).exceptAll(tables.read_posts(spark, sf001)).isEmpty()
    assert tables.read_posts(spark, sf001).exceptAll(out.select(columns)).isEmpty()
    assert out.where("processed is null").isEmpty()
    assert out.groupBy("text").agg(F.count_distinct("processed").alias("n")).where("n > 1").isEmpty()


def test_model_features_are_unit_vectors_of_known_terms(spark, sf001):
    from affectflow.plans import model_jobs
    rows = model_jobs.model_features(spark, sf001).collect()
    assert len(rows) == len({r["post_id"] for r in rows}) and {r["split"] for r in rows} == {"train", "test"}
    for r in rows:
        assert r["terms"] == sorted(set(r["terms"])) and len(r["terms"]) == len(r["weights"])
        assert not r["weights"] or abs(sum(w * w for w in r["weights"]) - 1) < 1e-9
