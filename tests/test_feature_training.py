"""Training on dense features: what is kept in memory meanwhile."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors

from affectflow.ml import classifiers as clf
from affectflow.plans import model_jobs


def test_only_the_fit_keeps_features(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "ab"[i % 2], "test" if i % 5 == 0 else "train", Vectors.dense(i % 2, 1.0)) for i in range(60)],
                                 ["post_id", "dominant_emotion", "split", "features"])
    monkeypatch.setattr(model_jobs, "_feature_corpus", lambda *_: rows)

    def forest(train):
        assert not train.is_cached and "InMemoryTableScan" not in train._jdf.queryExecution().executedPlan().toString()
        return clf.fit_random_forest(train, "features", "dominant_emotion", num_trees=5)

    scored = model_jobs._train_on_features(spark, "", "combined", forest)
    assert scored.count() == 12 and scored.where("label = prediction").count() == 12
