"""The kernel support vector machine: its kernel, its minimum, the passes it takes and what it tells apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from affectflow.ml import kernel_svm as ks
from affectflow.ml.classifiers import fit_kernel_svm, scored


def test_products_of_fourier_features_approximate_the_kernel():
    x = np.random.default_rng(1).normal(size=(20, 4)).astype(np.float32)
    z = ks.FourierFeatures(4, 0.3, 20_000, 2)(x)[:, :-1]
    exact = np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(axis=2))
    assert np.abs(z @ z.T - exact).max() < 0.05


def test_rounded_hinge_is_the_hinge_away_from_its_corner():
    m = np.array([-2.0, 0.5, 0.95, 1.0, 1.5])
    losses, slopes = ks.rounded_hinge(m)
    assert losses[[0, 1, 4]] == pytest.approx([3.0, 0.5, 0.0])
    assert slopes == pytest.approx((ks.rounded_hinge(m + 1e-6)[0] - ks.rounded_hinge(m - 1e-6)[0]) / 2e-6, abs=1e-4)


@pytest.fixture(scope="module")
def rings(spark):
    """Made-up points on three rings round one centre, which no straight line tells apart."""
    rng, data = np.random.default_rng(4), []
    for i in range(3000):
        angle, ring = rng.uniform(0, 2 * np.pi), i % 3
        r = 1 + ring + rng.normal(0, 0.1)
        data.append((i, "abc"[ring], ring, Vectors.dense(r * np.cos(angle), r * np.sin(angle))))
    rows = spark.createDataFrame(data, ["id", "label", "number", "features"]).persist()
    yield rows
    rows.unpersist()


def test_all_classes_are_fitted_to_their_minimum_in_few_passes(spark, rings):
    features = ks.FourierFeatures(2, 0.5, 60, 3)
    spark.sparkContext.setJobGroup("machines", "fit")
    try:
        weights = ks.fit_machines(rings, "features", "number", "id", features, 3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("machines")) <= 120
    data = rings.collect()
    z = features(np.array([r["features"].toArray() for r in data], np.float32)).astype(float)
    signs = np.where(np.array([r["number"] for r in data])[:, None] == np.arange(3), 1, -1)

    def cost(w):
        return ks.rounded_hinge(signs * (z @ w))[0].sum() + (w[:-1] ** 2).sum() / 2

    found, w = cost(weights), weights.copy()
    second = np.linalg.inv(z.T @ z / (2 * ks.ROUNDING) + np.eye(61))
    for _ in range(5000):
        slope = z.T @ (signs * ks.rounded_hinge(signs * (z @ w))[1])
        slope[:-1] += w[:-1]
        w -= second @ slope
    assert cost(w) <= found <= 1.02 * cost(w)


def test_rings_are_told_apart(rings):
    score, labels = fit_kernel_svm(rings, "features", "label", "id")
    out = scored(score(rings), "id", "label")
    assert labels == ["a", "b", "c"]
    assert out.where("label = prediction").count() >= 2900
    total = F.aggregate("probability", F.lit(0.0), lambda a, x: a + x)
    assert out.where(F.abs(total - 1) > 1e-9).count() == 0
