"""The feed-forward classifier: gradients, sums over many tasks, learning, saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from affectflow.ml import network
from affectflow.ml.classifiers import fit_mlp_early_stopping, scored
from affectflow.ml.network import Layers


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    dense = np.where(rng.random((6, 5)) < 0.5, rng.normal(size=(6, 5)), 0)
    dense[2] = 0
    labels, at = np.array([0, 1, 2, 1, 0, 2]), np.nonzero(dense)
    rows = ((dense != 0).sum(axis=1), at[1], dense[at])
    layers = Layers([5, 4, 3, 3], np.random.default_rng(2).normal(size=5 * 4 + 4 + 4 * 3 + 3 + 3 * 3 + 3))
    loss = lambda: -np.log(layers.outputs(*rows)[-1][np.arange(6), labels]).sum()
    found = layers.gradient(labels, *rows).flat.copy()
    for i in range(len(layers.flat)):
        value, losses = layers.flat[i], []
        for shift in (1e-3, -1e-3):
            layers.flat[i] = value + shift
            losses.append(loss())
        layers.flat[i] = value
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(found[i], abs=2e-2)


@pytest.fixture(scope="module")
def rows(spark):
    """Two classes that no single feature tells apart, and a third without features."""
    rng = np.random.default_rng(3)
    data = []
    for i in range(1500):
        a, b = rng.integers(0, 2, 2).tolist()
        data.append((i, "empty", Vectors.sparse(4, [], [])) if i % 5 == 0 else
                    (i, "equal" if a == b else "unequal", Vectors.dense([a, 1 - a, b, 1 - b]) if i % 2 else
                     Vectors.sparse(4, [1 - a, 3 - b], [1.0, 1.0])))
    return spark.createDataFrame(data, ["id", "label", "features"]).persist()


def test_learns_keeps_its_laws_and_reloads(spark, rows, tmp_path):
    stages, labels, epochs, curve = fit_mlp_early_stopping(rows, "features", "label", "id", [16, 8], max_epochs=40)
    assert labels == ["empty", "equal", "unequal"] and 1 <= epochs <= 40
    assert [e for e, _ in curve] == list(range(1, epochs + 1)) and all(0 < loss < 5 for _, loss in curve)
    model = PipelineModel(stages)
    got = {r["id"]: r for r in scored(model.transform(rows), "id", "label").collect()}
    assert all(sum(r["probability"]) == pytest.approx(1) and
               labels[int(np.argmax(r["probability"]))] == r["prediction"] for r in got.values())
    share = np.mean([r["label"] == r["prediction"] for r in got.values()])
    # The largest class holds about 40 percent.
    assert share > 0.55
    model.save(str(tmp_path / "model"))
    again = scored(PipelineModel.load(str(tmp_path / "model")).transform(rows), "id", "label").collect()
    assert {r["id"]: r for r in again} == got


def test_many_tasks_sum_like_one(rows):
    layers = Layers.drawn([4, 5, 2], 1)
    dealt = rows.where("label <> 'empty'").select((F.col("label") == "equal").cast("int").alias("label"), "features",
                                                  F.col("id").alias("order"), F.lit(0).alias("batch"))
    sums = [network.batch_gradient(network._blocks(dealt, "features", k), 0, layers, k) for k in (1, 40)]
    assert np.abs(sums[0]).max() > 1 and np.allclose(*sums, atol=1e-2)


def test_rows_with_all_features_count_like_sparse_ones():
    rng = np.random.default_rng(4)
    dense, labels = rng.normal(size=(5, 3)).astype(np.float32), np.array([0, 1, 1, 0, 1])
    layers = Layers.drawn([3, 4, 2], 1)
    indices, lengths = np.tile(np.arange(3), 5), np.full(5, 3)
    found = layers.gradient(labels, lengths, indices, dense.ravel()).flat
    # A row without features keeps the others from being taken as a dense block.
    more = layers.gradient(np.append(labels, 0), np.append(lengths, 0), indices, dense.ravel()).flat
    alone = layers.gradient(np.array([0]), np.array([0]), indices[:0], dense.ravel()[:0]).flat
    assert np.allclose(found, more - alone, atol=1e-5)


def test_an_epoch_is_one_pass_over_all_tasks(spark, rows, monkeypatch):
    passes = []
    average = network.epoch_average
    monkeypatch.setattr(network, "epoch_average", lambda *a: passes.append(1) or average(*a))
    monkeypatch.setattr(network, "TASK_ROWS", 400)
    _, _, epochs, curve = fit_mlp_early_stopping(rows, "features", "label", "id", [16, 8], max_epochs=15)
    assert len(passes) == epochs and curve[-1][1] < curve[0][1]


def test_entries_are_summed_by_row_and_by_feature():
    rng = np.random.default_rng(5)
    lengths = rng.integers(0, 30, 512)
    indices = np.concatenate([np.sort(rng.choice(5000, n, replace=False)) for n in lengths]).astype(np.int32)
    values, source = rng.random(len(indices)).astype(np.float32), rng.random((5000, 64)).astype(np.float32)
    groups = np.repeat(np.arange(512), lengths)
    filled, sums = network._weighted_sums(groups, source, indices, values)
    expected = np.zeros((512, 64))
    np.add.at(expected, groups, source[indices] * values[:, None])
    assert sorted(filled) == np.flatnonzero(lengths).tolist() and np.allclose(sums, expected[filled], atol=1e-4)


def test_weights_beyond_one_update_follow_adam(monkeypatch):
    monkeypatch.setattr(network, "UPDATED_WEIGHTS", 7)
    rng = np.random.default_rng(6)
    flat, mean, squares, gradient = (rng.random(40).astype(np.float32) for _ in range(4))
    m, s = mean + 0.1 * (gradient - mean), squares + 0.001 * (gradient ** 2 - squares)
    expected = flat - 0.01 * m / (np.sqrt(s * 1.5) + 1e-8)
    network._adam_step(flat, mean, squares, gradient, 0.01, 1.5)
    assert np.allclose(flat, expected, atol=1e-6) and np.allclose(mean, m) and np.allclose(squares, s)
