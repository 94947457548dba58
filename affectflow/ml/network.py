"""A feed-forward classifier for sparse features, trained by mini-batch Adam on Spark.

Rows are packed once into blocks of sparse arrays, the mini-batches.  In an epoch, every task takes
a step for each of its blocks, beginning with the same weights, and the weights that the tasks reach
are averaged by their numbers of rows.  Sums are added up in groups of tasks before they reach the
driver, which holds nothing but the weights.  Hidden layers are rectified linear units, the output is
a softmax.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOLD_OUT = -1
BLOCK_ROWS = 512
TASK_ROWS = 8192
# Sums of at most about this many tasks are collected or added up at once.
FAN_IN = 8
# Weights updated at once, so that they and their averages stay in the processor's cache.
UPDATED_WEIGHTS = 1 << 14


def _weighted_sums(groups: np.ndarray, source: np.ndarray, picked: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups that have entries, and for each the sum of its ``values`` times the ``picked`` rows of ``source``.

    The first entries of all groups are added at once, then the second ones, and so on; groups with
    many entries come first.
    """
    order, counts = np.argsort(groups, kind="stable"), np.bincount(groups)
    largest = np.argsort(-counts, kind="stable")
    starts, depths = (np.cumsum(counts) - counts)[largest], counts[largest]
    left = np.searchsorted(-depths, -np.arange(depths[0]), side="left")
    sums = np.zeros((left[0], source.shape[1]), source.dtype)
    for depth, n in enumerate(left):
        entries = order[starts[:n] + depth]
        sums[:n] += source[picked[entries]] * values[entries, None]
    return largest[:left[0]], sums


class Layers:
    """Weights and biases of all layers as views of one flat vector."""

    def __init__(self, sizes: list[int], flat: np.ndarray | None = None):
        self.sizes = sizes
        count = sum((a + 1) * b for a, b in zip(sizes, sizes[1:]))
        self.flat = np.zeros(count, np.float32) if flat is None else flat
        self.weights, self.biases, at = [], [], 0
        for a, b in zip(sizes, sizes[1:]):
            self.weights.append(self.flat[at:at + a * b].reshape(a, b))
            self.biases.append(self.flat[at + a * b:at + (a + 1) * b])
            at += (a + 1) * b

    @staticmethod
    def drawn(sizes: list[int], seed: int) -> Layers:
        layers, rng = Layers(sizes), np.random.default_rng(seed)
        for w, b in zip(layers.weights, layers.biases):
            bound = math.sqrt(6 / sum(w.shape))
            w[:] = rng.uniform(-bound, bound, w.shape)
            b[:] = rng.uniform(-bound, bound, b.shape)
        return layers

    def _dense(self, lengths: np.ndarray) -> bool:
        """Whether rows of these lengths have all features, in order."""
        return len(lengths) > 0 and lengths.min() == self.sizes[0]

    def outputs(self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        """The output of every layer for sparse rows; the last one holds class probabilities."""
        first = np.zeros((len(lengths), self.sizes[1]), np.float32)
        if self._dense(lengths):
            first = values.reshape(len(lengths), -1) @ self.weights[0]
        elif len(indices):
            filled, sums = _weighted_sums(np.repeat(np.arange(len(lengths)), lengths), self.weights[0], indices, values)
            first[filled] = sums
        found = [first + self.biases[0]]
        for w, b in zip(self.weights[1:], self.biases[1:]):
            np.maximum(found[-1], 0, out=found[-1])
            found.append(found[-1] @ w + b)
        scores = np.exp(found[-1] - found[-1].max(axis=1, keepdims=True))
        found[-1] = scores / scores.sum(axis=1, keepdims=True)
        return found

    def gradient(self, labels: np.ndarray, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray) -> Layers:
        """The gradient of the summed cross-entropy of sparse rows."""
        found, out = self.outputs(lengths, indices, values), Layers(self.sizes)
        delta = found[-1].copy()
        delta[np.arange(len(labels)), labels] -= 1
        for k in range(len(self.weights) - 1, 0, -1):
            out.weights[k][:] = found[k - 1].T @ delta
            out.biases[k][:] = delta.sum(axis=0)
            delta = (delta @ self.weights[k].T) * (found[k - 1] > 0)
        out.biases[0][:] = delta.sum(axis=0)
        if self._dense(lengths):
            out.weights[0][:] = values.reshape(len(lengths), -1).T @ delta
        elif len(indices):
            used, sums = _weighted_sums(indices, delta, np.repeat(np.arange(len(lengths)), lengths), values)
            out.weights[0][used] = sums
        return out


def _flat(lists: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *lists]).astype(kind)


def _sparse_columns(features_col: str) -> list[Column]:
    """Indices and values of an ML vector; a dense one has all indices."""
    v = F.unwrap_udt(features_col)
    return [F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1)).alias("indices"), v["values"].alias("values")]


def _blocks(rows: DataFrame, features_col: str, tasks: int) -> DataFrame:
    """``batch, labels, lengths, indices, values``: rows packed into sparse blocks, dealt over ``tasks``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, part in frame.groupby("batch"):
                for start in range(0, len(part), BLOCK_ROWS):
                    some = part.iloc[start:start + BLOCK_ROWS]
                    arrays = (some["label"].to_numpy(np.int32), some["indices"].map(len).to_numpy(np.int64),
                              _flat(some["indices"], np.int32), _flat(some["values"], np.float32))
                    yield pd.DataFrame([[batch, *(a.tobytes() for a in arrays)]],
                                       columns=["batch", "labels", "lengths", "indices", "values"])

    return rows.select("batch", "label", "order", *_sparse_columns(features_col)).repartition(tasks, "order").sortWithinPartitions("order").drop("order") \
        .mapInPandas(pack, "batch int, labels binary, lengths binary, indices binary, values binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    for number, *parts in zip(*(c.to_pylist() for c in batch.columns)):
        yield number, tuple(np.frombuffer(p, k) for p, k in zip(parts, (np.int32, np.int64, np.int32, np.float32)))


def summed(vectors: DataFrame, tasks: int, size: int) -> np.ndarray:
    """The sum of one ``total`` vector for each task, added up in groups while there are many tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for part in batch.column("total"):
                total += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        vectors = vectors.repartition(tasks).mapInArrow(add, "total binary")
    return sum((np.frombuffer(r["total"], np.float32) for r in vectors.collect()), np.zeros(size, np.float32))


def batch_gradient(blocks: DataFrame, batch: int, layers: Layers, tasks: int) -> np.ndarray:
    """The gradient of the summed cross-entropy over a mini-batch."""
    shared = blocks.sparkSession.sparkContext.broadcast(layers.flat)
    sizes = layers.sizes

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = Layers(sizes, shared.value), np.zeros_like(shared.value)
        for part in batches:
            for _, rows in _unpacked(part):
                total += current.gradient(*rows).flat
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    try:
        return summed(blocks.where(F.col("batch") == batch).mapInArrow(step, "total binary"), tasks, len(layers.flat))
    finally:
        shared.destroy()


def _adam_step(flat: np.ndarray, mean: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float, scale: float) -> None:
    """Move ``flat`` against the running mean of the gradients, divided by the root of ``scale`` times that of their squares."""
    for start in range(0, len(flat), UPDATED_WEIGHTS):
        w, m, s, g = (x[start:start + UPDATED_WEIGHTS] for x in (flat, mean, squares, gradient))
        change = g - m
        change *= np.float32(0.1)
        m += change
        np.multiply(g, g, out=change)
        change -= s
        change *= np.float32(0.001)
        s += change
        np.multiply(s, np.float32(scale), out=change)
        np.sqrt(change, out=change)
        change += np.float32(1e-8)
        np.divide(m, change, out=change)
        change *= np.float32(rate)
        w -= change


def epoch_average(blocks: DataFrame, layers: Layers, square: np.ndarray, t: float, tasks: int, rate: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights and mean squared gradients after an epoch that begins ``t`` steps after the first, and its steps.

    All three are means over the tasks, weighted by their rows.
    """
    shared, sizes, size = blocks.sparkSession.sparkContext.broadcast((layers.flat, square)), layers.sizes, len(layers.flat)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, squares = (x.copy() for x in shared.value)
        current, mean, steps, n = Layers(sizes, flat), np.zeros_like(flat), 0, 0
        for part in batches:
            for _, rows in _unpacked(part):
                gradient = current.gradient(*rows).flat / np.float32(len(rows[0]))
                steps, n = steps + 1, n + len(rows[0])
                _adam_step(flat, mean, squares, gradient, rate / (1 - 0.9 ** steps), 1 / (1 - 0.999 ** (t + steps)))
        total = np.concatenate((flat, squares, [steps, 1])) * n
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

    try:
        total = summed(blocks.where(F.col("batch") != HOLD_OUT).mapInArrow(learn, "total binary"), tasks, 2 * size + 2)
    finally:
        shared.destroy()
    total = total[:-1] / max(total[-1], 1)
    return total[:size], total[size:-1], float(total[-1])


def mean_losses(blocks: DataFrame, layers: Layers) -> tuple[float, float]:
    """Mean cross-entropy of the fitted rows and of the held-out ones (infinite without any)."""
    shared = blocks.sparkSession.sparkContext.broadcast(layers.flat)
    sizes = layers.sizes

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = Layers(sizes, shared.value), np.zeros((2, 2))
        for part in batches:
            for number, (labels, *rows) in _unpacked(part):
                chances = current.outputs(*rows)[-1][np.arange(len(labels)), labels]
                sums[int(number == HOLD_OUT)] += (-np.log(np.maximum(chances, 1e-15)).sum(), len(labels))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["held", "loss", "n"])

    try:
        found = {r["held"]: r["loss"] / r["n"] if r["n"] else math.inf for r in
                 blocks.mapInArrow(losses, "held long, loss double, n double").groupBy("held")
                 .agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).collect()}
    finally:
        shared.destroy()
    return found[0], found[1]


def train_network(rows: DataFrame, features_col: str, label_col: str, key: str, sizes: list[int], rate: float = 0.001,
                  max_epochs: int = 500, patience: int = 10, min_delta: float = 1e-4, held_share: float = 0.1,
                  seed: int = 42) -> tuple[Layers, list[float]]:
    """The weights with the best hold-out cross-entropy, and the training loss after each epoch.

    ``held_share`` of the rows, chosen by ``key``, is held out and scored after every epoch.  Training
    stops when ``patience`` epochs in a row have not improved the score by ``min_delta``; without
    held-out rows, the training loss is the score.
    """
    n = rows.count()
    tasks = max(1, min(math.ceil(n / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism))
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1 << 20)) / float(1 << 20)
    order = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    batch = F.when(share < held_share, HOLD_OUT).otherwise(0).cast("int")
    dealt = rows.select(F.col(label_col).cast("int").alias("label"), features_col, order.alias("order"), batch.alias("batch"))
    blocks = _blocks(dealt, features_col, tasks).persist()
    layers = Layers.drawn(sizes, seed)
    best, best_loss, since, curve = layers.flat.copy(), math.inf, 0, []
    square, t = np.zeros_like(layers.flat), 0.0
    try:
        while len(curve) < max_epochs and since < patience:
            flat, square, steps = epoch_average(blocks, layers, square, t, tasks, rate)
            if not steps:
                raise ValueError("no rows to learn from")
            layers, t = Layers(sizes, flat), t + steps
            loss, held = mean_losses(blocks, layers)
            curve.append(loss)
            score = loss if math.isinf(held) else held
            since = 0 if score < best_loss - min_delta else since + 1
            if score < best_loss:
                best = layers.flat.copy()
            best_loss = score if since == 0 else best_loss
    finally:
        blocks.unpersist()
    return Layers(sizes, best), curve


class NetworkModel(Transformer, MLReadable, MLWritable):
    """Appends ``probability`` (a vector) and ``prediction`` (the index of its first largest entry).

    The weights are saved as Parquet beside the stage's parameters.
    """

    featuresCol = Param(Params._dummy(), "featuresCol", "features", typeConverter=TypeConverters.toString)
    layers = Param(Params._dummy(), "layers", "layer sizes, input first", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, featuresCol="features", layers=None):
        super().__init__()
        self._setDefault(featuresCol="features", layers=[])
        self._set(**self._input_kwargs)
        self.flat = np.empty(0, np.float32)

    @staticmethod
    def of(layers: Layers, features_col: str) -> NetworkModel:
        model = NetworkModel(featuresCol=features_col, layers=layers.sizes)
        model.flat = layers.flat
        return model

    def _transform(self, df: DataFrame) -> DataFrame:
        sizes, shared = self.getOrDefault("layers"), df.sparkSession.sparkContext.broadcast(self.flat)

        @F.pandas_udf("array<double>")
        def chances(indices: pd.Series, values: pd.Series) -> pd.Series:
            if not len(indices):
                return pd.Series([], dtype=object)
            found = Layers(sizes, shared.value).outputs(indices.map(len).to_numpy(np.int64), _flat(indices, np.int32),
                                                        _flat(values, np.float32))[-1].astype(float)
            return pd.Series(list(found / found.sum(axis=1, keepdims=True)))

        out = df.withColumn("__chances", chances(*_sparse_columns(self.getOrDefault("featuresCol"))))
        best = F.array_position("__chances", F.array_max("__chances")) - 1
        return out.withColumns({"probability": array_to_vector(F.col("__chances")), "prediction": best.cast("double")}).drop("__chances")

    def write(self):
        return _NetworkWriter(self)

    @classmethod
    def read(cls):
        return _NetworkReader(cls)


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        SparkSession.active().createDataFrame([(self.instance.flat.tobytes(),)], "weights binary").write.parquet(
            os.path.join(path, "weights"))


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str):
        stage = super().load(path)
        saved = SparkSession.active().read.parquet(os.path.join(path, "weights")).first()["weights"]
        stage.flat = np.frombuffer(saved, np.float32)
        return stage
