"""Support vector machines with a Gaussian kernel, fitted on Spark for all classes at once.

Random Fourier features approximate the kernel, so each class has a linear machine against the rest.
Every pass over the rows gives the losses and slopes of all classes, and L-BFGS steps follow from
their sums.  The hinge is rounded within ``ROUNDING`` of its corner, which gives it a slope everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affectflow.ml.network import TASK_ROWS, summed

ROUNDING = 0.1
# Rows whose Fourier features are in memory at once.
BLOCK_ROWS = 2048
MEMORY = 10


class FourierFeatures:
    """``sqrt(2/D) cos(xW + b)`` and a constant: products of two rows approximate ``exp(-gamma ||x - y||^2)``."""

    def __init__(self, n_input: int, gamma: float, n_components: int, seed: int):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_input, n_components)).astype(np.float32)
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=n_components).astype(np.float32)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        out = np.ones((len(x), len(self.b) + 1), np.float32)
        out[:, :-1] = np.float32(math.sqrt(2.0 / len(self.b))) * np.cos(x @ self.w + self.b)
        return out


def rounded_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss of every margin and its slope."""
    short = 1 - margins
    inside = np.clip(short + ROUNDING, 0, 2 * ROUNDING)
    return inside ** 2 / (4 * ROUNDING) + np.maximum(short - ROUNDING, 0), -inside / (2 * ROUNDING)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float32)


def _row_sums(rows: DataFrame, tasks: int, size: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part(features, labels)``, a vector of ``size`` entries, over all blocks of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            x, labels = _matrix(batch.column("x"), width), batch.column("label").to_numpy()
            for at in range(0, len(x), BLOCK_ROWS):
                total += part(x[at:at + BLOCK_ROWS], labels[at:at + BLOCK_ROWS])
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

    return summed(rows.mapInArrow(add, "total binary"), tasks, size).astype(float)


def lbfgs(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """A minimum of a smooth convex function, which returns its value and slope; ends when a step gains less than ``tol`` of the value."""
    value, slope = loss(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, shares = -slope, []
        for s, y in reversed(steps):
            shares.append((s @ way) / (s @ y))
            way = way - shares[-1] * y
        if steps:
            way = way * (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ steps[-1][1])
        for (s, y), share in zip(steps, reversed(shares)):
            way = way + (share - (y @ way) / (s @ y)) * s
        length, descent = 1.0, float(slope @ way)
        while True:
            new_value, new_slope = loss(x + length * way)
            if new_value <= value + 1e-4 * length * descent or length < 1e-6:
                break
            length /= 2
        if not new_value < value:
            break
        s, y = length * way, new_slope - slope
        if s @ y > 0:
            steps = [*steps[1 - MEMORY:], (s, y)]
        gain, x, value, slope = value - new_value, x + s, new_value, new_slope
        if gain <= tol * value:
            break
    return x


def fit_machines(train: DataFrame, features_col: str, label_col: str, key: str, features: FourierFeatures, n_classes: int,
                 C: float = 1.0, max_iter: int = 100, tol: float = 1e-4) -> np.ndarray:
    """A column of weights for each class, the constant's last, that minimises ``C * sum(loss) + ||w||^2 / 2``.

    The least-squares machines are the beginning, and their second moments scale the steps.
    """
    n, width, size = train.count(), len(features.w), len(features.b) + 1
    tasks = max(1, min(math.ceil(n / TASK_ROWS), train.sparkSession.sparkContext.defaultParallelism))
    rows = train.select(vector_to_array(features_col, "float32").alias("x"), F.col(label_col).cast("int").alias("label"), key) \
        .repartition(tasks, key).select("x", "label").persist()
    classes = np.arange(n_classes)

    def moments(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        z = features(x)
        return np.concatenate(((z.T @ z).ravel(), (z.T @ np.where(labels[:, None] == classes, 1, -1).astype(np.float32)).ravel()))

    def loss(scaled: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scale @ scaled.reshape(size, n_classes)
        shared = train.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

        def part(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
            z, signs = features(x), np.where(labels[:, None] == classes, 1, -1).astype(np.float32)
            losses, slopes = rounded_hinge(signs * (z @ shared.value))
            return np.concatenate(((z.T @ (signs * slopes)).ravel(), [losses.sum(dtype=float)]))

        try:
            total = _row_sums(rows, tasks, size * n_classes + 1, part, width) / n
        finally:
            shared.destroy()
        shrunk = weights * (np.arange(size) < size - 1)[:, None] / (C * n)
        return total[-1] + float((shrunk * weights).sum()) / 2, (scale.T @ (total[:-1].reshape(size, n_classes) + shrunk)).ravel()

    try:
        found = _row_sums(rows, tasks, size * (size + n_classes), moments, width) / n
        second = found[:size * size].reshape(size, size)
        second = (second + second.T) / 2 + np.eye(size) * (1e-4 * np.trace(second) / size + 1 / (C * n))
        scale = np.linalg.inv(np.linalg.cholesky(second)).T
        begin = scale.T @ found[size * size:].reshape(size, n_classes)
        return scale @ lbfgs(loss, begin.ravel(), max_iter, tol).reshape(size, n_classes)
    finally:
        rows.unpersist()


def margins(features_col: str, features: FourierFeatures, weights: np.ndarray) -> Column:
    """The margin of every class as an ML vector."""
    width, n_classes = len(features.w), weights.shape[1]

    @F.arrow_udf("array<double>")
    def found(batch: pa.Array) -> pa.Array:
        x = _matrix(batch, width)
        parts = [features(x[at:at + BLOCK_ROWS]) @ weights for at in range(0, len(x), BLOCK_ROWS)]
        flat = np.concatenate([np.empty(0), *(p.ravel() for p in parts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * n_classes, pa.int32()), pa.array(flat))

    return array_to_vector(found(vector_to_array(features_col)))
