"""Toxicity scores from a small convolutional network over hashed words.

All labelled documents are learned from.  In an epoch, every task learns from its own documents,
beginning with the same weights, and the weights that the tasks reach are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.llm.textarrays import PUNCTUATION, SliceHash, slices, utf8, words
from affectflow.ml.network import summed
from affectflow.operators.sizing import broadcast_if_small

BUCKETS, SIZE, MAPS, WIDTHS = 1 << 14, 12, 8, (1, 2, 3)
# Zeros after each document: one where a window may start, and what the widest one reaches from there.
GAP = max(WIDTHS)
# Documents that a task has at least, if there are several.
TASK_ROWS = 8192


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bucket from 1 up for every word and the n + 1 offsets; after each document stand ``GAP``
    zeros, so that even an empty one has a window and none reaches into the next."""
    starts, ends, bounds = words(data, offsets, PUNCTUATION)
    buckets = (SliceHash(data, fold_case=True)(starts, ends) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    spread = bounds + GAP * np.arange(len(bounds))
    out = np.zeros(spread[-1] + GAP, np.int64)
    out[np.arange(len(buckets)) + GAP * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = buckets
    return out, spread


@dataclass
class ToxicityNet:
    """Word vectors, filters of several widths, max pooling and a logistic output."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str | None, float]

    @classmethod
    def fresh(cls, seed: int) -> ToxicityNet:
        draw = np.random.default_rng(seed)
        vectors = draw.normal(0, 0.1, (BUCKETS, SIZE))
        vectors[0] = 0
        filters = [draw.normal(0, 0.3, (w, SIZE, MAPS)) for w in WIDTHS]
        n = MAPS * len(WIDTHS)
        return cls(vectors, filters, np.zeros(n), draw.normal(0, 0.3, n), -2.0, {})

    def pooled(self, ids: np.ndarray, bounds: np.ndarray, where: bool = False):
        """The largest response of every filter in each document, and where it is."""
        most, places = [], []
        stops = bounds[1:] - GAP + 1
        spans = np.stack((bounds[:-1], stops), axis=1).reshape(-1)
        padded = np.concatenate((ids, np.zeros(max(WIDTHS), np.int64)))
        for kernel in self.filters:
            response = sum((self.vectors @ part).astype(np.float32)[padded[j:j + len(ids)]] for j, part in enumerate(kernel))
            most.append(np.maximum.reduceat(response, spans)[::2])
            if where:
                places.append(np.array([response[a:b].argmax(axis=0) + a for a, b in zip(bounds, stops)]))
        return np.concatenate(most, axis=1), places

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled, _ = self.pooled(ids, bounds)
        return _logistic((np.maximum(pooled + self.bias, 0) * self.output).sum(axis=1) + self.intercept)

    def weights(self) -> list[np.ndarray]:
        """All weights but the intercept, as arrays that can be changed in place."""
        return [self.vectors, *self.filters, self.bias, self.output]

    def learn(self, documents: list[np.ndarray], labels: np.ndarray, squares: list[np.ndarray],
              draw: np.random.Generator, batch: int = 64, rate: float = 0.02) -> None:
        """Take a step for every ``batch`` documents; ``squares`` sums up the squared slopes of ``weights()``."""
        def step(k: int, gradient: np.ndarray, rows=slice(None)) -> None:
            squares[k][rows] += gradient ** 2
            self.weights()[k][rows] -= rate * gradient / np.sqrt(squares[k][rows])

        for rows in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // batch)):
            ids, bounds = _joined([documents[i] for i in rows])
            pooled, places = self.pooled(ids, bounds, where=True)
            active = np.maximum(pooled + self.bias, 0)
            error = (_logistic(active @ self.output + self.intercept) - labels[rows]) / len(rows)
            back = error[:, None] * self.output * (active > 0)
            padded = np.concatenate((ids, np.zeros(max(WIDTHS), np.int64)))
            change = np.zeros((0, SIZE))
            touched = np.zeros(0, np.int64)
            for k, (kernel, at) in enumerate(zip(self.filters, places)):
                part = back[:, k * MAPS:(k + 1) * MAPS]
                slope = np.empty_like(kernel)
                for j in range(len(kernel)):
                    seen = padded[at + j]
                    slope[j] = np.einsum("dms,dm->sm", self.vectors[seen], part)
                    change = np.concatenate((change, (part[:, :, None] * kernel[j].T).reshape(-1, SIZE)))
                    touched = np.concatenate((touched, seen.reshape(-1)))
                step(1 + k, slope)
            unique, group = np.unique(touched, return_inverse=True)
            total = np.zeros((len(unique), SIZE))
            np.add.at(total, group, change)
            total[unique == 0] = 0
            step(0, total, unique)
            step(len(WIDTHS) + 1, back.sum(axis=0))
            step(len(WIDTHS) + 2, active.T @ error)
            self.intercept -= rate * float(error.sum())

    def margins(self, documents: list[np.ndarray], batch: int = 64) -> np.ndarray:
        """The log odds of every document's score."""
        scores = np.concatenate([np.empty(0), *(self.score(*_joined(documents[i:i + batch])) for i in range(0, len(documents), batch))])
        return np.log(np.clip(scores, 1e-9, 1) / np.clip(1 - scores, 1e-9, 1))

    def calibrate(self, margin: np.ndarray, labels: np.ndarray, languages: list[str | None], counts: np.ndarray) -> None:
        """Fit a scale and a shift of the output, and for every language with enough rows the threshold
        of the best F1 score, to ``counts`` documents of each kind.  A language is never an input of a score."""
        if 0 < (labels * counts).sum() < counts.sum():
            scale, shift = _calibrated(margin, labels, counts)
            self.output, self.intercept = self.output * scale, self.intercept * scale + shift
            self.thresholds = _thresholds(_logistic(margin * scale + shift), labels, languages, counts)


def _joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(documents), np.concatenate(([0], np.cumsum([len(d) for d in documents])))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, languages: list[str | None], epochs: int = 12, seed: int = 5) -> ToxicityNet:
    """Fit the network to four fifths of some texts at hand and calibrate it on the rest."""
    net, draw, labels = ToxicityNet.fresh(seed), np.random.default_rng(seed), np.asarray(labels, float)
    order = draw.permutation(len(labels))
    held, fitted = order[:len(order) // 5], order[len(order) // 5:]
    ids, bounds = hashed_words(*utf8(pa.array(texts, pa.string())))
    documents = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
    squares = [np.full(w.shape, 1e-6) for w in net.weights()]
    for _ in range(epochs if len(fitted) else 0):
        net.learn([documents[i] for i in fitted], labels[fitted], squares, draw)
    net.calibrate(net.margins([documents[i] for i in held]), labels[held], [languages[i] for i in held], np.ones(len(held)))
    return net


def _calibrated(margin: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """The scale and shift of a logistic fit of the labels, with a weak pull to 1 and 0."""
    x = np.stack((margin, np.ones_like(margin)), axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(25):
        p = _logistic(x @ w)
        slope = x.T @ (counts * (p - labels)) + (w - [1.0, 0.0])
        w -= np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def _thresholds(scores: np.ndarray, labels: np.ndarray, languages: list[str | None], counts: np.ndarray, least: int = 10) -> dict:
    """The threshold of the best F1 score by language; None stands for all languages together."""
    found = {}
    names = np.array([x or "" for x in languages])
    for name in {None, *languages}:
        rows = np.ones(len(scores), bool) if name is None else names == name
        positive = labels[rows] * counts[rows]
        if positive.sum() < least and name is not None:
            continue
        order = np.argsort(-scores[rows], kind="stable")
        f1 = 2 * np.cumsum(positive[order]) / (np.cumsum(counts[rows][order]) + positive.sum())
        found[name] = float(scores[rows][order][f1.argmax()])
    return found


def _labelled_words(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, language_col: str) -> DataFrame:
    """``place, label, lang, words``: the hashed words of every labelled document, and a hash of its id."""
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text"), F.col(language_col).cast("string").alias("lang")).join(
        broadcast_if_small(known), id_col).select(F.xxhash64(F.lit(3), id_col).alias("place"), "label", "lang", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds = hashed_words(*utf8(batch.column("text")))
            ids = ids.astype(np.uint16)
            packed = pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("place", "label", "lang")), packed],
                                             ["place", "label", "lang", "words"])

    return rows.mapInArrow(hashed, "place long, label double, lang string, words binary")


def _documents(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(w.as_buffer(), np.uint16).astype(np.int64) for w in batch.column("words")]


def _epoch(rows: DataFrame, net: ToxicityNet, squares: list[np.ndarray], tasks: int, seed: int) -> None:
    """Learn from all rows once; ``net`` and ``squares`` become the means of what the tasks reach."""
    shared = rows.sparkSession.sparkContext.broadcast((net, squares))
    size = 2 * sum(w.size for w in squares) + 2

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = shared.value
        own = ToxicityNet(own.vectors.copy(), [f.copy() for f in own.filters], own.bias.copy(), own.output.copy(), own.intercept, {})
        sums, draw, n = [s.copy() for s in sums], np.random.default_rng(seed), 0
        for batch in batches:
            if batch.num_rows:
                own.learn(_documents(batch), batch.column("label").to_numpy(), sums, draw)
                n += batch.num_rows
        total = np.concatenate([*(w.ravel() for w in (*own.weights(), *sums)), [own.intercept, 1]]) * n
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["total"])

    try:
        total = summed(rows.mapInArrow(learn, "total binary"), tasks, size).astype(float)
    finally:
        shared.destroy()
    if total[-1]:
        total, at = total / total[-1], 0
        for w in (*net.weights(), *squares):
            w[:] = total[at:at + w.size].reshape(w.shape)
            at += w.size
        net.intercept = float(total[-2])


def _margin_counts(rows: DataFrame, net: ToxicityNet) -> list:
    """How many rows have each language, label and margin in steps of a thousandth."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(1000 * shared.value.margins(_documents(batch))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label"), batch.column("lang")], ["step", "label", "lang"])

    return rows.mapInArrow(margins, "step long, label double, lang string").groupBy("step", "label", "lang").count().orderBy(
        "step", "label", "lang").collect()


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", language_col: str = "lang", epochs: int = 12, seed: int = 5) -> ToxicityNet:
    """Train on the texts of all labels: on four fifths, chosen by a hash of the ids, and calibrate on the rest."""
    words = _labelled_words(docs, labels, id_col, text_col, label_col, language_col).persist()
    net = ToxicityNet.fresh(seed)
    squares = [np.full(w.shape, 1e-6) for w in net.weights()]
    held = F.pmod("place", F.lit(5)) == 0
    try:
        tasks = max(1, min(words.count() // TASK_ROWS, docs.sparkSession.sparkContext.defaultParallelism))
        fitted = words.where(~held).repartition(tasks, "place").sortWithinPartitions("place", "label", "words").persist()
        try:
            for number in range(epochs):
                _epoch(fitted, net, squares, tasks, seed + number)
        finally:
            fitted.unpersist()
        found = _margin_counts(words.where(held), net)
    finally:
        words.unpersist()
    net.calibrate(np.array([r["step"] / 1000 for r in found]), np.array([r["label"] for r in found]), [r["lang"] for r in found],
                  np.array([r["count"] for r in found], float))
    return net


def toxicity_scores(docs: DataFrame, net: ToxicityNet, text_col: str = "text", language_col: str = "lang",
                    threshold: float = 0.3) -> DataFrame:
    """``docs`` without its text, with ``score``, ``predicted`` and ``flagged``.

    The score from 0 to 1 depends on the whole text alone; a null text is scored as an empty one.
    ``predicted`` is 1 from ``threshold`` on, ``flagged`` is true from the threshold calibrated for
    the row's language on.  Columns with the new names are replaced.
    """
    new = ["score", "predicted", "flagged"]
    rest = [c for c in docs.columns if c not in (*new, text_col)]
    shared = docs.sparkSession.sparkContext.broadcast(net)
    rows = docs.select(*rest, F.col(text_col).cast("string").alias("_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            ids, bounds = hashed_words(*utf8(batch.column("_text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(shared.value.score(ids, bounds).astype(float))],
                                             [*rest, "score"])

    out = rows.mapInArrow(scored, rows.select(*rest, F.lit(0.0).alias("score")).schema)
    general = net.thresholds.get(None, threshold)
    limit = F.lit(general)
    for name, value in net.thresholds.items():
        if name is not None:
            limit = F.when(F.col(language_col) == name, value).otherwise(limit)
    return out.withColumns({"predicted": (F.col("score") >= threshold).cast("int"), "flagged": F.col("score") >= limit})
