"""Classifier training on feature columns, returning pipelines that decode labels.

Labels are indexed in ascending code-point order unless a class order is given,
so probability vectors follow that order.  Fitted pipelines end with
``IndexToString`` and put the decoded class in ``predicted_label``.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.ml.kernel_svm import FourierFeatures, fit_machines, margins
from affectflow.ml.network import NetworkModel, train_network
from affectflow.ml.stages import ScaledLogisticRegression

LABEL_INDEX = "__label_idx"


def class_labels(df: DataFrame, label_col: str) -> list[str]:
    """Distinct labels in code-point order; the fitted model holds them all, too."""
    rows = df.select(label_col).where(F.col(label_col).isNotNull()).distinct().collect()
    return sorted(r[label_col] for r in rows)


def indexer(labels: list[str], label_col: str) -> StringIndexerModel:
    return StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=LABEL_INDEX,
                                          handleInvalid="error")


def decoder(labels: list[str]) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)


def _training_rows(train: DataFrame, *cols: str) -> DataFrame:
    """Only the columns a fit needs, persisted: the label scan, the weight sum and
    the optimiser's first pass then read features computed once."""
    return train.select(*[c for c in cols if c]).persist()


def fit_logistic(train: DataFrame, features_col: str, label_col: str, C: float,
                 labels: list[str] | None = None, weight_col: str = "",
                 max_iter: int = 1000, tol: float = 1e-6):
    """(model stages, labels) for a C-scaled multinomial logistic regression."""
    data = _training_rows(train, features_col, label_col, weight_col)
    try:
        labels = labels or class_labels(data, label_col)
        est = ScaledLogisticRegression(C=C, featuresCol=features_col, labelCol=LABEL_INDEX,
                                       weightCol=weight_col, maxIter=max_iter, tol=tol)
        model = est.fit(indexer(labels, label_col).transform(data))
    finally:
        data.unpersist()
    return [model, decoder(labels)], labels


def as_vector(df: DataFrame, array_col: str, out_col: str = "features") -> DataFrame:
    """Dense array<double> column -> ML vector column (JVM-side)."""
    return df.withColumn(out_col, array_to_vector(F.col(array_col)))


def scored(out: DataFrame, key: str, label_col: str) -> DataFrame:
    """key, label, prediction and probability (array in class order) of a scored frame."""
    return out.select(key, F.col(label_col).alias("label"),
                      F.col("predicted_label").alias("prediction"),
                      vector_to_array("probability").alias("probability"))


def fit_random_forest(train: DataFrame, features_col: str, label_col: str, num_trees: int = 100,
                      max_depth: int = 10, seed: int = 42, labels: list[str] | None = None):
    data = _training_rows(train, features_col, label_col)
    try:
        labels = labels or class_labels(data, label_col)
        rf = RandomForestClassifier(featuresCol=features_col, labelCol=LABEL_INDEX,
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)
        model = rf.fit(indexer(labels, label_col).transform(data))
    finally:
        data.unpersist()
    return [model, decoder(labels)], labels


def fit_mlp(train: DataFrame, features_col: str, label_col: str, key: str, hidden: list[int],
            max_iter: int = 500, seed: int = 42):
    """A feed-forward network that learns from all rows until its training loss stands still."""
    stages, labels, _, _ = fit_mlp_early_stopping(train, features_col, label_col, key, hidden, max_iter, seed, held_share=0.0)
    return stages, labels


def _hold_out(df: DataFrame, key: str, share: float, seed: int):
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:holdout:"), F.col(key).cast("string"))),
                           1, 8), 16, 10).cast("double") / float(16 ** 8)
    staged = df.withColumn("__u", h)
    return staged.where(F.col("__u") >= share).drop("__u"), staged.where(F.col("__u") < share).drop("__u")


def fit_mlp_early_stopping(train: DataFrame, features_col: str, label_col: str, key: str, hidden: list[int],
                           max_epochs: int = 500, seed: int = 42, n_features: int | None = None,
                           held_share: float = 0.1):
    """A network trained with early stopping: (stages, labels, epochs run, [(epoch, training loss)])."""
    data = _training_rows(train, key, features_col, label_col)
    try:
        labels = class_labels(data, label_col)
        n_features = n_features or data.select(features_col).first()[0].size
        layers, losses = train_network(indexer(labels, label_col).transform(data), features_col, LABEL_INDEX, key,
                                       [n_features, *hidden, len(labels)], max_epochs=max_epochs, held_share=held_share,
                                       seed=seed)
    finally:
        data.unpersist()
    return [NetworkModel.of(layers, features_col), decoder(labels)], labels, len(losses), list(enumerate(losses, 1))


def rbf_gamma(train: DataFrame, features_col: str) -> float:
    """1 / (n_features * variance of all training feature values)."""
    vals = train.select(vector_to_array(features_col).alias("__a"))
    row = vals.select(F.size("__a").alias("d"), F.explode("__a").alias("x")).agg(
        F.first("d").alias("d"), F.var_pop("x").alias("v")).first()
    d, v = int(row["d"]), float(row["v"] or 0.0)
    return 1.0 / (d * v) if d and v > 0 else 1.0


def fit_kernel_svm(train: DataFrame, features_col: str, label_col: str, key: str, C: float = 1.0,
                   n_components: int = 512, seed: int = 42, labels: list[str] | None = None):
    """Approximate RBF-kernel SVM (one-vs-rest linear SVMs on random Fourier features)
    with probabilities from a logistic calibration of the margins on held-out rows.

    Returns a function mapping a frame with ``features_col`` to a scored frame, and
    the labels.
    """
    labels = labels or class_labels(train, label_col)
    n_input = len(train.select(features_col).first()[0])
    features = FourierFeatures(n_input, rbf_gamma(train, features_col), n_components, seed)
    fit_rows, cal_rows = _hold_out(indexer(labels, label_col).transform(train), key, 0.2, seed)
    weights = fit_machines(fit_rows, features_col, LABEL_INDEX, key, features, len(labels), C)

    def with_margins(df: DataFrame) -> DataFrame:
        return df.withColumn("__margins", margins(features_col, features, weights))

    cal = _training_rows(with_margins(cal_rows), "__margins", LABEL_INDEX)
    try:
        calib = ScaledLogisticRegression(C=1.0, featuresCol="__margins", labelCol=LABEL_INDEX, maxIter=200).fit(cal)
    finally:
        cal.unpersist()
    dec = decoder(labels)

    def score(df: DataFrame) -> DataFrame:
        return dec.transform(calib.transform(with_margins(df)))

    return score, labels
