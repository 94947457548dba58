"""Evaluation jobs over stored model outputs (the ``predictions`` table).

Groups are (run_id, model, epoch, fold); a NULL epoch or fold is a group value
of its own.  Every job starts from the same per-(group, label, prediction)
count table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.constants import PLUTCHIK9
from affectflow.functions import text as tx
from affectflow.functions.times import utc_date
from affectflow.operators import metrics as mx
from affectflow.operators.posts import clean_platform
from affectflow.plans.common import latest_posts
from affectflow.session import job_dir
from affectflow.sources import tables
from affectflow.plans import sql_parts as sq
from affectflow.session import write_mode

G = mx.GROUPS


def evaluation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mx.evaluation_rows(tables.read_predictions(spark, folder))


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return mx.confusion_cells(evaluation_rows(spark, folder), G)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return mx.confusion_matrix(cells(spark, folder), G)


def confusion_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return mx.confusion_normalized(confusion_matrix(spark, folder), G)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return mx.accuracy(cells(spark, folder), G).select(*G, "rows", "correct", "accuracy")


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mx.per_class_metrics(cells(spark, folder), G).select(
        *G, "class", "support", "predicted", "true_positives", "precision", "recall", "f1")


def averaged_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mx.averaged_metrics(mx.per_class_metrics(cells(spark, folder), G), G).select(
        *G, "rows", "precision_macro", "recall_macro", "f1_macro",
        "precision_weighted", "recall_weighted", "f1_weighted")


def per_class_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return mx.per_class_accuracy(cells(spark, folder), G).select(
        *G, "class", "rows", "correct", "accuracy")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    c = cells(spark, folder)
    pc = mx.per_class_metrics(c, G)
    return mx.classification_report(pc, mx.accuracy(c, G), mx.averaged_metrics(pc, G), G).select(
        *G, "row_order", "row_name", "precision", "recall", "f1", "support")


def evaluate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Every model group's quality by platform, country and month of the scored posts.

    A prediction whose post is missing has a NULL value in all three dimensions.
    """
    posts = latest_posts(spark, folder).select(
        "post_id", clean_platform("platform").alias("platform"), tx.py_strip("country").alias("country"),
        F.date_format(utc_date("posted_at"), "yyyy-MM").alias("month"))
    rows = evaluation_rows(spark, folder).select(*G, "label", "prediction", "post_id")
    return mx.segment_metrics(rows.join(posts, "post_id", "left"), G, ["platform", "country", "month"]).select(
        *G, "dimension", "value", "rows", "accuracy", "f1_macro", "accuracy_gap")


def fold_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    avg = averaged_metrics(spark, folder).where(F.col("fold").isNotNull())
    keys = ["run_id", "model", "fold"]
    return mx.fold_score_summary(avg.select(*keys, "f1_macro"), keys).select(
        *keys, "f1_macro", "folds", "mean_f1", "std_f1")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    c = cells(spark, folder).where(F.col("epoch").isNull() & F.col("fold").isNull())
    keys = ["run_id", "model"]
    c = c.drop("epoch", "fold")
    pc = mx.per_class_metrics(c, keys)
    out = mx.compare_models(mx.accuracy(c, keys), mx.averaged_metrics(pc, keys), keys, ["run_id"])
    return out.select(*keys, "accuracy", "precision_macro", "recall_macro", "f1_macro",
                      "f1_weighted", "rank")


def paired_significance(spark: SparkSession, folder: str) -> DataFrame:
    scores = fold_score_summary(spark, folder).select("run_id", "model", "fold", "f1_macro")
    return mx.paired_significance(scores, ["run_id"]).select(
        "run_id", "model_a", "model_b", "folds", "mean_a", "mean_b", "std_a", "std_b",
        "t_statistic", "p_value", "cohens_d", "significant", "winner")


def best_checkpoint(spark: SparkSession, folder: str, selection_split: str = "test") -> DataFrame:
    rows = evaluation_rows(spark, folder).where(
        (F.col("split") == selection_split) & F.col("epoch").isNotNull())
    c = mx.confusion_cells(rows, G)
    avg = mx.averaged_metrics(mx.per_class_metrics(c, G), G)
    return mx.best_epoch(avg, ["run_id", "model"]).select(
        "run_id", "model", "best_epoch", "best_f1_macro", "epochs")


def logits_to_label(spark: SparkSession, folder: str, class_names: list[str] = PLUTCHIK9) -> DataFrame:
    """Index of the first largest logit and its Plutchik-9 name."""
    preds = tables.read_predictions(spark, folder).where(
        F.col("logits").isNotNull() & (F.size("logits") > 0)).dropDuplicates(["pred_id"])
    idx = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    names = F.array(*[F.lit(n) for n in class_names])
    return preds.select("pred_id", idx.alias("predicted_index")).withColumn(
        "predicted_class", F.try_element_at(names, F.col("predicted_index") + 1))


def write_evaluation_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per model group, plus the evaluated rows as their own table."""
    out_dir = out_dir or job_dir(spark, "evaluation")
    rows = evaluation_rows(spark, folder)
    bundle = mx.evaluation_bundle(mx.confusion_cells(rows, G), G)
    bundle.write.mode(write_mode(spark, path := os.path.join(out_dir, "metrics"))).json(path)
    rows.drop("logits").write.mode(write_mode(spark, path := os.path.join(out_dir, "predictions"))).parquet(path)
    return bundle


# Reference SQL (DuckDB) for the jobs above.
_G = "run_id, model, epoch, fold"
ACCURACY_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + " SELECT " + _G + ", sum(n)::BIGINT AS rows, "
    "sum(CASE WHEN label = prediction THEN n ELSE 0 END)::BIGINT AS correct, "
    "sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) AS accuracy FROM cells GROUP BY ALL"
)
PER_CLASS_METRICS_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + ", " + sq.PER_CLASS_CTE + " SELECT " + _G
    + ", class, support, predicted, true_positives, precision, recall, f1 FROM pc"
)
AVERAGED_METRICS_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + ", " + sq.PER_CLASS_CTE + ", " + sq.AVERAGED_CTE
    + " SELECT * FROM avgm"
)
PER_CLASS_ACCURACY_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + " SELECT " + _G + ", label AS class, sum(n)::BIGINT AS rows, "
    "sum(CASE WHEN label = prediction THEN n ELSE 0 END)::BIGINT AS correct, "
    "sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) AS accuracy FROM cells GROUP BY ALL"
)
CONFUSION_MATRIX_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + ", cls AS (SELECT DISTINCT " + _G + ", label AS c FROM cells "
    "UNION SELECT DISTINCT " + _G + ", prediction FROM cells) "
    "SELECT a.run_id, a.model, a.epoch, a.fold, a.c AS actual, b.c AS predicted, "
    "coalesce(x.n, 0)::BIGINT AS n FROM cls a JOIN cls b ON a.run_id = b.run_id AND a.model = b.model "
    "AND a.epoch IS NOT DISTINCT FROM b.epoch AND a.fold IS NOT DISTINCT FROM b.fold "
    "LEFT JOIN cells x ON x.run_id = a.run_id AND x.model = a.model "
    "AND x.epoch IS NOT DISTINCT FROM a.epoch AND x.fold IS NOT DISTINCT FROM a.fold "
    "AND x.label = a.c AND x.prediction = b.c"
)
CONFUSION_NORMALIZED_SQL = (
    "WITH m AS (" + CONFUSION_MATRIX_SQL + ") SELECT *, n / nullif(sum(n) OVER "
    "(PARTITION BY run_id, model, epoch, fold, actual), 0) AS share FROM m"
)
FOLD_SCORE_SUMMARY_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + ", " + sq.PER_CLASS_CTE + ", " + sq.AVERAGED_CTE
    + " SELECT run_id, model, fold, f1_macro, count(*) OVER w AS folds, avg(f1_macro) OVER w "
    "AS mean_f1, stddev_pop(f1_macro) OVER w AS std_f1 FROM avgm WHERE fold IS NOT NULL "
    "WINDOW w AS (PARTITION BY run_id, model)"
)
COMPARE_MODELS_SQL = (
    "WITH " + sq.EVAL_ROWS_CTE + ", " + sq.PER_CLASS_CTE + ", " + sq.AVERAGED_CTE
    + ", acc AS (SELECT " + _G + ", sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) "
    "AS accuracy FROM cells GROUP BY ALL) SELECT a.run_id, a.model, c.accuracy, a.precision_macro, "
    "a.recall_macro, a.f1_macro, a.f1_weighted, (row_number() OVER (PARTITION BY a.run_id "
    "ORDER BY a.f1_macro DESC, a.model))::INT AS rank FROM avgm a JOIN acc c ON a.run_id = c.run_id "
    "AND a.model = c.model AND c.epoch IS NULL AND c.fold IS NULL "
    "WHERE a.epoch IS NULL AND a.fold IS NULL"
)
BEST_CHECKPOINT_SQL = (
    "WITH ev AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY pred_id) = 1), "
    "rows_ AS (SELECT * FROM ev WHERE label IS NOT NULL AND prediction IS NOT NULL "
    "AND split = 'test' AND epoch IS NOT NULL), cells AS (SELECT " + _G + ", label, prediction, "
    "count(*) AS n FROM rows_ GROUP BY ALL), " + sq.PER_CLASS_CTE + ", " + sq.AVERAGED_CTE
    + " SELECT run_id, model, arg_min(epoch, (-f1_macro, epoch)) AS best_epoch, "
    "max(f1_macro) AS best_f1_macro, count(*) AS epochs FROM avgm GROUP BY run_id, model"
)
LOGITS_TO_LABEL_SQL = (
    "WITH ev AS (SELECT * FROM predictions WHERE logits IS NOT NULL AND len(logits) > 0 "
    "QUALIFY row_number() OVER (PARTITION BY pred_id) = 1) SELECT pred_id, "
    "(list_position(logits, list_max(logits)) - 1)::INT AS predicted_index, "
    "['anger', 'anticipation', 'disgust', 'fear', 'joy', 'neutral', 'sadness', 'surprise', "
    "'trust'][list_position(logits, list_max(logits))] AS predicted_class FROM ev"
)
EVALUATE_BY_SEGMENT_SQL = (
    "WITH " + sq.LATEST_POSTS_CTE + ", ev AS (SELECT * FROM predictions QUALIFY row_number() OVER "
    "(PARTITION BY pred_id) = 1), seg AS (SELECT " + _G + ", label, prediction, unnest([{'d': 'platform', 'v': "
    "lower(trim(platform, " + sq.PY_WHITESPACE_SQL + "))}, {'d': 'country', 'v': trim(country, "
    + sq.PY_WHITESPACE_SQL + ")}, {'d': 'month', 'v': strftime(posted_at, '%Y-%m')}]) AS s FROM ev LEFT JOIN latest "
    "USING (post_id) WHERE label IS NOT NULL AND prediction IS NOT NULL), "
    "base AS (SELECT " + _G + ", label, prediction, s.d AS dimension, s.v AS value FROM seg), "
    "roles AS (SELECT *, label AS class FROM base UNION ALL SELECT *, prediction FROM base WHERE prediction <> label), "
    "f AS (SELECT " + _G + ", dimension, value, class, 2.0 * count(*) FILTER (WHERE label = prediction) / "
    "(count(*) FILTER (WHERE label = class) + count(*) FILTER (WHERE prediction = class)) AS f1 FROM roles GROUP BY ALL), "
    "m AS (SELECT " + _G + ", dimension, value, avg(f1) AS f1_macro FROM f GROUP BY ALL), "
    "a AS (SELECT " + _G + ", dimension, value, count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS hits "
    "FROM base GROUP BY ALL) SELECT a.run_id, a.model, a.epoch, a.fold, a.dimension, a.value, a.rows, "
    "a.hits / a.rows AS accuracy, m.f1_macro, a.hits / a.rows - sum(a.hits) OVER w / sum(a.rows) OVER w AS accuracy_gap "
    "FROM a JOIN m ON a.run_id = m.run_id AND a.model = m.model AND a.epoch IS NOT DISTINCT FROM m.epoch "
    "AND a.fold IS NOT DISTINCT FROM m.fold AND a.dimension = m.dimension AND a.value IS NOT DISTINCT FROM m.value "
    "WINDOW w AS (PARTITION BY a.run_id, a.model, a.epoch, a.fold, a.dimension)"
)
