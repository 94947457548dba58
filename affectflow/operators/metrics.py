"""Classification metrics over any (group..., label, prediction) table.

Every metric derives from one aggregate, the count of rows per group, label and
prediction.  That table has at most groups x classes^2 rows whatever the size of
the scored data, so everything after the first (partially aggregated) shuffle is
small.  Group columns may hold NULL, which is a group value of its own; joins
between per-group tables therefore use null-safe equality.

Zero denominators give 0 for precision, recall and F1.  Macro averages run over
the union of true and predicted classes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = ["run_id", "model", "epoch", "fold"]


def evaluation_rows(predictions: DataFrame, key: str = "pred_id") -> DataFrame:
    """Distinct scored rows with both label and prediction present."""
    return predictions.dropDuplicates([key]).where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull())


def confusion_cells(df: DataFrame, groups: list[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """(groups..., label, prediction, n): the one aggregate every metric reads."""
    return df.groupBy(*groups, F.col(label).alias("label"),
                      F.col(prediction).alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def join_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Join per-group tables on the group columns with NULL-safe equality."""
    if not groups:
        return left.join(right, how=how) if how != "inner" else left.join(right)
    r = right.select(*[F.col(g).alias(f"__r_{g}") for g in groups],
                     *[c for c in right.columns if c not in groups])
    cond = reduce(lambda a, b: a & b, [left[g].eqNullSafe(r[f"__r_{g}"]) for g in groups])
    return left.join(r, cond, how).drop(*[f"__r_{g}" for g in groups])


def _div0(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


def accuracy(cells: DataFrame, groups: list[str]) -> DataFrame:
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    out = cells.groupBy(*groups).agg(F.sum("n").alias("rows"), F.sum(hit).alias("correct"))
    return out.withColumn("accuracy", (F.col("correct") / F.col("rows")).cast("double"))


def per_class_metrics(cells: DataFrame, groups: list[str]) -> DataFrame:
    """support, predicted, true_positives, precision, recall, f1 per class of the union."""
    as_true = F.struct(F.col("label").alias("class"), F.col("n").alias("support"),
                       F.lit(0).cast("bigint").alias("predicted"),
                       F.when(F.col("label") == F.col("prediction"), F.col("n"))
                       .otherwise(0).cast("bigint").alias("tp"))
    as_pred = F.struct(F.col("prediction").alias("class"), F.lit(0).cast("bigint").alias("support"),
                       F.col("n").alias("predicted"), F.lit(0).cast("bigint").alias("tp"))
    roles = cells.select(*groups, F.inline(F.array(as_true, as_pred)))
    pc = roles.groupBy(*groups, "class").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
        F.sum("tp").alias("true_positives"))
    p = _div0(F.col("true_positives"), F.col("predicted"))
    r = _div0(F.col("true_positives"), F.col("support"))
    pc = pc.withColumns({"precision": p, "recall": r})
    return pc.withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))


def averaged_metrics(per_class: DataFrame, groups: list[str]) -> DataFrame:
    rows = F.sum("support")
    return per_class.groupBy(*groups).agg(
        rows.alias("rows"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
        _div0(F.sum(F.col("precision") * F.col("support")), rows).alias("precision_weighted"),
        _div0(F.sum(F.col("recall") * F.col("support")), rows).alias("recall_weighted"),
        _div0(F.sum(F.col("f1") * F.col("support")), rows).alias("f1_weighted"),
    )


def per_class_accuracy(cells: DataFrame, groups: list[str]) -> DataFrame:
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    out = cells.groupBy(*groups, F.col("label").alias("class")).agg(
        F.sum("n").alias("rows"), F.sum(hit).alias("correct"))
    return out.withColumn("accuracy", (F.col("correct") / F.col("rows")).cast("double"))


def segment_metrics(df: DataFrame, groups: list[str], dimensions: list[str]) -> DataFrame:
    """Quality per group and value of each dimension: rows, accuracy, f1_macro and accuracy_gap,
    the distance to the accuracy of the whole group.

    ``df`` has one scored row per line with ``label``, ``prediction`` and the dimension columns.
    Grouping sets count the cells of all dimensions in one aggregate; ``grouping`` tells a NULL
    value, which is a value of its own, from a dimension that a set leaves out.
    """
    cell = [*groups, "label", "prediction"]
    counted = df.groupingSets([[*cell, d] for d in dimensions], *cell, *dimensions).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(d).alias(f"__{d}") for d in dimensions])
    name = F.coalesce(*[F.when(F.col(f"__{d}") == 0, F.lit(d)) for d in dimensions])
    value = F.coalesce(*[F.when(F.col(f"__{d}") == 0, F.col(d).cast("string")) for d in dimensions])
    cells = counted.select(*cell, "n", name.alias("dimension"), value.alias("value"))
    keys = [*groups, "dimension", "value"]
    acc = accuracy(cells, keys)
    f1 = averaged_metrics(per_class_metrics(cells, keys), keys).select(*keys, "f1_macro")
    whole = Window.partitionBy(*groups, "dimension")
    gap = F.col("accuracy") - F.sum("correct").over(whole) / F.sum("rows").over(whole)
    return join_groups(acc, f1, keys).withColumn("accuracy_gap", gap).drop("correct")


def _group_cells(cells: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group: its cell list, sorted union classes and sorted true classes."""
    return cells.groupBy(*groups).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("label", "prediction")))))
        .alias("classes"),
        F.array_sort(F.collect_set("label")).alias("true_classes"),
    )


def _cell_count(cells_col, actual, predicted) -> F.Column:
    hits = F.filter(cells_col, lambda c: (c["label"] == actual) & (c["prediction"] == predicted))
    return F.coalesce(F.get(hits, 0)["n"], F.lit(0).cast("bigint"))


def confusion_matrix(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Long form over the union of classes: one row per (actual, predicted), zeros included."""
    grouped = _group_cells(cells, groups)
    grid = grouped.select(*groups, "cells", F.explode("classes").alias("actual"), "classes") \
        .select(*groups, "cells", "actual", F.explode("classes").alias("predicted"))
    return grid.select(*groups, "actual", "predicted",
                       _cell_count(F.col("cells"), F.col("actual"), F.col("predicted")).alias("n"))


def confusion_normalized(confusion: DataFrame, groups: list[str]) -> DataFrame:
    """Each cell over its actual-class row total; NULL when that class has no rows."""
    row_total = F.sum("n").over(Window.partitionBy(*groups, "actual"))
    return confusion.withColumn("share", F.try_divide(F.col("n"), F.nullif(row_total, F.lit(0)))
                                .cast("double"))


def classification_report(per_class: DataFrame, acc: DataFrame, avg: DataFrame,
                          groups: list[str]) -> DataFrame:
    """Class rows (by code point), then 'accuracy', 'macro avg', 'weighted avg'."""
    order = Window.partitionBy(*groups).orderBy("class")
    classes = per_class.select(
        *groups, (F.row_number().over(order) - 1).alias("row_order"),
        F.col("class").alias("row_name"), "precision", "recall", "f1", "support")
    k = per_class.groupBy(*groups).agg(F.count(F.lit(1)).alias("__k"))
    summary = join_groups(join_groups(acc, avg.drop("rows"), groups), k, groups)
    nul = F.lit(None).cast("double")
    rows = [
        (0, "accuracy", nul, nul, F.col("accuracy")),
        (1, "macro avg", F.col("precision_macro"), F.col("recall_macro"), F.col("f1_macro")),
        (2, "weighted avg", F.col("precision_weighted"), F.col("recall_weighted"),
         F.col("f1_weighted")),
    ]
    tail = summary.select(*groups, F.inline(F.array(*[
        F.struct((F.col("__k") + i).cast("int").alias("row_order"), F.lit(name).alias("row_name"),
                 p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 F.col("rows").alias("support"))
        for i, name, p, r, f in rows])))
    return classes.withColumn("row_order", F.col("row_order").cast("int")).unionByName(tail)


def fold_score_summary(avg: DataFrame, groups: list[str], fold: str = "fold") -> DataFrame:
    """Per fold macro F1 with the model's fold count, mean and population deviation."""
    model_groups = [g for g in groups if g != fold]
    w = Window.partitionBy(*model_groups)
    scored = avg.where(F.col(fold).isNotNull()).select(*groups, "f1_macro")
    return scored.withColumns({
        "folds": F.count(F.lit(1)).over(w),
        "mean_f1": F.avg("f1_macro").over(w),
        "std_f1": F.stddev_pop("f1_macro").over(w),
    })


def compare_models(acc: DataFrame, avg: DataFrame, groups: list[str],
                   within: list[str], model: str = "model") -> DataFrame:
    """One row per model with headline metrics and rank by macro F1 within ``within``."""
    both = join_groups(acc.select(*groups, "accuracy"), avg.drop("rows"), groups)
    order = Window.partitionBy(*within).orderBy(F.col("f1_macro").desc(), F.col(model))
    return both.withColumn("rank", F.row_number().over(order).cast("int"))


def t_test_p_value(t: F.Column, dof: F.Column) -> F.Column:
    """Two-sided Student t p-value: I_x(v/2, 1/2) with x = v / (v + t^2)."""
    x = (dof / (dof + t * t)).cast("double")
    beta = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x, (dof / 2.0).cast("double"), F.lit(0.5).cast("double"))
    return beta.cast("double")


def paired_significance(scores: DataFrame, within: list[str], model: str = "model",
                        fold: str = "fold", score: str = "f1_macro",
                        alpha: float = 0.05) -> DataFrame:
    """Paired t-test of every model pair over the folds both have."""
    a = scores.select(*within, fold, F.col(model).alias("model_a"), F.col(score).alias("s_a"))
    b = scores.select(*[F.col(w).alias(f"__b_{w}") for w in within],
                      F.col(fold).alias("__b_fold"),
                      F.col(model).alias("model_b"), F.col(score).alias("s_b"))
    cond = reduce(lambda x, y: x & y,
                  [a[w].eqNullSafe(b[f"__b_{w}"]) for w in within]
                  + [a[fold] == b["__b_fold"], a["model_a"] < b["model_b"]])
    pairs = a.join(b, cond).withColumn("__d", F.col("s_a") - F.col("s_b"))
    agg = pairs.groupBy(*within, "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("s_a").alias("mean_a"), F.avg("s_b").alias("mean_b"),
        F.stddev_pop("s_a").alias("std_a"), F.stddev_pop("s_b").alias("std_b"),
        F.avg("__d").alias("__md"), F.stddev_samp("__d").alias("__sd"),
    )
    ok = (F.col("folds") >= 2) & F.col("__sd").isNotNull() & (F.col("__sd") > 0)
    d = F.when(ok, F.col("__md") / F.col("__sd"))
    out = agg.withColumn("cohens_d", d).withColumn(
        "t_statistic", F.col("cohens_d") * F.sqrt(F.col("folds").cast("double")))
    out = out.withColumn("p_value", F.when(ok, t_test_p_value(F.col("t_statistic"),
                                                              (F.col("folds") - 1).cast("double"))))
    sig = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    out = out.withColumn("significant", sig).withColumn(
        "winner", F.when(sig & (F.col("mean_a") > F.col("mean_b")), F.col("model_a"))
        .when(sig, F.col("model_b")))
    return out.drop("__md", "__sd")


def best_epoch(avg: DataFrame, within: list[str], epoch: str = "epoch") -> DataFrame:
    """Epoch with the best macro F1 per ``within`` group; ties to the earliest epoch."""
    scored = avg.where(F.col(epoch).isNotNull())
    w = Window.partitionBy(*within)
    order = w.orderBy(F.col("f1_macro").desc(), F.col(epoch))
    ranked = scored.withColumns({"__rn": F.row_number().over(order),
                                 "epochs": F.count(F.lit(1)).over(w)})
    return ranked.where(F.col("__rn") == 1).select(
        *within, F.col(epoch).alias("best_epoch"), F.col("f1_macro").alias("best_f1_macro"),
        "epochs")


def evaluation_bundle(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: accuracy, macro/weighted scores (union of classes), the true classes,
    per-class scores and the confusion matrix over the true classes only."""
    pc = per_class_metrics(cells, groups)
    avg = averaged_metrics(pc, groups).drop("rows")
    acc = accuracy(cells, groups).select(*groups, "accuracy")
    grouped = _group_cells(cells, groups)
    true_pc = join_groups(
        pc, grouped.select(*groups, "true_classes"), groups).where(
        F.array_contains("true_classes", F.col("class")))
    per_class = true_pc.groupBy(*groups).agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("class", F.struct("precision", "recall", "f1"))))).alias("per_class"))
    matrix = grouped.select(*groups, F.col("true_classes").alias("classes"), F.transform(
        "true_classes", lambda a: F.transform(
            "true_classes", lambda p: _cell_count(F.col("cells"), a, p))).alias("confusion_matrix"))
    out = join_groups(join_groups(join_groups(acc, avg, groups), matrix, groups), per_class,
                      groups, "left")
    return out.select(*groups, "accuracy", "precision_macro", "precision_weighted",
                      "recall_macro", "recall_weighted", "f1_macro", "f1_weighted",
                      "classes", "per_class", "confusion_matrix")
