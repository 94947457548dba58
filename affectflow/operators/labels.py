"""Label harmonisation and label statistics.

Label maps are small taxonomy tables (``label_maps``); mapping is a size-checked
broadcast join, so the corpus is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectflow.constants import (EKMAN_NEUTRAL_ID, EKMAN7, SCHEME_EKMAN7_IDS,
                                  SCHEME_EKMAN7_NAMES, SCHEME_PLUTCHIK9_WORDS,
                                  SCHEME_SOURCE28_NAMES)
from affectflow.functions import text as tx
from affectflow.operators.regroup import carried, exploded
from affectflow.operators.sizing import broadcast_if_small
from affectflow.sources.lexical import scheme


def map_labels_plutchik9(df: DataFrame, label_maps: DataFrame,
                         label_col: str = "sentiment") -> DataFrame:
    """Append class_id and class_name for a free-text sentiment word (NULL if unknown).

    The word is stripped of Python whitespace and lower-cased before an exact match.
    """
    words = broadcast_if_small(scheme(label_maps, SCHEME_PLUTCHIK9_WORDS).select(
        F.col("source_label").alias("__src"), "class_id", "class_name"))
    keyed = df.withColumn("__src_key", F.lower(tx.py_strip(label_col)))
    return keyed.join(words, keyed["__src_key"] == words["__src"], "left").drop("__src_key", "__src")


def filter_single_label(df: DataFrame, ids_col: str = "label_ids",
                        out_col: str = "label_id") -> DataFrame:
    """Keep rows with exactly one label id and extract it."""
    return df.where(F.size(ids_col) == 1).withColumn(out_col, F.get(F.col(ids_col), 0))


def id_names(label_maps: DataFrame) -> DataFrame:
    """(source_id, name) of the 28-emotion id list."""
    return scheme(label_maps, SCHEME_SOURCE28_NAMES).select(
        "source_id", F.col("class_name").alias("name"))


def resolve_label_names(df: DataFrame, label_maps: DataFrame, key: str = "comment_id",
                        ids_col: str = "label_ids", out_col: str = "label_names") -> DataFrame:
    """Map each id of an array to its emotion name, position by position (NULL if unknown).

    Ids are exploded with their positions, joined to the (size-checked, broadcast)
    id list and regrouped by ``key``; other columns ride through the aggregate.
    When ``df`` is hash-partitioned by ``key`` (as after deduplication on it) the
    regroup adds no shuffle.
    """
    names = broadcast_if_small(id_names(label_maps).select(
        F.col("source_id").alias("__sid"), F.col("name").alias("__name")))
    carry = [c for c in df.columns if c != key]
    ids = exploded(df, key, ids_col, "__id", carry)
    joined = ids.join(names, ids["__id"] == names["__sid"], "left")
    entry = F.when(F.col("__pos").isNotNull(),
                   F.struct(F.col("__pos").alias("p"), F.col("__name").alias("n")))
    out = joined.groupBy(key).agg(*carried(carry),
                                  F.array_sort(F.collect_list(entry)).alias("__e"))
    return out.withColumn(out_col, F.transform("__e", lambda e: e["n"])).drop("__e")


def map_names_ekman7(df: DataFrame, label_maps: DataFrame, id_col: str = "label_id") -> DataFrame:
    """Resolve a single emotion id to its name, then to an Ekman-7 class; drop unmapped rows."""
    names = broadcast_if_small(id_names(label_maps).select(
        F.col("source_id").alias("__sid"), F.col("name").alias("__name")))
    ekman = broadcast_if_small(scheme(label_maps, SCHEME_EKMAN7_NAMES).select(
        F.col("source_label").alias("__ename"), "class_id", "class_name"))
    named = df.join(names, df[id_col] == names["__sid"], "inner")
    return named.join(ekman, named["__name"] == ekman["__ename"], "inner").drop(
        "__sid", "__name", "__ename")


def map_ids_ekman7(df: DataFrame, label_maps: DataFrame, id_col: str = "label") -> DataFrame:
    """Map an integer emotion id to an Ekman-7 class; unknown or NULL ids become Neutral."""
    ids = broadcast_if_small(scheme(label_maps, SCHEME_EKMAN7_IDS).select(
        F.col("source_id").alias("__sid"), F.col("class_id").alias("__cid"),
        F.col("class_name").alias("__cname")))
    joined = df.join(ids, df[id_col] == ids["__sid"], "left")
    return joined.withColumns({
        "class_id": F.coalesce(F.col("__cid"), F.lit(EKMAN_NEUTRAL_ID)),
        "class_name": F.coalesce(F.col("__cname"), F.lit(EKMAN7[EKMAN_NEUTRAL_ID])),
    }).drop("__sid", "__cid", "__cname")


def map_ids_plutchik9(df: DataFrame, label_maps: DataFrame, id_col: str) -> DataFrame:
    """Resolve an emotion id to its name and match that as a sentiment word; rows without a class are dropped."""
    words = scheme(label_maps, SCHEME_PLUTCHIK9_WORDS).select(F.col("source_label").alias("name"), "class_id", "class_name")
    classes = broadcast_if_small(id_names(label_maps).join(words, "name").select(
        F.col("source_id").alias("__sid"), "class_id", "class_name"))
    return df.join(classes, df[id_col] == classes["__sid"]).drop("__sid")


def balanced_class_weights(train: DataFrame, label_cols: list[str]) -> DataFrame:
    """``n / (k * n_c)`` for every class present in ``train``.

    The counts are aggregated first; the totals come from a window over that
    per-class table (one row per class), never over corpus rows.
    """
    counts = train.groupBy(*label_cols).agg(F.count(F.lit(1)).alias("train_rows"))
    everything = Window.partitionBy()
    n = F.sum("train_rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.withColumn("weight", n / (k * F.col("train_rows")))


def split_summary(df: DataFrame, split_col: str = "split", label_col: str = "label",
                  low: int = 0, high: int = 27) -> DataFrame:
    """Rows, label range, NULL labels and out-of-range labels per split."""
    lab = F.col(label_col)
    return df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(lab).alias("min_label"),
        F.max(lab).alias("max_label"),
        F.count_if(lab.isNull()).alias("null_labels"),
        F.count_if((lab < low) | (lab > high)).alias("out_of_range"),
    )


def label_id_distribution(df: DataFrame, label_maps: DataFrame, split_col: str = "split",
                          ids_col: str = "label_ids") -> DataFrame:
    """Per split and label id: comments carrying the id and their share of the split."""
    per_split = df.groupBy(split_col).agg(F.count(F.lit(1)).alias("__split_rows"))
    ids = df.select(split_col, F.explode(F.array_distinct(ids_col)).alias("label_id"))
    counts = ids.groupBy(split_col, "label_id").agg(F.count(F.lit(1)).alias("comments"))
    names = broadcast_if_small(id_names(label_maps).select(
        F.col("source_id").alias("__sid"), F.col("name").alias("label_name")))
    out = counts.join(per_split, split_col).join(
        names, F.col("label_id") == F.col("__sid"), "left")
    return out.select(split_col, "label_id", "label_name", "comments",
                      (F.col("comments") / F.col("__split_rows")).alias("share"))
