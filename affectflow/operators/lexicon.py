"""Lexicon scoring: per-document category counts, shares and the dominant emotion.

Scoring reads the raw text: tokens are case-kept runs of Unicode letters, each
occurrence counts once per category the word carries, negation is ignored.  A
lexicon that every task can hold is looked up inside each row; with a larger one,
tokens are exploded, joined to a one-row-per-word flag table and aggregated by
document key.  Documents without hits are kept with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.constants import EMOTIONS, LEXICON_CATEGORIES, NEUTRAL
from affectflow.functions import text as tx
from affectflow.operators.lookups import summed_flags
from affectflow.operators.regroup import carried, exploded
from affectflow.operators.sizing import is_small
from affectflow.sources.lexical import lexicon_flags


def emotion_counts(df: DataFrame, pairs: DataFrame, key: str = "post_id",
                   text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """Append ten bigint count columns (Lexicon-10) to ``df``, one row per ``key``.

    ``pairs`` is the distinct (word, category) lexicon.  By default tokens are the
    letter runs of ``text_col`` (NULL read as empty); pass ``tokens_col`` to score
    a prepared token array instead.
    """
    flags = lexicon_flags(pairs)
    toks = F.col(tokens_col) if tokens_col else tx.letter_runs(tx.prepare_text(text_col))
    carry = [c for c in df.columns if c != key]
    if is_small(flags):
        counts = df.select(key, *carry, summed_flags(toks, flags).alias("__counts"))
        return counts.select(key, *carry, *[F.col("__counts")[i].alias(c) for i, c in enumerate(LEXICON_CATEGORIES)])
    words = exploded(df, key, toks, "__word", carry)
    joined = words.join(flags, words["__word"] == flags["word"], "left")
    return joined.groupBy(key).agg(
        *carried(carry),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in LEXICON_CATEGORIES],
    )


def scores_from_counts(df: DataFrame) -> DataFrame:
    """Replace the ten count columns by their shares of the ten-category total."""
    total = sum((F.col(c) for c in LEXICON_CATEGORIES), F.lit(0))
    return df.withColumns({
        c: F.when(total == 0, F.lit(0.0)).otherwise(F.col(c) / total)
        for c in LEXICON_CATEGORIES
    })


def dominant_from_counts(cols=EMOTIONS) -> F.Column:
    """Name of the emotion with most hits (first in Lexicon-10 order), else neutral."""
    top = F.greatest(*[F.col(c) for c in cols])
    expr = F.when(top == 0, F.lit(NEUTRAL))
    for c in cols:
        expr = expr.when(F.col(c) == top, F.lit(c))
    return expr


def emotion_features(df: DataFrame, pairs: DataFrame, key: str = "post_id",
                     text_col: str = "text") -> DataFrame:
    """Append the ten scores and ``dominant_emotion`` (counting once)."""
    counts = emotion_counts(df, pairs, key, text_col)
    dom = counts.withColumn("dominant_emotion", dominant_from_counts())
    return scores_from_counts(dom)


def with_dominant_emotion(df: DataFrame, pairs: DataFrame, key: str = "post_id",
                          text_col: str = "text") -> DataFrame:
    """Append only ``dominant_emotion`` (the weak label)."""
    counts = emotion_counts(df, pairs, key, text_col)
    return counts.withColumn("dominant_emotion", dominant_from_counts()).drop(*LEXICON_CATEGORIES)


def emotion_vector_col() -> F.Column:
    """The ten score columns as one array<double> in Lexicon-10 order."""
    return F.array(*[F.col(c).cast("double") for c in LEXICON_CATEGORIES])


def emotion_profile(counts_and_scores: DataFrame, key: str = "post_id") -> DataFrame:
    """Long form: ten rows per document with hits, score and the dominant emotion.

    Expects the ten count columns suffixed ``_n`` and the ten score columns.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(f"{c}_n").alias("hits"),
                 F.col(c).alias("score"))
        for c in LEXICON_CATEGORIES
    ])
    return counts_and_scores.select(key, "dominant_emotion", F.inline(entries)).select(
        key, "category", "hits", "score", "dominant_emotion")


def label_distribution(df: DataFrame, label_col: str, count_name: str = "posts") -> DataFrame:
    """Count and percentage per label, largest first, ties by label (NULL last)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias(count_name))
    # The window runs over the aggregated labels only, never over corpus rows.
    total = F.sum(count_name).over(__all_rows())
    return (
        counts.withColumn("percentage", F.col(count_name) * 100.0 / total)
        .orderBy(F.col(count_name).desc(), F.col(label_col).asc_nulls_last())
    )


def __all_rows():
    from pyspark.sql import Window
    return Window.partitionBy()
