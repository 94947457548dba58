"""Lexical resources as clean lookup tables.

The emotion lexicon, stop list, lemma dictionary, word vectors and label maps
arrive as tables.  These functions remove repeated rows, check the invariants
later joins rely on (one lemma per word, one vector width), and keep words
exactly as stored: matching everywhere is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.constants import LEXICON_CATEGORIES


def lexicon_pairs(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, category) pairs with association 1."""
    return (
        lexicon.where(F.col("association") == 1)
        .select("word", "category")
        .dropDuplicates(["word", "category"])
    )


def lexicon_flags(pairs: DataFrame) -> DataFrame:
    """One row per lexicon word with a 0/1 int column per Lexicon-10 category."""
    return pairs.groupBy("word").agg(*[
        F.max(F.when(F.col("category") == c, 1).otherwise(0)).alias(c)
        for c in LEXICON_CATEGORIES
    ])


def distinct_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, case kept."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def lemma_pairs(lemma_forms: DataFrame, check: bool = True) -> DataFrame:
    """Distinct (word, lemma) pairs; fails if a word has two different lemmas."""
    pairs = lemma_forms.select("word", "lemma").dropDuplicates(["word", "lemma"])
    if check:
        clash = pairs.groupBy("word").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise ValueError(f"lemma dictionary maps {clash[0]['word']!r} to several lemmas")
    return pairs


def word_vector_width(word_vectors: DataFrame) -> int:
    """The vector length shared by the table: its most common length."""
    row = (
        word_vectors.groupBy(F.size("vector").alias("dim")).count()
        .orderBy(F.col("count").desc(), F.col("dim")).first()
    )
    if row is None:
        raise ValueError("word-vector table is empty")
    return int(row["dim"])


def split_word_vectors(word_vectors: DataFrame, dim: int | None = None):
    """(clean, quarantined, dim): rows of the right width without NULL/NaN elements,
    words present once; the rest with a reason."""
    if dim is None:
        dim = word_vector_width(word_vectors)
    bad_value = F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    counted = word_vectors.withColumn(
        "__copies", F.count(F.lit(1)).over(__word_window())
    )
    reason = (
        F.when(F.col("word").isNull(), F.lit("missing_word"))
        .when(F.col("vector").isNull(), F.lit("missing_vector"))
        .when(F.size("vector") != dim, F.lit("wrong_width"))
        .when(bad_value, F.lit("missing_value"))
        .when(F.col("__copies") > 1, F.lit("repeated_word"))
    )
    tagged = counted.withColumn("reason", reason).drop("__copies")
    clean = (
        tagged.where(F.col("reason").isNull())
        .select("word", "vector", F.lit(dim).cast("int").alias("dim"))
    )
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined, dim


def __word_window():
    from pyspark.sql import Window
    return Window.partitionBy("word")


def scheme(label_maps: DataFrame, name: str) -> DataFrame:
    """Rows of one label-map scheme, one row per source (label or id).

    Repeated rows count once; should a source ever carry two classes, the one
    with the smallest class id is kept, so joins never multiply corpus rows.
    """
    rows = label_maps.where(F.col("scheme") == name).drop("scheme")
    key = "source_id" if name in ("ekman7_ids", "source28_names") else "source_label"
    best = F.min_by(F.struct("class_id", "class_name", "source_label", "source_id"),
                    F.struct("class_id", "class_name"))
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("__b")).select(
        *[F.col("__b")[c].alias(c) for c in ("source_label", "source_id", "class_id", "class_name")])


def one_lemma_per_word(lemmas: DataFrame) -> DataFrame:
    """(word, lemma) with one lemma per word (the smallest, should a word have two)."""
    return lemmas.groupBy("word").agg(F.min("lemma").alias("lemma"))


def one_vector_per_word(vectors: DataFrame) -> DataFrame:
    """(word, vector) with one vector per word (the smallest, should a word repeat)."""
    return vectors.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("vector").alias("vector"))
