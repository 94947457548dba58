"""Feature jobs: n-grams, TF-IDF vocabulary and weights, word-vector features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.functions import text as tx
from affectflow.operators import features as fx
from affectflow.operators.lexicon import emotion_counts, emotion_vector_col, scores_from_counts
from affectflow.plans.common import lexicon
from affectflow.plans.label_jobs import map_names_ekman7
from affectflow.plans.text_jobs import post_tokens
from affectflow.session import stage_table
from affectflow.sources import tables
from affectflow.sources.lexical import one_vector_per_word, split_word_vectors


def processed_posts(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Latest posts with ``processed_text`` (cleaned tokens joined by spaces)."""
    return post_tokens(spark, folder, *cols).withColumn(
        "processed_text", F.array_join("tokens", " ")).drop("tokens")


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    docs = processed_posts(spark, folder)
    return fx.ngram_counts(docs, "post_id", "processed_text").select(
        "post_id", "term", F.col("n").cast("int").alias("n"), "count")


def _post_vocabulary(spark: SparkSession, folder: str, max_features: int = 5000):
    docs = processed_posts(spark, folder).persist()
    try:
        return fx.fit_vocabulary(docs, "processed_text", max_features, 5, 0.85)
    finally:
        docs.unpersist()


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    vocab, _ = _post_vocabulary(spark, folder)
    return fx.vocabulary_frame(spark, vocab).select("term", "df", "total_count", "term_index")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    vocab, _ = _post_vocabulary(spark, folder)
    return fx.vocabulary_frame(spark, vocab).select("term", "term_index", "df", "idf")


def tfidf_sublinear(spark: SparkSession, folder: str) -> DataFrame:
    # The cleaned corpus feeds the vocabulary statistics, the document count and
    # the weights; it is computed once and kept for the three passes.
    docs = stage_table(spark, processed_posts(spark, folder), "processed_posts")
    vocab, _ = fx.fit_vocabulary(docs, "processed_text", 5000, 5, 0.85)
    counts = fx.ngram_counts(docs, "post_id", "processed_text")
    return fx.tfidf_long(counts, fx.vocabulary_frame(spark, vocab), "post_id", sublinear=True)


def tfidf_plain(spark: SparkSession, folder: str) -> DataFrame:
    docs = map_names_ekman7(spark, folder)
    fit_set = docs.where(F.col("split") == "train")
    vocab, _ = fx.fit_vocabulary(fit_set, "text", 5000, None, None)
    counts = fx.ngram_counts(docs, "comment_id", "text")
    return fx.tfidf_long(counts, fx.vocabulary_frame(spark, vocab), "comment_id", sublinear=False)


def clean_vectors(spark: SparkSession, folder: str):
    clean, _, dim = split_word_vectors(tables.read_word_vectors(spark, folder))
    return clean, dim


def word_vector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    words = post_tokens(spark, folder).select(F.explode("tokens").alias("word")).distinct()
    vectors = one_vector_per_word(tables.read_word_vectors(spark, folder))
    out = words.join(vectors, "word", "left")
    return out.select("word", "vector", F.col("vector").isNotNull().alias("known"))


def document_embedding(spark: SparkSession, folder: str) -> DataFrame:
    toks = post_tokens(spark, folder, remove_emojis=True)
    vectors, dim = clean_vectors(spark, folder)
    return fx.mean_vectors(toks, "post_id", "tokens", vectors, dim)


def document_embedding_raw(spark: SparkSession, folder: str) -> DataFrame:
    docs = map_names_ekman7(spark, folder).select(
        "comment_id", tx.whitespace_pieces(F.lower("text")).alias("tokens"))
    vectors, dim = clean_vectors(spark, folder)
    return fx.mean_vectors(docs, "comment_id", "tokens", vectors, dim)


def combined_features_frame(spark: SparkSession, folder: str, *cols: str,
                            use_embeddings: bool = True, use_emotions: bool = True) -> DataFrame:
    """Per post: ``features`` = mean word vector of cleaned tokens (emojis removed)
    followed by the ten emotion scores of the raw text, plus ``cols``."""
    if not (use_embeddings or use_emotions):
        raise ValueError("combined features need embeddings, emotions or both")
    toks = post_tokens(spark, folder, "text", *cols, remove_emojis=True)
    parts = []
    staged = toks
    if use_embeddings:
        vectors, dim = clean_vectors(spark, folder)
        others = [c for c in toks.columns if c not in ("post_id", "tokens")]
        staged = fx.mean_vectors(toks, "post_id", "tokens", vectors, dim, carry=others)
        parts.append(F.col("embedding"))
    if use_emotions:
        staged = scores_from_counts(emotion_counts(staged, lexicon(spark, folder), "post_id", "text"))
        parts.append(emotion_vector_col())
    out = staged.withColumn("features", F.concat(*parts) if len(parts) > 1 else parts[0])
    return out.select("post_id", "features", *cols)


def combined_features(spark: SparkSession, folder: str) -> DataFrame:
    return combined_features_frame(spark, folder)
