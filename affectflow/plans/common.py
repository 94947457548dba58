"""Inputs shared by many jobs: latest posts, the lexicon, weak labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affectflow.functions.text import normalize_text
from affectflow.operators.lexicon import with_dominant_emotion
from affectflow.operators.posts import latest_revision
from affectflow.sources import tables
from affectflow.sources.lexical import lexicon_pairs


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts at their latest revision, one row per post_id."""
    return latest_revision(tables.read_posts(spark, folder))


def latest_posts_normalized(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Latest posts with ``normalized`` text (lower, strip, NFKC) and ``cols``.

    Normalisation runs before the latest-revision shuffle: the Python step then
    sits below the exchange, and per-post regrouping afterwards reuses the
    post_id partitioning instead of shuffling tokens again.
    """
    posts = tables.read_posts(spark, folder).select(
        "post_id", "revision", *cols, normalize_text("text").alias("normalized"))
    return latest_revision(posts).drop("revision")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (word, category) pairs with association 1."""
    return lexicon_pairs(tables.read_lexicon(spark, folder))


def weak_labelled_posts(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Latest posts with their lexicon-derived ``dominant_emotion``."""
    posts = latest_posts(spark, folder).select("post_id", "text", *cols)
    return with_dominant_emotion(posts, lexicon(spark, folder))
