"""Lexicon scoring jobs over the posts corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.constants import LEXICON_CATEGORIES
from affectflow.operators import lexicon as lx
from affectflow.plans.common import latest_posts, lexicon, weak_labelled_posts
from affectflow.plans import sql_parts as sq


def dominant_emotion_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per dominant emotion with percentages, largest first."""
    labelled = weak_labelled_posts(spark, folder)
    out = lx.label_distribution(labelled, "dominant_emotion")
    return out.select("dominant_emotion", "posts", "percentage")


def emotion_counts(spark: SparkSession, folder: str) -> DataFrame:
    posts = latest_posts(spark, folder).select("post_id", "text")
    return lx.emotion_counts(posts, lexicon(spark, folder)).select("post_id", *LEXICON_CATEGORIES)


def emotion_scores(spark: SparkSession, folder: str) -> DataFrame:
    return lx.scores_from_counts(emotion_counts(spark, folder))


def dominant_emotion(spark: SparkSession, folder: str) -> DataFrame:
    return weak_labelled_posts(spark, folder).select("post_id", "dominant_emotion")


def emotion_features(spark: SparkSession, folder: str) -> DataFrame:
    posts = latest_posts(spark, folder).select("post_id", "author", "sentiment", "text")
    out = lx.emotion_features(posts, lexicon(spark, folder))
    return out.select("post_id", "author", "sentiment", "text", *LEXICON_CATEGORIES,
                      "dominant_emotion")


def emotion_vector(spark: SparkSession, folder: str) -> DataFrame:
    return emotion_scores(spark, folder).select("post_id", lx.emotion_vector_col().alias("emotion_vector"))


def emotion_profile(spark: SparkSession, folder: str) -> DataFrame:
    counts = emotion_counts(spark, folder)
    both = counts.select(
        "post_id", *[F.col(c).alias(f"{c}_n") for c in LEXICON_CATEGORIES], *LEXICON_CATEGORIES
    ).withColumn("dominant_emotion", lx.dominant_from_counts())
    both = lx.scores_from_counts(both)
    return lx.emotion_profile(both)


# Reference SQL (DuckDB) for the jobs above.
DOMINANT_EMOTION_DISTRIBUTION_SQL = (
    "WITH " + sq.WEAK_LABEL_CTES + " SELECT dominant_emotion, count(*) AS posts, "
    "100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM dom GROUP BY 1"
)
EMOTION_COUNTS_SQL = (
    "WITH " + ", ".join([sq.LATEST_POSTS_CTE, sq.LEXICON_CTE, sq.COUNTS_CTE])
    + " SELECT * FROM counts"
)
EMOTION_SCORES_SQL = (
    "WITH " + ", ".join([sq.LATEST_POSTS_CTE, sq.LEXICON_CTE, sq.COUNTS_CTE])
    + " SELECT post_id, " + sq.SCORES_SELECT + " FROM counts"
)
DOMINANT_EMOTION_SQL = "WITH " + sq.WEAK_LABEL_CTES + " SELECT post_id, dominant_emotion FROM dom"
EMOTION_VECTOR_SQL = (
    "WITH " + ", ".join([sq.LATEST_POSTS_CTE, sq.LEXICON_CTE, sq.COUNTS_CTE])
    + ", s AS (SELECT post_id, " + sq.SCORES_SELECT + " FROM counts) SELECT post_id, ["
    + ", ".join(f"{c}::DOUBLE" for c in LEXICON_CATEGORIES) + "] AS emotion_vector FROM s"
)
EMOTION_PROFILE_SQL = (
    "WITH " + sq.WEAK_LABEL_CTES + ", s AS (SELECT post_id, " + sq.SCORES_SELECT
    + " FROM counts) " + " UNION ALL ".join(
        f"SELECT d.post_id, '{c}' AS category, d.{c} AS hits, s.{c} AS score, d.dominant_emotion "
        f"FROM dom d JOIN s USING (post_id)" for c in LEXICON_CATEGORIES)
)
