"""Post-level operators: latest revision, prepared text, previews, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectflow.functions import text as tx


def latest_revision(df: DataFrame, key: str = "post_id", version: str = "revision") -> DataFrame:
    """One row per key: the row with the highest version.

    Re-deliveries of a revision are identical, so which copy survives does not
    matter.  ``row_number() = 1`` lets Spark insert a partial group limit before
    the shuffle, so each task ships at most one row per key; the result is
    hash-partitioned by ``key``, which later per-post aggregations reuse.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def prepare_post_text(posts: DataFrame) -> DataFrame:
    """post_id and text_prepared: NULL read as empty, Python whitespace stripped."""
    return latest_revision(posts).select("post_id", tx.prepare_text("text").alias("text_prepared"))


def preview_posts(posts: DataFrame, n: int = 5, width: int = 60) -> DataFrame:
    """The n posts with the smallest post_id, with the first ``width`` code points."""
    latest = latest_revision(posts)
    return (
        latest.select(
            "post_id", "sentiment",
            F.substring(tx.prepare_text("text"), 1, width).alias("preview"),
        )
        .orderBy("post_id")
        .limit(n)
    )


def validation_reason(text_col: str = "text"):
    """'missing_text' for NULL, 'blank_text' for empty or whitespace-only, else NULL."""
    c = F.col(text_col)
    return (
        F.when(c.isNull(), F.lit("missing_text"))
        .when(tx.is_blank(c), F.lit("blank_text"))
    )


def quarantine_invalid_posts(posts: DataFrame) -> DataFrame:
    """Distinct (post_id, revision) rows whose text fails validation, with the reason."""
    return (
        posts.select("post_id", "revision", "ingested_at", validation_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["post_id", "revision"])
    )


def valid_posts(posts: DataFrame) -> DataFrame:
    return posts.where(validation_reason().isNull())


def clean_platform(c="platform"):
    """Platform name trimmed of Python whitespace and lower-cased."""
    return F.lower(tx.py_strip(c))
