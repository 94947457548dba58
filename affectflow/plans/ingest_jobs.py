"""Ingestion and data-quality jobs: lexical resources, word vectors, quarantine,
revision upserts and lateness reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.functions.times import utc_date, utc_moment
from affectflow.operators.posts import clean_platform, latest_revision, quarantine_invalid_posts as _quarantine
from affectflow.session import job_dir, write_mode
from affectflow.sources import lexical, tables
from affectflow.sources.batches import append_batch
from affectflow.plans import sql_parts as sq


def load_lexical_resources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the lexicon pairs, distinct stop words and checked lemma pairs; return the pairs."""
    out_dir = out_dir or job_dir(spark, "lexical")
    pairs = lexical.lexicon_pairs(tables.read_lexicon(spark, folder))
    pairs.write.mode(write_mode(spark, path := os.path.join(out_dir, "lexicon"))).parquet(path)
    lexical.distinct_stop_words(tables.read_stop_words(spark, folder)).write.mode(write_mode(spark, path := os.path.join(out_dir, "stop_words"))) \
        .parquet(path)
    lexical.lemma_pairs(tables.read_lemma_forms(spark, folder), check=True).write \
        .mode(write_mode(spark, path := os.path.join(out_dir, "lemmas"))).parquet(path)
    return spark.read.parquet(os.path.join(out_dir, "lexicon")).select("word", "category")


def load_word_vectors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write clean vectors (shared width, no NULL/NaN, word once) and quarantine the rest."""
    out_dir = out_dir or job_dir(spark, "word_vectors")
    clean, bad, _ = lexical.split_word_vectors(tables.read_word_vectors(spark, folder))
    bad.write.mode(write_mode(spark, path := os.path.join(out_dir, "quarantine"))).parquet(path)
    clean.write.mode(write_mode(spark, path := os.path.join(out_dir, "clean"))).parquet(path)
    return spark.read.parquet(os.path.join(out_dir, "clean")).select("word", "vector", "dim")


def quarantine_invalid_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "quarantine")
    _quarantine(tables.read_posts(spark, folder)).write.mode(write_mode(spark, out_dir)).parquet(out_dir)
    return spark.read.parquet(out_dir).select("post_id", "revision", "ingested_at", "reason")


def upsert_post_revisions(spark: SparkSession, folder: str,
                          cutoff: dt.datetime = dt.datetime(2025, 7, 1),
                          base: str | None = None) -> DataFrame:
    """Merge rows ingested at or after ``cutoff`` (UTC) into the latest-revision table
    built from the rows before it; report what each touched post became."""
    base = base or job_dir(spark, "upsert", uuid.uuid4().hex)
    posts = tables.read_posts(spark, folder)
    cut = utc_moment(cutoff)
    batch = posts.where(F.col("ingested_at") >= cut)
    append_batch(latest_revision(posts.where(F.col("ingested_at") < cut)), base, 0)
    append_batch(latest_revision(batch), base, 1)
    table = spark.read.parquet(base).select("post_id", "revision", "batch")
    before = latest_revision(table.where("batch = 0")).select("post_id", F.col("revision").alias("old_revision"))
    touched = batch.select("post_id").distinct()
    now = latest_revision(table).select("post_id", F.col("revision").alias("new_revision"))
    out = touched.join(now, "post_id").join(before, "post_id", "left")
    action = (F.when(F.col("old_revision").isNull(), "insert")
              .when(F.col("new_revision") > F.col("old_revision"), "update")
              .otherwise("unchanged"))
    return out.select("post_id", "old_revision", "new_revision", action.alias("action"))


def late_post_report(spark: SparkSession, folder: str, lateness_hours: int = 2) -> DataFrame:
    posts = tables.read_posts(spark, folder).dropDuplicates(["post_id", "revision"])
    delay = F.col("ingested_at").cast("double") - F.col("posted_at").cast("double")
    staged = posts.select(utc_date("ingested_at").alias("ingest_date"),
                          clean_platform("platform").alias("platform"), delay.alias("__d"))
    return staged.groupBy("ingest_date", "platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__d") > lateness_hours * 3600).alias("late_rows"),
        F.floor(F.max("__d")).cast("bigint").alias("max_delay_seconds"))


# Reference SQL (DuckDB) for the jobs above.
QUARANTINE_INVALID_POSTS_SQL = (
    "SELECT post_id, revision, any_value(ingested_at) AS ingested_at, any_value(CASE WHEN text IS NULL "
    "THEN 'missing_text' ELSE 'blank_text' END) AS reason FROM posts WHERE text IS NULL OR "
    "length(trim(text, " + sq.PY_WHITESPACE_SQL + ")) = 0 GROUP BY post_id, revision"
)
LATE_POST_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT ON (post_id, revision) * FROM posts) SELECT "
    "CAST(ingested_at AS DATE) AS ingest_date, lower(trim(platform, " + sq.PY_WHITESPACE_SQL
    + ")) AS platform, count(*) AS rows, count(*) FILTER (WHERE epoch(ingested_at) - "
    "epoch(posted_at) > 7200) AS late_rows, floor(max(epoch(ingested_at) - epoch(posted_at)))"
    "::BIGINT AS max_delay_seconds FROM d GROUP BY 1, 2"
)
LOAD_LEXICAL_RESOURCES_SQL = (
    "SELECT DISTINCT word, category FROM emotion_lexicon WHERE association = 1"
)
