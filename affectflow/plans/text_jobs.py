"""Text preparation jobs over the posts corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affectflow.functions import text as tx
from affectflow.operators import cleaning as cl
from affectflow.operators.posts import preview_posts as _preview
from affectflow.plans.common import latest_posts, latest_posts_normalized
from affectflow.session import job_dir, write_mode
from affectflow.sources import schemas, tables
from affectflow.sources.csv_io import read_corpus_csv
from affectflow.sources.csv_io import write_processed_csv as _write_csv
from affectflow.plans import sql_parts as sq


def lemma_table(spark: SparkSession, folder: str) -> DataFrame:
    from affectflow.sources.lexical import lemma_pairs
    return lemma_pairs(tables.read_lemma_forms(spark, folder), check=False)


def stop_table(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_stop_words(spark, folder)


def post_tokens(spark: SparkSession, folder: str, *cols: str, remove_sw: bool = True,
                remove_emojis: bool = False, out_col: str = "tokens",
                keep_stop_col: str | None = None) -> DataFrame:
    """Latest posts with cleaned tokens (``preprocess_tokens``) plus ``cols``."""
    posts = latest_posts_normalized(spark, folder, *cols)
    out = cl.preprocess_tokens(
        posts, lemma_table(spark, folder), stop_table(spark, folder) if remove_sw else None,
        text_col="normalized", out_col=out_col, remove_emojis=remove_emojis,
        keep_stop_col=keep_stop_col, normalized=True)
    return out.drop("normalized")


def prepare_post_text(spark: SparkSession, folder: str) -> DataFrame:
    return latest_posts(spark, folder).select(
        "post_id", tx.prepare_text("text").alias("text_prepared"))


def preview_posts(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return _preview(tables.read_posts(spark, folder), n)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return latest_posts_normalized(spark, folder).select("post_id", "normalized")


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_text(spark, folder).select(
        "post_id", tx.strip_urls("normalized").alias("no_urls"))


def strip_html_tags(spark: SparkSession, folder: str) -> DataFrame:
    return strip_urls(spark, folder).select(
        "post_id", tx.strip_html_tags("no_urls").alias("no_tags"))


def strip_emojis(spark: SparkSession, folder: str) -> DataFrame:
    return strip_html_tags(spark, folder).select(
        "post_id", tx.strip_emojis("no_tags").alias("no_emojis"))


def keep_letters(spark: SparkSession, folder: str) -> DataFrame:
    return strip_emojis(spark, folder).select(
        "post_id", tx.keep_letters("no_emojis").alias("letters_only"))


def remove_noise(spark: SparkSession, folder: str) -> DataFrame:
    norm = normalize_text(spark, folder)
    return norm.select(
        "post_id",
        tx.remove_noise("normalized").alias("cleaned"),
        tx.remove_noise("normalized", remove_emojis=True).alias("cleaned_no_emoji"),
    )


def tokenize_posts(spark: SparkSession, folder: str) -> DataFrame:
    return latest_posts(spark, folder).select(
        "post_id", tx.word_tokens(tx.prepare_text("text")).alias("tokens"))


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    posts = latest_posts_normalized(spark, folder).select(
        "post_id", tx.split_spaces(tx.remove_noise("normalized")).alias("toks"))
    out = cl.replace_by_lemma(posts, lemma_table(spark, folder), "post_id", "toks", "lemmas")
    return out.select("post_id", "lemmas")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    lem = lemmatize_tokens(spark, folder)
    words = cl.stop_word_list(stop_table(spark, folder))
    return cl.remove_stopwords(lem, words, "lemmas", "tokens").select("post_id", "tokens")


def preprocess_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return post_tokens(spark, folder, keep_stop_col="tokens_keep_stop").select(
        "post_id", "tokens", "tokens_keep_stop")


def preprocess_string(spark: SparkSession, folder: str) -> DataFrame:
    return post_tokens(spark, folder).select(
        "post_id", F.array_join("tokens", " ").alias("processed_text"))


def preprocess_posts_to_folder(spark: SparkSession, folder: str,
                               out_dir: str | None = None) -> DataFrame:
    """Latest posts with cleaned tokens, written to a folder and read back.

    Tokens are written as a JSON array text column so the output stays a flat
    table any tool can read; a rerun overwrites the folder with the same rows.
    """
    out_dir = out_dir or job_dir(spark, "preprocessed_posts")
    result = post_tokens(spark, folder, "text", "sentiment", out_col="processed").select(
        "post_id", "text", "sentiment", "processed")
    (result.withColumn("processed", F.to_json("processed"))
        .write.mode(write_mode(spark, out_dir)).parquet(out_dir))
    back = spark.read.parquet(out_dir)
    return back.select("post_id", "text", "sentiment",
                       F.from_json("processed", "array<string>").alias("processed"))


def write_processed_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All rows of posts with the cleaned tokens of their own text, written as CSV and read back."""
    out_dir = out_dir or job_dir(spark, "processed_csv")
    # Posts come in several revisions and repeats, so every row gets a key of its own.
    posts = tables.read_posts(spark, folder).withColumns(
        {"__row": F.monotonically_increasing_id(), "__normalized": tx.normalize_text("text")})
    rows = cl.preprocess_tokens(posts, lemma_table(spark, folder), stop_table(spark, folder), key="__row",
                                text_col="__normalized", out_col="processed", normalized=True)
    _write_csv(rows.select(*schemas.POSTS.names, "processed"), out_dir, mode=write_mode(spark, out_dir))
    columns = T.StructType([*schemas.POSTS.fields, T.StructField("processed", T.StringType())])
    return read_corpus_csv(spark, out_dir, columns).withColumn(
        "processed", F.from_json("processed", "array<string>"))


# Reference SQL (DuckDB) for the jobs above.
PREPARE_POST_TEXT_SQL = (
    "WITH " + sq.LATEST_POSTS_CTE + " SELECT post_id, trim(coalesce(text, ''), "
    + sq.PY_WHITESPACE_SQL + ") AS text_prepared FROM latest"
)
PREVIEW_POSTS_SQL = (
    "WITH " + sq.LATEST_POSTS_CTE + " SELECT post_id, sentiment, substring(trim(coalesce(text, ''), "
    + sq.PY_WHITESPACE_SQL + "), 1, 60) AS preview FROM latest ORDER BY post_id LIMIT 5"
)
