"""Parquet readers with declared schemas.

Each table lives at ``{folder}/{name}.parquet``.  Reading through a declared
schema keeps column types stable whatever the files carry, and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affectflow.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(folder, name))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emotion_lexicon")


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def read_lemma_forms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemma_forms")


def read_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")


def read_label_maps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_maps")


def read_rated_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rated_comments")


def read_coded_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "coded_texts")


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")
