"""Subword encoding of the coded corpus and the posts for transformer scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.ml import subwords
from affectflow.plans.common import latest_posts
from affectflow.plans.label_jobs import coded_texts


def encode_subwords(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                    max_length: int = 128) -> DataFrame:
    """Both corpora encoded: source, id, split, input_ids and attention_mask.

    ``tokenizer_file`` defaults to the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    coded = coded_texts(spark, folder).select(F.struct(F.lit("coded_texts").alias("source"), F.col("item_id").alias("id")).alias("row"),
                                              "split", "text")
    posts = latest_posts(spark, folder).select(F.struct(F.lit("posts").alias("source"), F.col("post_id").alias("id")).alias("row"),
                                               F.lit(None).cast("string").alias("split"), "text")
    return subwords.encode_subwords(coded.unionByName(posts), "row", "text", tokenizer, max_length).select(
        "row.source", "row.id", "split", "input_ids", "attention_mask")
