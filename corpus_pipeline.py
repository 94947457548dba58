"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Every stage takes the session, the documents that the stage before kept and the folder of the
tables, and returns documents with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.llm.byte_bpe import encode_documents
from affectflow.llm.near_duplicates import without_near_duplicates
from affectflow.llm.quality_rules import quality_verdicts
from affectflow.llm.repeated_passages import without_repeated_passages
from affectflow.llm.source_mix import mixed_documents
from affectflow.llm.staging import staged


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and with its length where the documents carry one."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    keep = quality_verdicts(docs).where("kept")
    return _with_text(keep, F.col("cleaned_text")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 400 bytes and more that occur again; a character that
    loses some of its bytes goes whole, and documents with no words left go too."""
    @F.pandas_udf("string")
    def text(kept):
        return kept.map(lambda b: bytes(b).decode("utf-8", "ignore"))

    left = without_repeated_passages(docs)
    changed = F.when(F.col("n_removed") > 0, text("kept_bytes")).otherwise(F.col("text"))
    return _with_text(left, changed).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, kept or left out so that the sources meet their target weights."""
    return _with_text(mixed_documents(docs), F.col("text")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with the digests of the ids and of the decoded text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    return encode_documents(docs, ranks).select("doc_id", "source", "lang", "n_tokens", "token_ids", "ids_sha256",
                                                "decoded_sha256")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
