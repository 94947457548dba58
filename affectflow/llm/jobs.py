"""Jobs over a folder of tables, each ``(spark, folder) -> DataFrame`` with one row per document,
page or match.  They run the operators of this package with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.llm import (byte_bpe, licence_scan, near_duplicates, page_text, quality_rules, repeated_passages,
                            simhash, source_mix, token_files, toxicity, vector_graph)
from affectflow.session import job_dir

END_OF_DOCUMENT = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, flagged.

    A quarter of the ids is held out from training, so that the scores can be judged on it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    net = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, net).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "flagged")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars."""
    return page_text.page_texts(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read it back: doc_id, start, n_tokens, ids_crc32."""
    path = job_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, folder), path, _tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents: doc_id, licence, containment, first_word."""
    return licence_scan.licence_notices(_documents(spark, folder))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vector_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source takes of every document: doc_id, size, source_size, target, taken."""
    return source_mix.mix_sources(_documents(spark, folder).select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return byte_bpe.encode_documents(_documents(spark, folder).select("doc_id", "text"),
                                     _tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return repeated_passages.without_repeated_passages(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(_documents(spark, folder), percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group: doc_id, fingerprint (hexadecimal), component_id."""
    return simhash.close_documents(_documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    return quality_rules.quality_verdicts(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars")
