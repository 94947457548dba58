"""Feature extraction: n-gram counts, TF-IDF vocabulary and weights, word vectors.

TF-IDF follows the usual smoothed definition: terms are lower-cased runs of two
or more letters, digits or underscores plus bigrams of adjacent terms; the
vocabulary keeps terms within document-frequency bounds, then the most frequent
``max_features`` (ties by term), indexed alphabetically;
``idf = ln((1 + N) / (1 + df)) + 1``; weights are ``tf * idf`` or
``(1 + ln tf) * idf``, L2-normalised per document.

Vocabulary statistics come from one partially aggregated shuffle by term; only
the chosen vocabulary (bounded by ``max_features``) reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affectflow.operators.lookups import counted_terms, mean_vector
from affectflow.operators.regroup import carried, exploded
from affectflow.operators.sizing import broadcast_if_small, is_small

# SQL for the TF-IDF terms, unigrams then bigrams, of a __toks column with the tokens of a text.
# As a column of its own, the tokens are extracted once.
TERMS_SQL = (
    "concat(__toks, zip_with("
    "slice(__toks, 1, greatest(size(__toks) - 1, 0)), "
    "slice(__toks, 2, greatest(size(__toks) - 1, 0)), "
    "(a, b) -> concat(a, ' ', b)))"
)


def term_tokens_sql(text_col: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text_col}, '')), '[\\\\p{{L}}\\\\p{{N}}_]{{2,}}', 0)"


def with_terms(df: DataFrame, text_col: str, out_col: str = "terms") -> DataFrame:
    return df.withColumn("__toks", F.expr(term_tokens_sql(text_col))).withColumn(
        out_col, F.expr(TERMS_SQL)).drop("__toks")


def ngram_counts(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, term, n, count) for every term occurring in a document.

    Terms are counted inside each document, so nothing is shuffled.
    """
    counts = with_terms(df.select(key, text_col), text_col).select(key, F.inline(counted_terms("terms")))
    return counts.withColumn("n", F.when(F.instr("term", " ") > 0, 2).otherwise(1))


def term_statistics(df: DataFrame, terms_col: str) -> DataFrame:
    """(term, df, total_count) from one pass: each document contributes its distinct
    terms with their counts."""
    rows = df.select(F.inline(counted_terms(terms_col)))
    return rows.groupBy("term").agg(F.sum("count").alias("total_count"), F.count(F.lit(1)).alias("df"))


def fit_vocabulary(df: DataFrame, text_col: str, max_features: int = 5000,
                   min_df: int | None = 5, max_df: float | None = 0.85):
    """Choose the vocabulary.  Returns (rows, n_docs): rows are dicts with term,
    df, total_count, term_index, idf, sorted by term_index.

    ``min_df``/``max_df`` of None skip document-frequency pruning.  Raises when the
    bounds exclude everything or no term survives.
    """
    with_t = with_terms(df.select(text_col), text_col, "__terms")
    n_docs = df.count()
    top = frequent_terms(term_statistics(with_t, "__terms"), n_docs, max_features, min_df, max_df)
    return indexed_vocabulary(top, n_docs), n_docs


def frequent_terms(stats: DataFrame, n_docs: int, max_features: int, min_df: int | None, max_df: float | None) -> list:
    """The ``max_features`` most frequent terms within the bounds, most frequent first."""
    if min_df is not None and max_df is not None and max_df * n_docs < min_df:
        raise ValueError(f"max_df={max_df} of {n_docs} documents is below min_df={min_df}")
    kept = stats
    if min_df is not None:
        kept = kept.where(F.col("df") >= min_df)
    if max_df is not None:
        kept = kept.where(F.col("df") <= F.lit(max_df * n_docs))
    top = kept.orderBy(F.col("total_count").desc(), F.col("term")).limit(max_features).collect()
    if not top:
        raise ValueError("no term survives the document-frequency bounds")
    return top


def indexed_vocabulary(top: list, n_docs: int) -> list[dict]:
    """Chosen terms in alphabetical order with their index and idf."""
    return [{"term": r["term"], "df": int(r["df"]), "total_count": int(r["total_count"]), "term_index": i,
             "idf": math.log((1 + n_docs) / (1 + r["df"])) + 1.0}
            for i, r in enumerate(sorted(top, key=lambda r: r["term"]))]


def fold_term_statistics(df: DataFrame, text_col: str, fold_col: str, k: int) -> DataFrame:
    """(term, df, total_count, left_out array<struct<df, total_count>>) from one pass over ``df``.

    Entry f of ``left_out`` holds the statistics of the rows outside fold f.
    """
    terms = with_terms(df.select(fold_col, text_col), text_col, "__terms")
    rows = terms.select(fold_col, F.inline(counted_terms("__terms"))).select(
        fold_col, "term", F.col("count").alias("occ"), F.lit(1).alias("doc"))
    outside = lambda c, f: F.sum(F.when(F.col(fold_col) != f, F.col(c)).otherwise(0)).cast("bigint")
    return rows.groupBy("term").agg(
        F.sum("doc").cast("bigint").alias("df"), F.sum("occ").cast("bigint").alias("total_count"),
        F.array(*[F.struct(outside("doc", f).alias("df"), outside("occ", f).alias("total_count")) for f in range(k)]).alias("left_out"))


VOCAB_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("df", T.LongType()),
    T.StructField("total_count", T.LongType()), T.StructField("term_index", T.IntegerType()),
    T.StructField("idf", T.DoubleType()),
])


def vocabulary_frame(spark: SparkSession, vocab: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(v["term"], v["df"], v["total_count"], v["term_index"], v["idf"]) for v in vocab],
        VOCAB_SCHEMA)


def tfidf_long(counts: DataFrame, vocab: DataFrame, key: str, sublinear: bool) -> DataFrame:
    """(key, term_index, term, weight) from n-gram counts and a fitted vocabulary."""
    joined = counts.join(broadcast_if_small(vocab.select("term", "term_index", "idf")), "term")
    tf = F.col("count").cast("double")
    raw = ((F.lit(1.0) + F.log(tf)) if sublinear else tf) * F.col("idf")
    staged = joined.withColumn("__raw", raw)
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(key)))
    return staged.withColumn("weight", F.col("__raw") / norm).select(
        key, "term_index", "term", "weight").where(F.col("weight") > 0)


def mean_vectors(df: DataFrame, key: str, tokens_col: str, vectors: DataFrame,
                 dim: int, carry: list[str] | None = None) -> DataFrame:
    """(key, *carry, embedding array<double>, known_tokens): element-wise mean of the
    vectors of known tokens (repeats count); zeros when none is known.

    A vector table that every task can hold is looked up inside each row.  With a
    larger one, tokens are exploded, and Spark shuffles both sides by word (and AQE
    splits skewed words).  ``carry`` columns (one value per key) are returned, too, so
    callers need no join back to ``df``, which would read and shuffle it a second time.
    """
    carry = list(carry or [])
    if is_small(vectors.select("word", "vector")):
        found = df.select(key, *carry, mean_vector(tokens_col, vectors, dim).alias("__found"))
        return found.select(key, *carry, F.col("__found.mean").alias("embedding"), F.col("__found.known").alias("known_tokens"))
    vec = vectors.select(F.col("word").alias("__w"), array_to_vector("vector").alias("vector"))
    toks = exploded(df, key, tokens_col, "__t", carry)
    hits = toks.join(vec, toks["__t"] == vec["__w"], "left")
    # An unknown token adds zeros, so that documents without known tokens have a sum, too.
    known_or_zero = F.coalesce("vector", array_to_vector(F.array_repeat(F.lit(0.0), dim)))
    sums = hits.groupBy(key).agg(
        *carried(carry),
        F.count("vector").alias("known_tokens"),
        vector_to_array(Summarizer.metrics("sum").summary(known_or_zero)["sum"]).alias("__sum"))
    mean = F.transform("__sum", lambda x: F.coalesce(F.try_divide(x, F.col("known_tokens")), F.lit(0.0)))
    return sums.select(key, *carry, mean.alias("embedding"), "known_tokens")
