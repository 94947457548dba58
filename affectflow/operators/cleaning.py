"""Token cleaning: normalise, remove noise, lemmatise, drop stop words.

The order is fixed: lower-case, strip, NFKC, URLs, tags, (emojis), letters only,
split on spaces, lemma replacement, stop-word removal.  Lemmas come from a
dictionary table joined on the exact token (one lemma per word form); stop words
are removed case-sensitively with order and repeats kept.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.functions import text as tx
from affectflow.operators.lookups import replaced_tokens
from affectflow.operators.regroup import carried, exploded
from affectflow.operators.sizing import is_small
from affectflow.sources.lexical import one_lemma_per_word


def cleaned_tokens(text_col: str = "text", remove_emojis: bool = False,
                   normalized: bool = False) -> F.Column:
    """Tokens of normalised, noise-free text (before lemmas and stop words).

    ``normalized=True`` means ``text_col`` already holds ``normalize_text`` output.
    """
    norm = F.col(text_col) if normalized else tx.normalize_text(text_col)
    return tx.split_spaces(tx.remove_noise(norm, remove_emojis))


def replace_by_lemma(df: DataFrame, lemmas: DataFrame, key: str, tokens_col: str,
                     out_col: str) -> DataFrame:
    """Replace each token equal to a dictionary word by its lemma, keeping order.

    A dictionary that every task can hold is looked up inside each row.  With a
    larger one, tokens are exploded with their positions, joined to it and
    regrouped by ``key``, and the other columns of ``df`` ride through the
    aggregate.  Documents without tokens get an empty array.
    """
    lem = one_lemma_per_word(lemmas).select(F.col("word").alias("__w"), F.col("lemma").alias("__l"))
    carry = [c for c in df.columns if c != key]
    if is_small(lem):
        return df.select(key, *carry, replaced_tokens(tokens_col, lem).alias(out_col))
    tokens = exploded(df, key, tokens_col, "__tok", carry)
    joined = tokens.join(lem, tokens["__tok"] == lem["__w"], "left")
    entry = F.when(F.col("__pos").isNotNull(),
                   F.struct(F.col("__pos").alias("p"),
                            F.coalesce(F.col("__l"), F.col("__tok")).alias("t")))
    out = joined.groupBy(key).agg(
        *carried(carry),
        F.array_sort(F.collect_list(entry)).alias("__entries"),
    )
    return out.withColumn(out_col, F.transform("__entries", lambda e: e["t"])).drop("__entries")


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Distinct stop words for a JVM-side hash-set filter: a closed word class, whatever the corpus."""
    rows = stop_words.select("word").where(F.col("word").isNotNull()).distinct().collect()
    return sorted(r["word"] for r in rows)


def remove_stopwords(df: DataFrame, stop_words: list[str], tokens_col: str,
                     out_col: str) -> DataFrame:
    """Drop exact (case-sensitive) stop words; order and repeats are kept."""
    remover = StopWordsRemover(inputCol=tokens_col, outputCol=out_col,
                               stopWords=stop_words, caseSensitive=True)
    return remover.transform(df)


def preprocess_tokens(df: DataFrame, lemmas: DataFrame, stop_words: DataFrame | None,
                      key: str = "post_id", text_col: str = "text",
                      out_col: str = "tokens", remove_emojis: bool = False,
                      keep_stop_col: str | None = None, normalized: bool = False) -> DataFrame:
    """Full token cleaning.  ``stop_words=None`` keeps stop words.

    ``keep_stop_col`` additionally keeps the lemmatised tokens before stop-word
    removal under that name.  ``normalized=True`` says ``text_col`` already holds
    normalised text.
    """
    staged = df.withColumn("__clean", cleaned_tokens(text_col, remove_emojis, normalized))
    lemmatised = replace_by_lemma(staged, lemmas, key, "__clean", "__lemmas").drop("__clean")
    if stop_words is None:
        out = lemmatised.withColumnRenamed("__lemmas", out_col)
        if keep_stop_col:
            out = out.withColumn(keep_stop_col, F.col(out_col))
        return out
    out = remove_stopwords(lemmatised, stop_word_list(stop_words), "__lemmas", out_col)
    if keep_stop_col:
        return out.withColumnRenamed("__lemmas", keep_stop_col)
    return out.drop("__lemmas")
