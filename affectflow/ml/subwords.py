"""Subword encoding of a corpus with a pretrained word-level tokenizer.

Spark finds the distinct words of the corpus, each is encoded once, and the ids are joined back and
put together by document, so the tokenizer's work grows with the vocabulary and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.operators.regroup import carried, exploded


def word_ids(words: DataFrame, tokenizer: str) -> DataFrame:
    """``word, ids`` of every row of ``words``; ``tokenizer`` is the JSON text of its definition."""
    shared = words.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(shared.value)
        for frame in frames:
            found = library.encode_batch_fast(frame["word"].to_list(), add_special_tokens=False)
            yield pd.DataFrame({"word": frame["word"], "ids": [e.ids for e in found]})

    return words.select("word").mapInPandas(encode, "word string, ids array<int>")


def encode_subwords(docs: DataFrame, key: str, text_col: str, tokenizer: str, max_length: int = 128,
                    pad_id: int = 0) -> DataFrame:
    """``docs`` without the text, with ``input_ids`` and ``attention_mask``, both ``max_length`` long.

    For tokenizers that drop white space, so that no token depends on the words around it.  Every
    word gives at least one id, so the first ``max_length`` words of a text decide its result.  A
    null or blank text is all padding.
    """
    carry = [c for c in docs.columns if c not in (key, text_col)]
    words = F.filter(F.split(text_col, r"(?U)\s+"), lambda w: w != "")
    tokens = exploded(docs, key, F.slice(words, 1, max_length), "word", carry)
    ids = word_ids(tokens.select("word").where(F.col("word").isNotNull()).distinct(), tokenizer)
    entry = F.when(F.col("ids").isNotNull(), F.struct("__pos", "ids"))
    found = tokens.join(ids, "word", "left").groupBy(key).agg(*carried(carry), F.array_sort(F.collect_list(entry)).alias("__ids"))
    cut = F.slice(F.flatten(F.transform("__ids", lambda e: e["ids"])), 1, max_length)
    gap = max_length - F.size("__cut")
    return found.withColumn("__cut", cut).select(
        key, *carry, F.concat("__cut", F.array_repeat(F.lit(pad_id), gap)).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("__cut")), F.array_repeat(F.lit(0), gap)).alias("attention_mask"))
