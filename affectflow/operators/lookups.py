"""Look the tokens of documents up in a dictionary without taking the documents apart.

A dictionary that every task can hold travels to the tasks once, and each document is handled where
it is: no row per token, no shuffle and no regrouping.  The functions take token arrays in Arrow
batches; a missing array counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word vectors gathered at once.
GATHERED_TOKENS = 1 << 14


def _flat(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All tokens of a batch and the number of tokens in each document."""
    return tokens.flatten(), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), values)


def _known(tokens: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The document and the place in ``words`` of every known token, and the number of documents."""
    flat, lengths = _flat(tokens)
    at = pc.fill_null(pc.index_in(flat, value_set=words), -1).to_numpy(zero_copy_only=False)
    hit = at >= 0
    return np.repeat(np.arange(len(lengths)), lengths)[hit], at[hit], len(lengths)


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def replaced_tokens(tokens: Column | str, dictionary: DataFrame) -> Column:
    """Tokens with the known ones replaced; ``dictionary`` has one row per word: word and its replacement."""
    table = dictionary.where(F.col(dictionary.columns[0]).isNotNull()).toArrow()
    shared = dictionary.sparkSession.sparkContext.broadcast([_column(table, c) for c in table.column_names])

    @F.arrow_udf("array<string>")
    def replaced(batch: pa.Array) -> pa.Array:
        words, forms = shared.value
        flat, lengths = _flat(batch)
        return _lists(pc.coalesce(forms.take(pc.index_in(flat, value_set=words)), flat), lengths)

    return replaced(tokens)


def summed_flags(tokens: Column | str, flags: DataFrame) -> Column:
    """For every number column of ``flags``, its sum over the tokens; ``flags`` has one row per ``word``."""
    table = flags.where(F.col("word").isNotNull()).toArrow()
    names = [c for c in table.column_names if c != "word"]
    numbers = np.stack([_column(table, c).to_numpy(zero_copy_only=False) for c in names])
    shared = flags.sparkSession.sparkContext.broadcast((_column(table, "word"), numbers))

    @F.arrow_udf("array<bigint>")
    def summed(batch: pa.Array) -> pa.Array:
        words, rows = shared.value
        document, at, n = _known(batch, words)
        sums = np.stack([np.bincount(document, row[at], n) for row in rows], axis=1)
        return _lists(pa.array(sums.reshape(-1).astype(np.int64)), np.full(n, len(rows)))

    return summed(tokens)


def mean_vector(tokens: Column | str, vectors: DataFrame, dim: int) -> Column:
    """``mean``, the mean vector of the known tokens (zeros without any), and ``known``, their number."""
    table = vectors.where(F.col("word").isNotNull() & F.col("vector").isNotNull()).select("word", "vector").toArrow()
    matrix = _column(table, "vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    shared = vectors.sparkSession.sparkContext.broadcast((_column(table, "word"), matrix))

    @F.arrow_udf("struct<mean: array<double>, known: bigint>")
    def mean(batch: pa.Array) -> pa.Array:
        words, rows = shared.value
        document, at, n = _known(batch, words)
        sums = np.zeros((n, dim))
        for start in range(0, len(at), GATHERED_TOKENS):
            some = document[start:start + GATHERED_TOKENS]
            first = np.flatnonzero(np.diff(some, prepend=-1))
            sums[some[first]] += np.add.reduceat(rows[at[start:start + GATHERED_TOKENS]].astype(float), first)
        known = np.bincount(document, minlength=n)
        means = sums / np.maximum(known, 1)[:, None]
        return pa.StructArray.from_arrays([_lists(pa.array(means.reshape(-1)), np.full(n, dim)), pa.array(known.astype(np.int64))],
                                          ["mean", "known"])

    return mean(tokens)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("count", T.LongType())])))
def counted_terms(terms: pa.Array) -> pa.Array:
    """The distinct terms of each document with their counts."""
    flat, lengths = _flat(terms)
    coded = flat.dictionary_encode()
    size = max(1, len(coded.dictionary))
    pairs, counts = np.unique(np.repeat(np.arange(len(lengths)), lengths) * size + coded.indices.to_numpy(), return_counts=True)
    found = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(pairs % size)), pa.array(counts.astype(np.int64))],
                                       ["term", "count"])
    return _lists(found, np.bincount(pairs // size, minlength=len(lengths)))
