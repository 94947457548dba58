"""Size-checked broadcasting of lookup tables."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables are broadcast to every task only when they hold at most this many
# rows AND their estimated in-memory size is at most this many bytes; larger ones
# are left to the planner (sort-merge join, or AQE's runtime choice).  The byte
# bound matters for wide rows: two million 300-float word vectors pass a row check
# but weigh about 2.4 GB.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Bytes per value of fixed-width types; anything not listed counts as 8.
_FIXED_WIDTH = {T.ByteType: 1, T.BooleanType: 1, T.ShortType: 2, T.IntegerType: 4,
                T.FloatType: 4, T.DateType: 4}


def _value_bytes(c: Column, t: T.DataType) -> Column:
    """Estimated bytes of one value: payload plus an 8-byte slot, 0 for NULL."""
    if isinstance(t, (T.StringType, T.BinaryType)):
        size = F.octet_length(c) + 8
    elif isinstance(t, T.ArrayType):
        e = t.elementType
        if isinstance(e, (T.StringType, T.BinaryType)):
            payload = F.aggregate(c, F.lit(0).cast("long"),
                                  lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)) + 8)
        else:
            payload = F.size(c).cast("long") * F.lit(_FIXED_WIDTH.get(type(e), 8))
        size = payload + 16
    elif isinstance(t, VectorUDT):
        size = F.size(F.unwrap_udt(c)["values"]).cast("long") * 12 + 40
    elif isinstance(t, (T.StructType, T.MapType)):
        size = F.octet_length(F.to_json(c)) + 8
    else:
        size = F.lit(_FIXED_WIDTH.get(type(t), 8))
    return F.coalesce(size.cast("long"), F.lit(0).cast("long"))


def estimated_row_bytes(df: DataFrame) -> Column:
    """Per-row size estimate over all columns of ``df``."""
    total = F.lit(16).cast("long")
    for field in df.schema.fields:
        total = total + _value_bytes(F.col(f"`{field.name}`"), field.dataType)
    return total


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether every task can hold the table, by its measured rows and bytes.

    Lexicons, stop lists, lemma dictionaries, vocabularies and word-vector tables
    are bounded by a language's vocabulary, not by the corpus, but the bound is
    checked here (one aggregate pass over the lookup table) rather than assumed.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(estimated_row_bytes(df)).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the table's rows and bytes."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
