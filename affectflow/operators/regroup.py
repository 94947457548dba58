"""Take documents apart into tokens and put them together again without copying their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exploded(df: DataFrame, key: str, items: Column | str, item_col: str, carry: list[str],
             position_col: str = "__pos") -> DataFrame:
    """One row per item with its ``key`` and position; a document without items keeps one row.

    The ``carry`` columns stand on the first row of a document only, so a long text is not
    repeated for every token of it.  Regroup them with ``carried``.
    """
    rows = df.select(key, *carry, F.posexplode_outer(items).alias(position_col, item_col))
    first = F.coalesce(F.col(position_col), F.lit(0)) == 0
    return rows.select(key, position_col, item_col, *[F.when(first, F.col(c)).alias(c) for c in carry])


def carried(carry: list[str]) -> list[Column]:
    """Aggregates that return the carried columns of a document."""
    return [F.any_value(c, True).alias(c) for c in carry]
