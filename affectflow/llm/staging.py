"""Tables written to the shared folder between steps, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affectflow.session import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str):
    """16 bytes that identify a row by its id and text; repeated rows share them."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("~")), F.lit(":"),
                                  F.coalesce(F.col(text_col), F.lit("~")))))


def numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in the order of ``column``, nulls last."""
    return numbered_by(df, [F.col(column).asc_nulls_last()], name)


def numbered_by(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in the given order.

    The rows are sorted in ranges, and each range starts after the sizes of those before it, so
    no task sorts them all.
    """
    ranged = staged(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (ranged.withColumn("_place", place).join(starts, "_part")
            .withColumn(name, F.col("_place") + F.col("_start")).drop("_part", "_place", "_start"))


def in_blocks(rows: DataFrame, key: str, weight: str, limit: int, least_rows: int = 2) -> DataFrame:
    """Give ``rows`` a ``meeting`` column: any two rows of a key meet in some group of it.

    A key whose summed ``weight`` stays below ``limit`` is one group.  A heavier one is dealt
    into blocks by ``node``, and each pair of blocks is a group, so no group outgrows a task.  Keys
    with fewer than ``least_rows`` rows are left out.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_load")).where(F.col("_rows") >= least_rows)
    blocks = F.ceil(F.col("_load") / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.join(sizes.withColumn("_blocks", blocks).drop("_rows", "_load"), key)
            .withColumn("_own", own).withColumn("_other", other)
            .withColumn("meeting", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other", "_blocks"))


def joined_lookup(rows: DataFrame, lookup: DataFrame, key: str, count: str, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, one row per ``key``, without gathering frequent keys in one task.

    ``count`` says how many of ``rows`` have the key.  At most ``share`` keys can hold a ``share``-th
    of all rows each; these are broadcast, the others are shuffled.  Both tables are read twice.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * share >= F.lit(total)
    hot, rest = lookup.where(frequent).drop(count), lookup.where(~frequent).drop(count)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key))
