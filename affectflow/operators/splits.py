"""Reproducible splits and orders from a keyed hash.

Each row gets ``h = md5(seed ':' key)``, independent of partitioning and run.
Ranks within a stratum are computed without a window over a whole class (which
would put a third of the data in one task when one class dominates): hash values
are cut into equal ranges, as many as the size of the class asks for, range sizes
are counted and prefix-summed on that small table, and the rank is the range's
offset plus the row number inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affectflow.constants import DEFAULT_SEED
from affectflow.operators.sizing import broadcast_if_small
from affectflow.session import job_dir

# Rows ranked by one window, about, however large a class is.
RANGE_ROWS = 100_000


def keyed_hash(key: str, seed: int = DEFAULT_SEED) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def rank_by_hash(df: DataFrame, strata: list[str], key: str, seed: int = DEFAULT_SEED,
                 rank_col: str = "__rank", counts: DataFrame | None = None) -> DataFrame:
    """Append a 1-based rank within each stratum in (hash, key) order, plus ``__h``.

    ``counts`` has the rows ``n_c`` of each stratum, where they are known already.
    """
    counts = counts if counts is not None else df.groupBy(*strata).agg(F.count(F.lit(1)).alias("n_c"))
    ranges = counts.select(*strata, F.ceil(F.col("n_c") / RANGE_ROWS).alias("__ranges"))
    hashed = df.withColumn("__h", keyed_hash(key, seed)).join(broadcast_if_small(ranges), strata)
    # The first 32 bits of the hash grow with it, so the ranges are in its order.
    prefix = F.conv(F.substring("__h", 1, 8), 16, 10).cast("long")
    hashed = hashed.withColumn("__b", F.floor(prefix * F.col("__ranges") / F.lit(2 ** 32))).drop("__ranges")
    sizes = hashed.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__bn"))
    w_off = Window.partitionBy(*strata).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__bn").over(w_off), F.lit(0))).drop("__bn")
    joined = hashed.join(broadcast_if_small(offsets), [*strata, "__b"])
    w_in = Window.partitionBy(*strata, "__b").orderBy("__h", key)
    return joined.withColumn(rank_col, F.col("__off") + F.row_number().over(w_in)).drop("__b", "__off")


def class_quotas(counts: DataFrame, label: str, test_share: float = 0.2) -> DataFrame:
    """Per-class test quotas: floor(t * n_c / n) plus largest-remainder extras.

    ``counts`` has one row per class with ``n_c``; t = ceil(test_share * n).  The
    windows here run over the per-class table only.
    """
    everything = Window.partitionBy()
    n = F.sum("n_c").over(everything)
    t = F.ceil(F.lit(test_share) * n)
    exact = "decimal(18,0)"
    staged = counts.withColumns({"__n": n.cast(exact), "__t": t.cast(exact)})
    # 18 digits each: the product of two counts is exact in 36 digits.
    staged = staged.withColumn("__product", F.col("__t") * F.col("n_c").cast(exact))
    staged = staged.withColumns({"__base": F.expr("__product div __n"), "__rem": F.expr("__product % __n")})
    staged = staged.withColumn("__extra", F.col("__t").cast("bigint") - F.sum("__base").over(everything))
    order = Window.partitionBy().orderBy(F.col("__rem").desc(), F.col(label))
    staged = staged.withColumn("__pos", F.row_number().over(order))
    quota = F.col("__base") + F.when(F.col("__pos") <= F.col("__extra"), 1).otherwise(0)
    return staged.select(label, "n_c", quota.cast("bigint").alias("test_quota"))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2,
                     seed: int = DEFAULT_SEED, split_col: str = "split") -> DataFrame:
    """Exact stratified train/test split; a class with a single row is an error."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # Written once, so that the final plan does not count the classes again.
    path = job_dir(df.sparkSession, "class_quotas")
    class_quotas(counts, label, test_share).write.parquet(path)
    quotas = df.sparkSession.read.parquet(path)
    single = quotas.where("n_c < 2").first()
    if single:
        raise ValueError(f"class {single[label]!r} has a single row; cannot stratify")
    ranked = rank_by_hash(df, [label], key, seed, counts=quotas)
    out = ranked.join(quotas.select(label, "test_quota"), label)
    return out.withColumn(
        split_col, F.when(F.col("__rank") <= F.col("test_quota"), "test").otherwise("train")
    ).drop("__rank", "__h", "test_quota")


def random_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = DEFAULT_SEED,
                 part_col: str = "part") -> DataFrame:
    """Exactly ceil(test_share * n) rows get 'test'; membership depends only on keys."""
    ranked = rank_by_hash(df.withColumn("__all", F.lit(0)), ["__all"], key, seed)
    n = df.count()
    import math
    t = math.ceil(test_share * n)
    return ranked.withColumn(
        part_col, F.when(F.col("__rank") <= t, "test").otherwise("train")
    ).drop("__rank", "__h", "__all")


def seeded_shuffle(df: DataFrame, key: str, seed: int = DEFAULT_SEED,
                   position_col: str = "position") -> DataFrame:
    """Positions 0..n-1 in hash order: a reproducible pseudo-random order."""
    ranked = rank_by_hash(df.withColumn("__all", F.lit(0)), ["__all"], key, seed)
    return ranked.withColumn(position_col, (F.col("__rank") - 1).cast("bigint")).drop(
        "__rank", "__h", "__all")


def stratified_kfold(df: DataFrame, label: str, key: str, k: int = 5, seed: int = DEFAULT_SEED,
                     fold_col: str = "fold") -> DataFrame:
    """Fold = (rank within class - 1) mod k, so fold sizes per class differ by at most one."""
    ranked = rank_by_hash(df, [label], key, seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("__rank") - 1, F.lit(k)).cast("int")).drop(
        "__rank", "__h")
