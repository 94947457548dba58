"""How strongly tokens and classes occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.session import stage_table


def token_class_associations(df: DataFrame, tokens_col: str, class_col: str, least_docs: int = 5) -> DataFrame:
    """Per token and class: token_docs, class_docs, joint_docs and their pointwise mutual information.

    ``df`` has one row per document; a repeated token counts once, and rows without a class are
    left out.  Every document also counts once under a NULL token, so that one aggregate over
    (token, class) yields the joint counts, the class sizes and the corpus size.
    """
    tokens = F.filter(F.array_distinct(F.coalesce(tokens_col, F.array().cast("array<string>"))), lambda t: t.isNotNull())
    seen = df.where(F.col(class_col).isNotNull()).select(
        F.explode(F.concat(tokens, F.array(F.lit(None).cast("string")))).alias("token"), F.col(class_col).alias("class"))
    counts = stage_table(df.sparkSession, seen.groupBy("token", "class").agg(F.count(F.lit(1)).alias("joint_docs")), "token_classes")
    sizes = counts.where(F.col("token").isNull()).select("class", F.col("joint_docs").alias("class_docs"))
    total = sizes.agg(F.sum("class_docs")).first()[0] or 0
    words = counts.where(F.col("token").isNotNull())
    per_token = words.groupBy("token").agg(F.sum("joint_docs").alias("token_docs")).where(
        F.col("token_docs") >= least_docs)
    joined = words.join(per_token, "token").join(sizes, "class")
    expected = F.col("token_docs").cast("double") * F.col("class_docs")
    return joined.select("token", "class", "token_docs", "class_docs", "joint_docs",
                         F.log(F.col("joint_docs") * F.lit(float(total)) / expected).alias("pmi"))
