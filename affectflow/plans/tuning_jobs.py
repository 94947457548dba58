"""Choosing parameters by cross-validation, and classifiers that meet other corpora than their own."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affectflow.ml import classifiers as clf
from affectflow.ml import folds as fd
from affectflow.ml.stages import TfidfFeaturizer, featurizer_model
from affectflow.operators import features as fx
from affectflow.operators import labels as lb
from affectflow.operators import metrics as mx
from affectflow.operators import splits as sp
from affectflow.plans import model_jobs as mj
from affectflow.plans.common import latest_posts
from affectflow.plans.label_jobs import coded_texts, comments, label_maps
from affectflow.session import job_dir, save_model, stage_table, write_mode


def _macro_f1(scored: DataFrame) -> float:
    per_class = mx.per_class_metrics(mx.confusion_cells(scored, []), [])
    return float(mx.averaged_metrics(per_class, []).first()["f1_macro"])


def _featurizer(vocabulary: list[dict]) -> PipelineModel:
    return featurizer_model([v["term"] for v in vocabulary], [v["idf"] for v in vocabulary], "processed_text", "features", True)


def tune_tfidf_logistic(spark: SparkSession, folder: str, sizes=(1000, 3000, 5000), strengths=(0.5, 1.0), k: int = 5,
                        min_df: int = 5, max_df: float = 0.85, parallelism: int = 4) -> DataFrame:
    """Choose vocabulary size and regularisation by cross-validation, refit the winner and score the test split.

    Texts are cleaned once, one pass counts the terms outside every fold, and one the chosen terms in
    each text.  A fold's vocabularies of all sizes are heads of the same ranking, and both
    regularisation strengths share the features.
    """
    train, test = mj._split_parts(mj.weak_label_corpus(spark, folder))
    cleaner = mj.text_cleaner(spark, folder)
    cleaned = stage_table(spark, cleaner.transform(sp.stratified_kfold(train, "dominant_emotion", "post_id", k)), "folds")
    stats = stage_table(spark, fx.fold_term_statistics(cleaned, "processed_text", "fold", k), "fold_terms")
    rows = {r["fold"]: r["count"] for r in cleaned.groupBy("fold").count().collect()}
    n_docs = sum(rows.values())

    rankings = fd.fold_rankings(stats, rows, max(sizes), min_df, max_df)
    terms = fd.ranked_terms(rankings)
    counted = stage_table(spark, fd.with_counts(cleaned.select("post_id", "dominant_emotion", "fold", "processed_text"),
                                                "processed_text", terms), "fold_counts")

    def fold_scores(point: tuple[int, int]) -> list[tuple]:
        fold, size = point
        top, n = rankings[fold]
        weights = fd.fold_features("counts", terms, fx.indexed_vocabulary(top[:size], n))
        features = counted.select("post_id", "dominant_emotion", "fold", weights.alias("features")).persist()
        try:
            found = []
            for c in strengths:
                stages, _ = clf.fit_logistic(features.where(F.col("fold") != fold), "features", "dominant_emotion", c)
                held = PipelineModel(stages).transform(features.where(F.col("fold") == fold))
                found.append((size, float(c), fold, _macro_f1(clf.scored(held, "post_id", "dominant_emotion"))))
            return found
        finally:
            features.unpersist()

    points = [(f, size) for f in sorted(rows) for size in sizes]
    with ThreadPool(parallelism) as pool:
        scores = [s for part in pool.map(inheritable_thread_target(spark)(fold_scores), points) for s in part]
    saved = stage_table(spark, spark.createDataFrame(scores, "max_features int, c double, fold int, f1_macro double"),
                        "grid_scores")
    means = saved.groupBy("max_features", "c").agg(F.avg("f1_macro").alias("cv_mean"), F.stddev_pop("f1_macro").alias("cv_std"))
    order = Window.orderBy(F.col("cv_mean").desc(), "max_features", "c")
    grid = stage_table(spark, means.withColumn("rank", F.row_number().over(order)), "grid")

    best = grid.where("rank = 1").first()
    top = fx.frequent_terms(stats.select("term", "df", "total_count"), n_docs, best["max_features"], min_df, max_df)
    featurizer = _featurizer(fx.indexed_vocabulary(top, n_docs))
    stages, _ = clf.fit_logistic(featurizer.transform(cleaned), "features", "dominant_emotion", best["c"])
    model = PipelineModel([cleaner, featurizer, *stages])
    save_model(spark, model, job_dir(spark, "models", "tuned_tfidf_logreg"))
    return grid.withColumn("test_f1_macro", F.when(F.col("rank") == 1, F.lit(_macro_f1(mj._score(model, test)))))


def harmonised_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, comments and coded texts with one of nine classes: corpus, id, text, class_name, split."""
    maps = label_maps(spark, folder)
    posts = lb.map_labels_plutchik9(latest_posts(spark, folder).select("post_id", "text", "sentiment"), maps)
    posts = stage_table(spark, posts.where(F.col("class_name").isNotNull()), "mapped_posts")
    parts = [("posts", "post_id", sp.stratified_split(posts, "class_name", "post_id")),
             ("comments", "comment_id", lb.map_ids_plutchik9(lb.filter_single_label(comments(spark, folder)), maps, "label_id")),
             ("coded", "item_id", lb.map_ids_plutchik9(coded_texts(spark, folder), maps, "label"))]
    rows = [df.where(F.col("split").isin("train", "test")).select(
        F.lit(name).alias("corpus"), F.col(key).cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"),
        "class_name", "split") for name, key, df in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def cross_corpus_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Train one classifier per corpus on the same nine classes and score each on every corpus."""
    path = job_dir(spark, "harmonised_corpora")
    harmonised_corpora(spark, folder).write.mode(write_mode(spark, path)).partitionBy("corpus", "split").parquet(path)
    docs = spark.read.parquet(path)
    train, test = mj._split_parts(docs)
    sizes = {r["corpus"]: r["count"] for r in train.groupBy("corpus").count().collect()}
    scored = []
    for corpus, rows in sorted(sizes.items()):
        own = train.where(F.col("corpus") == corpus)
        featurizer = TfidfFeaturizer(inputCol="text", minDf=-1, maxDf=-1.0, sublinear=False).fit(own)
        stages, _ = clf.fit_logistic(featurizer.transform(own), "features", "class_name", 0.5)
        model = PipelineModel([featurizer, *stages])
        save_model(spark, model, job_dir(spark, "models", f"transfer_{corpus}"))
        scored.append(model.transform(test).select(
            F.lit(corpus).alias("train_corpus"), F.col("corpus").alias("test_corpus"), F.lit(rows).cast("long").alias("train_rows"),
            F.col("class_name").alias("label"), F.col("predicted_label").alias("prediction")))
    groups = ["train_corpus", "test_corpus", "train_rows"]
    union = scored[0]
    for part in scored[1:]:
        union = union.unionByName(part)
    cells = stage_table(spark, mx.confusion_cells(union, groups), "transfer_cells")
    f1 = mx.averaged_metrics(mx.per_class_metrics(cells, groups), groups).select(*groups, "f1_macro")
    return mx.join_groups(mx.accuracy(cells, groups), f1, groups).select(
        *groups, F.col("rows").alias("test_rows"), "accuracy", "f1_macro")
