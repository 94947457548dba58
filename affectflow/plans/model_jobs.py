"""Training, scoring and model-evaluation jobs on the posts corpus.

The weak-labelled corpus (latest posts, lexicon-derived ``dominant_emotion``,
stratified 80/20 ``split``) is written once per job to the shared folder and read
back, which both persists the split membership and cuts the lineage before the
iterative fits.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.constants import PLUTCHIK9
from affectflow.functions import text as tx
from affectflow.ml import classifiers as clf
from affectflow.ml import folds as fd
from affectflow.ml.stages import TextCleaner, TfidfFeaturizer, named_weights
from affectflow.operators import cleaning as cl
from affectflow.operators import metrics as mx
from affectflow.operators import splits as sp
from affectflow.operators.labels import balanced_class_weights, map_labels_plutchik9
from affectflow.plans.common import latest_posts, lexicon
from affectflow.plans.feature_jobs import clean_vectors
from affectflow.plans.label_jobs import label_maps
from affectflow.plans.text_jobs import lemma_table, stop_table
from affectflow.operators import features as fx
from affectflow.operators.lexicon import emotion_features, emotion_vector_col
from affectflow.session import evenly_read, job_dir, save_model, stage_table, write_mode


def weak_label_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """post_id, text, dominant_emotion, emotion_vector, split: written by split and read back.

    The ten emotion scores are kept beside the weak label, so feature jobs read
    them instead of scoring the corpus a second time.
    """
    out_dir = out_dir or job_dir(spark, "weak_label_corpus")
    posts = latest_posts(spark, folder).select("post_id", "text")
    labelled = emotion_features(posts, lexicon(spark, folder)).select(
        "post_id", "text", "dominant_emotion", emotion_vector_col().alias("emotion_vector")).persist()
    try:
        corpus = sp.stratified_split(labelled, "dominant_emotion", "post_id")
        evenly_read(corpus.select("post_id", "text", "dominant_emotion", "emotion_vector", "split").write) \
            .mode(write_mode(spark, out_dir)).partitionBy("split").parquet(out_dir)
    finally:
        labelled.unpersist()
    return spark.read.parquet(out_dir).select(
        "post_id", "text", "dominant_emotion", "emotion_vector", "split")


def text_cleaner(spark: SparkSession, folder: str, key: str = "post_id") -> TextCleaner:
    """The cleaning stage (fixed dictionaries, nothing learned) for a folder's tables."""
    return TextCleaner.from_tables(lemma_table(spark, folder), stop_table(spark, folder),
                                   inputCol="text", outputCol="processed_text", keyCol=key)


def fit_on_cleaned(cleaner: TextCleaner, cleaned: DataFrame, label_col: str = "dominant_emotion",
                   max_features: int = 5000, C: float = 0.5, min_df: int = 5,
                   max_df: float = 0.85, labels: list[str] | None = None,
                   weight_col: str = "") -> PipelineModel:
    """Fit vocabulary, idf and logistic regression on already cleaned rows and return
    the whole pipeline from raw text (``cleaner`` first)."""
    feats_model = TfidfFeaturizer(inputCol="processed_text", outputCol="features",
                                  maxFeatures=max_features, minDf=min_df, maxDf=max_df,
                                  sublinear=True).fit(cleaned)
    stages, _ = clf.fit_logistic(feats_model.transform(cleaned), "features", label_col, C,
                                 labels, weight_col)
    return PipelineModel([cleaner, feats_model, *stages])


def fit_tfidf_logistic(spark: SparkSession, folder: str, train: DataFrame,
                       label_col: str = "dominant_emotion", key: str = "post_id",
                       max_features: int = 5000, C: float = 0.5, min_df: int = 5,
                       max_df: float = 0.85, labels: list[str] | None = None,
                       weight_col: str = "") -> PipelineModel:
    """Whole pipeline from raw text: cleaning, sublinear TF-IDF, logistic regression,
    label decoding.  Fitted on ``train`` only."""
    cleaner = text_cleaner(spark, folder, key)
    cleaned = cleaner.transform(train).persist()
    try:
        return fit_on_cleaned(cleaner, cleaned, label_col, max_features, C, min_df, max_df,
                              labels, weight_col)
    finally:
        cleaned.unpersist()


def _split_parts(corpus: DataFrame):
    return corpus.where(F.col("split") == "train"), corpus.where(F.col("split") == "test")


def _score(model: PipelineModel, rows: DataFrame, key: str = "post_id",
           label_col: str = "dominant_emotion") -> DataFrame:
    return clf.scored(model.transform(rows), key, label_col)


def train_tfidf_logistic(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    corpus = weak_label_corpus(spark, folder)
    train, test = _split_parts(corpus)
    model = fit_tfidf_logistic(spark, folder, train)
    save_model(spark, model, model_dir or job_dir(spark, "models", "tfidf_logreg"))
    return _score(model, test)


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """The terms and weights that the TF-IDF classifier receives for every post.

    Vocabulary and idf are those of ``train_tfidf_logistic``: learned from the train rows only.
    """
    cleaned = _materialize(spark, text_cleaner(spark, folder).transform(
        weak_label_corpus(spark, folder).select("post_id", "text", "split")), "cleaned_posts")
    model = TfidfFeaturizer().fit(cleaned.where("split = 'train'"))
    terms = model.stages[1].vocabulary
    rows = model.transform(cleaned).select("post_id", "split", named_weights("features", terms).alias("f"))
    return rows.select("post_id", "split", "f.terms", "f.weights", F.lit(len(terms)).alias("vocabulary_size"))


def feature_corpus(spark: SparkSession, folder: str, corpus: DataFrame, kind: str) -> DataFrame:
    """The split corpus with a vector ``features`` column.

    ``emotion``: the ten emotion scores.  ``combined``: the mean word vector of the
    cleaned tokens (emojis removed) followed by the ten scores of the raw text.
    """
    if kind == "combined":
        # The corpus already holds each post's latest text: its tokens are cleaned
        # here, and the label, scores and split ride through the per-post mean, so
        # posts are neither read again nor joined back.
        docs = corpus.select("post_id", "dominant_emotion", "emotion_vector", "split",
                             tx.normalize_text("text").alias("normalized"))
        toks = cl.preprocess_tokens(docs, lemma_table(spark, folder), stop_table(spark, folder),
                                    text_col="normalized", remove_emojis=True, normalized=True)
        vectors, dim = clean_vectors(spark, folder)
        data = fx.mean_vectors(toks, "post_id", "tokens", vectors, dim,
                               carry=["dominant_emotion", "emotion_vector", "split"]).withColumn(
            "features", F.concat("embedding", "emotion_vector"))
    elif kind == "emotion":
        data = corpus.withColumn("features", F.col("emotion_vector"))
    else:
        raise ValueError(kind)
    return clf.as_vector(data.select("post_id", "dominant_emotion", "split", "features"),
                         "features", "features")


def _feature_corpus(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return feature_corpus(spark, folder, weak_label_corpus(spark, folder), kind)


def _train_on_features(spark: SparkSession, folder: str, kind: str, fit) -> DataFrame:
    """Scored test rows.  ``fit`` keeps the train rows for its passes; the test rows are read once."""
    train, test = _split_parts(_feature_corpus(spark, folder, kind))
    stages, _ = fit(train)
    return _materialize(spark, _score(PipelineModel(stages), test), f"scored_{kind}_{fit.__name__}")


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = job_dir(spark, "scored", name)
    evenly_read(df.write).mode(write_mode(spark, path)).parquet(path)
    return spark.read.parquet(path)


def train_embedding_logistic(spark: SparkSession, folder: str) -> DataFrame:
    def embedding_logistic(train):
        return clf.fit_logistic(train, "features", "dominant_emotion", 1.0)
    return _train_on_features(spark, folder, "combined", embedding_logistic)


def train_emotion_logistic(spark: SparkSession, folder: str) -> DataFrame:
    def emotion_logistic(train):
        return clf.fit_logistic(train, "features", "dominant_emotion", 1.0)
    return _train_on_features(spark, folder, "emotion", emotion_logistic)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    def random_forest(train):
        return clf.fit_random_forest(train, "features", "dominant_emotion")
    return _train_on_features(spark, folder, "combined", random_forest)


def train_mlp(spark: SparkSession, folder: str) -> DataFrame:
    def mlp(train):
        return clf.fit_mlp(train, "features", "dominant_emotion", "post_id", [100, 50], max_iter=500, seed=42)
    return _train_on_features(spark, folder, "combined", mlp)


def train_kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    data = _feature_corpus(spark, folder, "combined").persist()
    try:
        train, test = _split_parts(data)
        score, _ = clf.fit_kernel_svm(train, "features", "dominant_emotion", "post_id")
        return _materialize(spark, clf.scored(score(test), "post_id", "dominant_emotion"),
                            "scored_kernel_svm")
    finally:
        data.unpersist()


def _tfidf_network(spark: SparkSession, folder: str, hidden=(256, 128, 64), max_features: int = 5000,
                   max_epochs: int = 500):
    corpus = weak_label_corpus(spark, folder)
    train, test = _split_parts(corpus)
    cleaner = TextCleaner.from_tables(lemma_table(spark, folder), stop_table(spark, folder),
                                      inputCol="text", outputCol="processed_text", keyCol="post_id")
    cleaned = cleaner.transform(train).persist()
    feats_model = TfidfFeaturizer(inputCol="processed_text", outputCol="features",
                                  maxFeatures=max_features).fit(cleaned)
    n_features = len(feats_model.stages[1].vocabulary)
    feats = feats_model.transform(cleaned)
    stages, labels, epochs, curve = clf.fit_mlp_early_stopping(
        feats, "features", "dominant_emotion", "post_id", list(hidden), max_epochs=max_epochs,
        n_features=n_features)
    cleaned.unpersist()
    model = PipelineModel([cleaner, feats_model, *stages])
    return model, test, epochs, curve


def train_tfidf_mlp(spark: SparkSession, folder: str) -> DataFrame:
    model, test, epochs, _ = _tfidf_network(spark, folder)
    scored = _score(model, test).withColumn("epochs_run", F.lit(epochs).cast("int"))
    return _materialize(spark, scored, "scored_tfidf_mlp")


def training_curve(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, curve = _tfidf_network(spark, folder)
    return spark.createDataFrame([(int(e), float(l)) for e, l in curve], "epoch int, loss double")


def plutchik_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with a Plutchik class and a stratified split on the class."""
    posts = latest_posts(spark, folder).select("post_id", "text", "sentiment")
    mapped = map_labels_plutchik9(posts, label_maps(spark, folder)).where(F.col("class_id").isNotNull())
    return sp.stratified_split(mapped, "class_name", "post_id")


def _class_weighted(spark: SparkSession, folder: str, weights_dir: str | None = None):
    path = job_dir(spark, "plutchik_corpus")
    posts = latest_posts(spark, folder).select("post_id", "text", "sentiment")
    mapped = map_labels_plutchik9(posts, label_maps(spark, folder)).where(
        F.col("class_id").isNotNull()).persist()
    try:
        evenly_read(sp.stratified_split(mapped, "class_name", "post_id").select(
            "post_id", "text", "class_id", "class_name", "split").write).mode(write_mode(spark, path)).parquet(path)
    finally:
        mapped.unpersist()
    corpus = spark.read.parquet(path)
    train, test = _split_parts(corpus)
    weights = balanced_class_weights(train, ["class_id", "class_name"])
    weights_dir = weights_dir or job_dir(spark, "class_weights")
    weights.write.mode(write_mode(spark, weights_dir)).parquet(weights_dir)
    weighted = train.join(F.broadcast(weights.select("class_name", "weight")), "class_name")
    model = fit_tfidf_logistic(spark, folder, weighted, label_col="class_name", C=1.0,
                               labels=PLUTCHIK9, weight_col="weight")
    return model, test


def train_class_weighted(spark: SparkSession, folder: str) -> DataFrame:
    model, test = _class_weighted(spark, folder)
    save_model(spark, model, job_dir(spark, "models", "class_weighted"))
    return _score(model, test, label_col="class_name")


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    model = fit_tfidf_logistic(spark, folder, _split_parts(weak_label_corpus(spark, folder))[0])
    posts = latest_posts(spark, folder).select("post_id", "text")
    return model.transform(posts).select("post_id", F.col("predicted_label").alias("prediction"))


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    train = _split_parts(weak_label_corpus(spark, folder))[0]
    model = fit_tfidf_logistic(spark, folder, train)
    labels = model.stages[-1].getLabels()
    posts = latest_posts(spark, folder).select("post_id", "text")
    names = F.array(*[F.lit(x) for x in labels])
    probs = model.transform(posts).select("post_id", vector_to_array("probability").alias("p"))
    return probs.select("post_id", F.posexplode("p").alias("class_index", "probability")).select(
        "post_id", F.col("class_index").cast("int").alias("class_index"),
        F.element_at(names, F.col("class_index") + 1).alias("class"), "probability")


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    corpus = weak_label_corpus(spark, folder)
    train, test = _split_parts(corpus)
    model = fit_tfidf_logistic(spark, folder, train)
    scored = _score(model, test).withColumn("model", F.lit("tfidf_logreg"))
    cells = mx.confusion_cells(scored, ["model"])
    return mx.evaluation_bundle(cells, ["model"])


def cross_validate(spark: SparkSession, folder: str, k: int = 5, max_features: int = 5000, C: float = 0.5,
                   min_df: int = 5, max_df: float = 0.85, parallelism: int = 5) -> DataFrame:
    """Refit vocabulary, idf and model on k-1 folds and score the held fold.

    Cleaning uses fixed dictionaries and learns nothing, so the training rows are cleaned once and
    written.  Their terms are counted once for all folds, and the folds are fitted side by side.
    """
    train = _split_parts(weak_label_corpus(spark, folder))[0]
    folded = sp.stratified_kfold(train, "dominant_emotion", "post_id", k)
    cleaned = stage_table(spark, text_cleaner(spark, folder).transform(folded).select(
        "post_id", "dominant_emotion", "fold", "processed_text"), "cv_folds")
    stats = stage_table(spark, fx.fold_term_statistics(cleaned, "processed_text", "fold", k), "cv_terms")
    fold_rows = dict.fromkeys(range(k), 0) | {r["fold"]: r["count"] for r in cleaned.groupBy("fold").count().collect()}
    rankings = fd.fold_rankings(stats, fold_rows, max_features, min_df, max_df)
    terms = fd.ranked_terms(rankings)
    counted = stage_table(spark, fd.with_counts(cleaned, "processed_text", terms), "cv_counts")

    def fold_score(fold: int) -> tuple[int, float]:
        features = fd.fold_features("counts", terms, fx.indexed_vocabulary(*rankings[fold]))
        rows = counted.select("post_id", "dominant_emotion", "fold", features.alias("features"))
        stages, _ = clf.fit_logistic(rows.where(F.col("fold") != fold), "features", "dominant_emotion", C)
        held = clf.scored(PipelineModel(stages).transform(rows.where(F.col("fold") == fold)), "post_id", "dominant_emotion")
        per_class = mx.per_class_metrics(mx.confusion_cells(held, []), [])
        return fold, float(mx.averaged_metrics(per_class, []).first()["f1_macro"])

    with ThreadPool(parallelism) as pool:
        scores = pool.map(inheritable_thread_target(spark)(fold_score), range(k))
    df = spark.createDataFrame(scores, "fold int, f1_macro double")
    from pyspark.sql import Window
    w = Window.partitionBy()
    return df.withColumns({"mean_f1": F.avg("f1_macro").over(w),
                           "std_f1": F.stddev_pop("f1_macro").over(w)})


def model_save_load(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, load in a new session and predict again from raw text."""
    model_dir = model_dir or job_dir(spark, "models", "tfidf_logreg_roundtrip")
    corpus_dir = job_dir(spark, "weak_label_corpus")
    train, test = _split_parts(weak_label_corpus(spark, folder, corpus_dir))
    model = fit_tfidf_logistic(spark, folder, train)
    save_model(spark, model, model_dir)
    before = model.transform(test.select("post_id", "text")).select(
        "post_id", F.col("predicted_label").alias("prediction"))
    fresh = spark.newSession()
    loaded = PipelineModel.load(model_dir)
    test_again = fresh.read.parquet(corpus_dir).where(
        F.col("split") == "test").select("post_id", "text")
    after = loaded.transform(test_again).select(
        "post_id", F.col("predicted_label").alias("reloaded_prediction"))
    return _materialize(spark, before.join(after, "post_id"), "model_roundtrip")
