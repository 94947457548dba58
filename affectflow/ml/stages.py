"""Custom pipeline stages.

* ``TextCleaner`` runs the library's token cleaning (normalise, noise, lemmas,
  stop words) inside a pipeline, so a saved model predicts from raw text.
* ``TfidfFeaturizer`` fits the TF-IDF vocabulary relationally and returns a
  pipeline of JVM stages (SQL terms, ``CountVectorizerModel``) plus one
  vectorised weighting stage that keeps vectors sparse.
* ``ScaledLogisticRegression`` fits MLlib's logistic regression on the objective
  ``C * sum(w * loss) + ||W||^2 / 2`` (``regParam = 1 / (C * sum w)``, no
  standardisation).

All stages persist with the default parameter writers (their state is plain
JSON: word pairs, a vocabulary, an idf list), so a whole fitted pipeline saves
and loads with ``PipelineModel.save`` / ``PipelineModel.load``.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLWritable)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affectflow.operators import cleaning as cl
from affectflow.operators import features as fx

# Dictionaries held as stage parameters are bounded by a language's vocabulary.
MAX_DICTIONARY_ENTRIES = 2_000_000


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                  DefaultParamsWritable):
    """Cleaned text (space-joined tokens) from raw text, per document key."""

    keyCol = Param(Params._dummy(), "keyCol", "unique document key column",
                   typeConverter=TypeConverters.toString)
    lemmaPairs = Param(Params._dummy(), "lemmaPairs", "list of [word, lemma] pairs",
                       typeConverter=TypeConverters.toList)
    stopWords = Param(Params._dummy(), "stopWords", "stop words (None keeps them)",
                      typeConverter=TypeConverters.toList)
    removeEmojis = Param(Params._dummy(), "removeEmojis", "delete emojis before letters",
                         typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="processed_text", keyCol="post_id",
                 lemmaPairs=None, stopWords=None, removeEmojis=False):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="processed_text", keyCol="post_id",
                         lemmaPairs=[], stopWords=[], removeEmojis=False)
        self._set(**self._input_kwargs)

    @staticmethod
    def from_tables(lemmas: DataFrame, stop_words: DataFrame | None, **kw) -> "TextCleaner":
        pairs = lemmas.select("word", "lemma").distinct().limit(MAX_DICTIONARY_ENTRIES + 1).collect()
        if len(pairs) > MAX_DICTIONARY_ENTRIES:
            raise ValueError("lemma dictionary too large to hold in a pipeline stage")
        words = cl.stop_word_list(stop_words) if stop_words is not None else []
        return TextCleaner(lemmaPairs=[[r["word"], r["lemma"]] for r in pairs],
                           stopWords=words, **kw)

    def _transform(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        key, text, out = self.getOrDefault("keyCol"), self.getInputCol(), self.getOutputCol()
        lemmas = spark.createDataFrame(
            [tuple(p) for p in self.getOrDefault("lemmaPairs")], "word string, lemma string")
        staged = df.withColumn("__clean", cl.cleaned_tokens(text, self.getOrDefault("removeEmojis")))
        lem = cl.replace_by_lemma(staged, lemmas, key, "__clean", "__lemmas").drop("__clean")
        words = self.getOrDefault("stopWords")
        if words:
            lem = cl.remove_stopwords(lem, words, "__lemmas", "__tokens").drop("__lemmas")
        else:
            lem = lem.withColumnRenamed("__lemmas", "__tokens")
        return lem.withColumn(out, F.array_join("__tokens", " ")).drop("__tokens")


def _weigh_udf(idf_values: list[float], sublinear: bool):
    """A pandas UDF mapping sparse counts to L2-normalised (sublinear) TF-IDF.

    The idf array travels once per task inside the function's closure; each Arrow
    batch is flattened and weighted with numpy, so sparse vectors stay sparse.
    """
    idf = np.asarray(idf_values, dtype=np.float64)

    @F.pandas_udf(VectorUDT())
    def weigh(counts: pd.DataFrame) -> pd.DataFrame:
        lengths = counts["indices"].map(len).to_numpy()
        if lengths.sum() == 0:
            return counts
        idx = np.concatenate(counts["indices"].to_numpy()).astype(np.int64)
        val = np.concatenate(counts["values"].to_numpy()).astype(np.float64)
        w = ((1.0 + np.log(val)) if sublinear else val) * idf[idx]
        pieces = np.split(w, np.cumsum(lengths)[:-1])
        normed = [p / np.sqrt((p * p).sum()) if len(p) else p for p in pieces]
        return pd.DataFrame({"type": counts["type"], "size": counts["size"],
                             "indices": counts["indices"], "values": normed})

    return weigh


class TfidfWeighting(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                     DefaultParamsWritable):
    """Count vector -> (sublinear) TF-IDF, L2-normalised; sparse in, sparse out."""

    idf = Param(Params._dummy(), "idf", "idf per term index", typeConverter=TypeConverters.toListFloat)
    sublinear = Param(Params._dummy(), "sublinear", "use 1 + ln(tf)", typeConverter=TypeConverters.toBoolean)
    dropCols = Param(Params._dummy(), "dropCols", "temporary columns to drop",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, idf=None, sublinear=True, dropCols=None):
        super().__init__()
        self._setDefault(sublinear=True, dropCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        weigh = _weigh_udf(self.getOrDefault("idf"), self.getOrDefault("sublinear"))
        out = df.withColumn(self.getOutputCol(), weigh(F.col(self.getInputCol())))
        return out.drop(*self.getOrDefault("dropCols"))


class TfidfFeaturizer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
                      DefaultParamsWritable):
    """TF-IDF over unigrams and bigrams with document-frequency pruning."""

    maxFeatures = Param(Params._dummy(), "maxFeatures", "vocabulary size", typeConverter=TypeConverters.toInt)
    minDf = Param(Params._dummy(), "minDf", "minimum document count (-1: none)", typeConverter=TypeConverters.toInt)
    maxDf = Param(Params._dummy(), "maxDf", "maximum document share (-1: none)", typeConverter=TypeConverters.toFloat)
    sublinear = Param(Params._dummy(), "sublinear", "use 1 + ln(tf)", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="processed_text", outputCol="features", maxFeatures=5000,
                 minDf=5, maxDf=0.85, sublinear=True):
        super().__init__()
        self._setDefault(inputCol="processed_text", outputCol="features", maxFeatures=5000,
                         minDf=5, maxDf=0.85, sublinear=True)
        self._set(**self._input_kwargs)

    def vocabulary(self, df: DataFrame):
        min_df = self.getOrDefault("minDf")
        max_df = self.getOrDefault("maxDf")
        return fx.fit_vocabulary(df, self.getInputCol(), self.getOrDefault("maxFeatures"),
                                 None if min_df < 0 else min_df, None if max_df < 0 else max_df)

    def _fit(self, df: DataFrame) -> PipelineModel:
        vocab, _ = self.vocabulary(df)
        return featurizer_model([v["term"] for v in vocab], [v["idf"] for v in vocab],
                                self.getInputCol(), self.getOutputCol(),
                                self.getOrDefault("sublinear"))


def counting_stages(terms: list[str], input_col: str) -> list:
    """Stages that count ``terms`` in a text: a sparse vector in ``__tf``."""
    terms_stage = SQLTransformer(
        statement=f"SELECT *, {fx.TERMS_SQL} AS __terms FROM "
                  f"(SELECT *, {fx.term_tokens_sql('`' + input_col + '`')} AS __toks FROM __THIS__)")
    return [terms_stage, CountVectorizerModel.from_vocabulary(terms, inputCol="__terms", outputCol="__tf")]


def featurizer_model(terms: list[str], idf: list[float], input_col: str, output_col: str,
                     sublinear: bool) -> PipelineModel:
    weigh = TfidfWeighting(inputCol="__tf", outputCol=output_col, idf=idf, sublinear=sublinear,
                           dropCols=["__toks", "__terms", "__tf"])
    return PipelineModel([*counting_stages(terms, input_col), weigh])


def named_weights(features: str, terms: list[str]) -> F.Column:
    """The non-zero entries of a TF-IDF vector: struct of terms in vocabulary order and weights."""
    names = np.array(terms, dtype=object)

    @F.pandas_udf("terms array<string>, weights array<double>")
    def named(vectors: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"terms": [names[np.asarray(i, dtype=np.int64)].tolist() for i in vectors["indices"]],
                             "weights": vectors["values"]})

    return named(F.col(features))


class ScaledLogisticRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial L2 logistic regression with the C-scaled objective."""

    C = Param(Params._dummy(), "C", "inverse regularisation strength", typeConverter=TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "features", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label index", typeConverter=TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight ('' for none)", typeConverter=TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "iterations", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "tolerance", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, C=1.0, featuresCol="features", labelCol="label", weightCol="",
                 maxIter=1000, tol=1e-6):
        super().__init__()
        self._setDefault(C=1.0, featuresCol="features", labelCol="label", weightCol="",
                         maxIter=1000, tol=1e-6)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        w = self.getOrDefault("weightCol")
        total = df.agg(F.sum(F.col(w) if w else F.lit(1.0)).alias("s")).first()["s"]
        lr = LogisticRegression(
            featuresCol=self.getOrDefault("featuresCol"), labelCol=self.getOrDefault("labelCol"),
            regParam=1.0 / (self.getOrDefault("C") * float(total)), elasticNetParam=0.0,
            standardization=False, family="multinomial", maxIter=self.getOrDefault("maxIter"),
            tol=self.getOrDefault("tol"))
        if w:
            lr.setWeightCol(w)
        return lr.fit(df)


class EmbeddingFeaturizer(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Raw text -> mean word vector of the cleaned tokens (emojis removed) followed by
    the ten lexicon emotion scores of the raw text, as one ML vector.

    The word-vector table is saved as Parquet beside the stage's parameters, so a
    saved pipeline reloads and featurises raw text without the original tables.
    """

    keyCol = Param(Params._dummy(), "keyCol", "unique document key column",
                   typeConverter=TypeConverters.toString)
    lemmaPairs = Param(Params._dummy(), "lemmaPairs", "list of [word, lemma] pairs",
                       typeConverter=TypeConverters.toList)
    stopWords = Param(Params._dummy(), "stopWords", "stop words", typeConverter=TypeConverters.toList)
    lexiconPairs = Param(Params._dummy(), "lexiconPairs", "list of [word, category] pairs",
                         typeConverter=TypeConverters.toList)
    dim = Param(Params._dummy(), "dim", "word-vector width", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="features", keyCol="post_id", lemmaPairs=None,
                 stopWords=None, lexiconPairs=None, dim=100):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="features", keyCol="post_id",
                         lemmaPairs=[], stopWords=[], lexiconPairs=[], dim=100)
        self._set(**self._input_kwargs)
        self.vectors: DataFrame | None = None

    @staticmethod
    def from_tables(lemmas: DataFrame, stop_words: DataFrame, pairs: DataFrame,
                    vectors: DataFrame, dim: int, **kw) -> "EmbeddingFeaturizer":
        cleaner = TextCleaner.from_tables(lemmas, stop_words)
        lex = pairs.select("word", "category").distinct().limit(MAX_DICTIONARY_ENTRIES + 1).collect()
        if len(lex) > MAX_DICTIONARY_ENTRIES:
            raise ValueError("lexicon too large to hold in a pipeline stage")
        stage = EmbeddingFeaturizer(lemmaPairs=cleaner.getOrDefault("lemmaPairs"),
                                    stopWords=cleaner.getOrDefault("stopWords"),
                                    lexiconPairs=[[r["word"], r["category"]] for r in lex],
                                    dim=dim, **kw)
        stage.vectors = vectors.select("word", "vector")
        return stage

    def _transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector
        from affectflow.operators import lexicon as lx
        spark = df.sparkSession
        key, text, out = self.getOrDefault("keyCol"), self.getInputCol(), self.getOutputCol()
        lemmas = spark.createDataFrame([tuple(p) for p in self.getOrDefault("lemmaPairs")],
                                       "word string, lemma string")
        stops = spark.createDataFrame([(w,) for w in self.getOrDefault("stopWords")], "word string")
        pairs = spark.createDataFrame([tuple(p) for p in self.getOrDefault("lexiconPairs")],
                                      "word string, category string")
        toks = cl.preprocess_tokens(df, lemmas, stops, key=key, text_col=text,
                                    out_col="__tokens", remove_emojis=True)
        others = [c for c in df.columns if c != key]
        emb = fx.mean_vectors(toks, key, "__tokens", self.vectors, self.getOrDefault("dim"), carry=others).drop("known_tokens")
        scored = lx.scores_from_counts(lx.emotion_counts(emb, pairs, key, text))
        feats = F.concat("embedding", lx.emotion_vector_col())
        return scored.withColumn(out, array_to_vector(feats)).drop(
            "embedding", *[c for c in lx.LEXICON_CATEGORIES])

    def write(self):
        return _EmbeddingWriter(self)

    @classmethod
    def read(cls):
        return _EmbeddingReader(cls)


class _EmbeddingWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vectors.write.parquet(os.path.join(path, "vectors"))


class _EmbeddingReader(DefaultParamsReader):
    def load(self, path: str):
        stage = super().load(path)
        from pyspark.sql import SparkSession
        stage.vectors = SparkSession.active().read.parquet(os.path.join(path, "vectors"))
        return stage
