"""Declared schemas of the input tables.  Readers never infer a schema."""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("author", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("country", T.StringType()),
])

RATED_COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("label_ids", T.ArrayType(T.IntegerType())),
    T.StructField("split", T.StringType()),
])

CODED_TEXTS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

EMOTION_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("association", T.IntegerType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

LEMMA_FORMS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

LABEL_MAPS = T.StructType([
    T.StructField("scheme", T.StringType()),
    T.StructField("source_label", T.StringType()),
    T.StructField("source_id", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

BY_NAME = {
    "posts": POSTS,
    "rated_comments": RATED_COMMENTS,
    "coded_texts": CODED_TEXTS,
    "predictions": PREDICTIONS,
    "emotion_lexicon": EMOTION_LEXICON,
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "word_vectors": WORD_VECTORS,
    "label_maps": LABEL_MAPS,
}
