"""Label harmonisation, label statistics and corpus ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.constants import PLUTCHIK9
from affectflow.operators import labels as lb
from affectflow.operators.lexicon import label_distribution
from affectflow.operators.splits import stratified_split
from affectflow.plans.common import latest_posts, weak_labelled_posts
from affectflow.session import job_dir
from affectflow.sources import tables
from affectflow.plans import sql_parts as sq
from affectflow.session import write_mode


def comments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comments (repeated rows are identical copies)."""
    return tables.read_rated_comments(spark, folder).dropDuplicates(["comment_id"])


def coded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct coded texts (repeated rows are identical copies)."""
    return tables.read_coded_texts(spark, folder).dropDuplicates(["item_id"])


def label_maps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_label_maps(spark, folder)


def map_labels_plutchik9(spark: SparkSession, folder: str) -> DataFrame:
    posts = latest_posts(spark, folder).select("post_id", "sentiment")
    return lb.map_labels_plutchik9(posts, label_maps(spark, folder)).select(
        "post_id", "sentiment", "class_id", "class_name")


def filter_single_label(spark: SparkSession, folder: str) -> DataFrame:
    return lb.filter_single_label(comments(spark, folder)).select(
        "comment_id", "split", "text", "label_id")


def map_names_ekman7(spark: SparkSession, folder: str) -> DataFrame:
    single = lb.filter_single_label(comments(spark, folder))
    return lb.map_names_ekman7(single, label_maps(spark, folder)).select(
        "comment_id", "split", "text", "class_id", "class_name")


def map_ids_ekman7(spark: SparkSession, folder: str) -> DataFrame:
    return lb.map_ids_ekman7(coded_texts(spark, folder), label_maps(spark, folder)).select(
        "item_id", "split", "label", "class_id", "class_name")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of each weak label: labels sorted by code point, from zero."""
    from pyspark.ml.feature import StringIndexer
    labelled = weak_labelled_posts(spark, folder)
    distinct = labelled.select(F.col("dominant_emotion").alias("label")).distinct()
    model = StringIndexer(inputCol="label", outputCol="label_index",
                          stringOrderType="alphabetAsc").fit(distinct)
    return model.transform(distinct).select(
        "label", F.col("label_index").cast("int").alias("label_index"))


def sentiment_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    mapped = map_labels_plutchik9(spark, folder)
    return label_distribution(mapped, "class_name").select("class_name", "posts", "percentage")


def mapped_plutchik_split(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Posts with a Plutchik class, split 80/20 stratified on the class."""
    posts = latest_posts(spark, folder).select("post_id", "sentiment", *cols)
    mapped = lb.map_labels_plutchik9(posts, label_maps(spark, folder)).where(
        F.col("class_id").isNotNull())
    return stratified_split(mapped, "class_name", "post_id")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    split = mapped_plutchik_split(spark, folder)
    train = split.where(F.col("split") == "train")
    return lb.balanced_class_weights(train, ["class_id", "class_name"]).select(
        "class_id", "class_name", "train_rows", "weight")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lb.split_summary(coded_texts(spark, folder)).select(
        "split", "rows", "min_label", "max_label", "null_labels", "out_of_range")


def comment_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return lb.label_id_distribution(comments(spark, folder), label_maps(spark, folder))


def ingest_rated_comments(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct comments with their label names, written partitioned by split."""
    out_dir = out_dir or job_dir(spark, "rated_comments")
    result = lb.resolve_label_names(comments(spark, folder), label_maps(spark, folder)).select(
        "comment_id", "split", "text", "label_ids", "label_names")
    result.write.mode(write_mode(spark, out_dir)).partitionBy("split").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "comment_id", "split", "text", "label_ids", "label_names")


def ingest_coded_text_splits(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The train and test parts as one table with a split column, written by split.

    Each split is read through the declared schema with its own filter, which
    Parquet pushes down, and the parts are combined with ``unionByName``.
    """
    out_dir = out_dir or job_dir(spark, "coded_texts")
    raw = tables.read_coded_texts(spark, folder)
    parts = [raw.where(F.col("split") == s) for s in ("train", "test")]
    rest = raw.where(~F.col("split").isin("train", "test") | F.col("split").isNull())
    union = parts[0].unionByName(parts[1]).unionByName(rest)
    result = union.dropDuplicates(["item_id"]).select("item_id", "split", "text", "label")
    result.write.mode(write_mode(spark, out_dir)).partitionBy("split").parquet(out_dir)
    return spark.read.parquet(out_dir).select("item_id", "split", "text", "label")


PLUTCHIK_ORDER = PLUTCHIK9


# Reference SQL (DuckDB) for the jobs above.
_COMMENTS = "c AS (SELECT * FROM rated_comments QUALIFY row_number() OVER (PARTITION BY comment_id) = 1)"
_CODED = "ct AS (SELECT * FROM coded_texts QUALIFY row_number() OVER (PARTITION BY item_id) = 1)"
MAP_LABELS_PLUTCHIK9_SQL = (
    "WITH " + sq.LATEST_POSTS_CTE + " SELECT p.post_id, p.sentiment, m.class_id, m.class_name "
    "FROM latest p LEFT JOIN (SELECT * FROM label_maps WHERE scheme = 'plutchik9_words') m "
    "ON lower(trim(p.sentiment, " + sq.PY_WHITESPACE_SQL + ")) = m.source_label"
)
FILTER_SINGLE_LABEL_SQL = (
    "WITH " + _COMMENTS + " SELECT comment_id, split, text, label_ids[1] AS label_id "
    "FROM c WHERE len(label_ids) = 1"
)
MAP_NAMES_EKMAN7_SQL = (
    "WITH " + _COMMENTS + " SELECT c.comment_id, c.split, c.text, e.class_id, e.class_name "
    "FROM c JOIN label_maps n ON n.scheme = 'source28_names' AND n.source_id = c.label_ids[1] "
    "JOIN label_maps e ON e.scheme = 'ekman7_names' AND e.source_label = n.class_name "
    "WHERE len(c.label_ids) = 1"
)
MAP_IDS_EKMAN7_SQL = (
    "WITH " + _CODED + " SELECT ct.item_id, ct.split, ct.label, coalesce(m.class_id, 6) AS class_id, "
    "coalesce(m.class_name, 'Neutral') AS class_name FROM ct LEFT JOIN label_maps m "
    "ON m.scheme = 'ekman7_ids' AND m.source_id = ct.label"
)
SENTIMENT_LABEL_DISTRIBUTION_SQL = (
    "WITH m AS (" + MAP_LABELS_PLUTCHIK9_SQL + ") SELECT class_name, count(*) AS posts, "
    "100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM m GROUP BY 1"
)
SPLIT_SUMMARY_SQL = (
    "WITH " + _CODED + " SELECT split, count(*) AS rows, min(label) AS min_label, "
    "max(label) AS max_label, count(*) FILTER (WHERE label IS NULL) AS null_labels, "
    "count(*) FILTER (WHERE label < 0 OR label > 27) AS out_of_range FROM ct GROUP BY 1"
)
COMMENT_LABEL_DISTRIBUTION_SQL = (
    "WITH " + _COMMENTS + ", tot AS (SELECT split, count(*) AS n FROM c GROUP BY 1), "
    "ids AS (SELECT split, comment_id, unnest(list_distinct(label_ids)) AS label_id FROM c) "
    "SELECT i.split, i.label_id, m.class_name AS label_name, count(*) AS comments, "
    "count(*) / any_value(t.n) AS share FROM ids i JOIN tot t USING (split) "
    "LEFT JOIN label_maps m ON m.scheme = 'source28_names' AND m.source_id = i.label_id "
    "GROUP BY i.split, i.label_id, m.class_name"
)
INGEST_RATED_COMMENTS_SQL = (
    "WITH " + _COMMENTS + ", e AS (SELECT comment_id, generate_subscripts(label_ids, 1) AS pos, "
    "unnest(label_ids) AS id FROM c), n AS (SELECT e.comment_id, list(m.class_name ORDER BY e.pos) "
    "AS names FROM e LEFT JOIN label_maps m ON m.scheme = 'source28_names' AND m.source_id = e.id "
    "GROUP BY e.comment_id) SELECT c.comment_id, c.split, c.text, c.label_ids, "
    "coalesce(n.names, []::VARCHAR[]) AS label_names FROM c LEFT JOIN n USING (comment_id)"
)
INGEST_CODED_TEXT_SPLITS_SQL = "WITH " + _CODED + " SELECT item_id, split, text, label FROM ct"
ENCODE_LABELS_SQL = (
    "WITH " + sq.WEAK_LABEL_CTES + ", l AS (SELECT DISTINCT dominant_emotion AS label FROM dom) "
    "SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_index FROM l"
)
