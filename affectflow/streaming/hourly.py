"""Streaming hourly counts of first-revision posts by dominant emotion.

Rows delivered more than ``lateness`` after posting are left out by a test on each row, so what is
counted does not depend on the order of arrival.  Every micro-batch scores its on-time first
revisions and appends them to a Parquet table partitioned by the time of posting; readers count each
post once, so a repeated delivery or a batch that runs again after a failure changes nothing.

A window is finished once its end plus the lateness limit lies before the newest ingestion time.
When everything that has arrived is stored, the windows finished since the last run are appended to
an output table.  A window that more posts have reached since it was written is appended again, and
``finished_windows`` returns the newest counts.  A batch only writes its own posts and reads none of
the stream's history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affectflow.operators import lexicon as lx
from affectflow.sources.batches import append_batch, run_batches
from affectflow.streaming.posts_stream import read_posts_stream

# Posts by the hour of posting, in whole hours since 1970, and by periods of so many hours.
PERIOD_HOURS = 32 * 24
_POSTS = "post_id long, dominant_emotion string, hour long, ingested long, batch long, period long"
_WINDOWS = "hour long, dominant_emotion string, posts long, batch long"


def _counts(posts: DataFrame) -> DataFrame:
    """Posts per hour and emotion, each post once."""
    return posts.dropDuplicates(["post_id"]).groupBy("hour", "dominant_emotion").agg(F.count(F.lit(1)).alias("posts"))


def _window(counts: DataFrame) -> DataFrame:
    return counts.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "dominant_emotion", "posts")


def finished_windows(spark: SparkSession, base: str) -> DataFrame:
    """window_start, dominant_emotion, posts of every finished window, late arrivals included."""
    rows = spark.read.schema(_WINDOWS).parquet(os.path.join(base, "finished_windows")).distinct()
    newest = rows.groupBy("hour").agg(F.max("batch").alias("batch"))
    return _window(rows.join(newest, ["hour", "batch"]))


def _append_finished(spark: SparkSession, base: str, posts: DataFrame, lateness_hours: int) -> None:
    """Append the windows finished since the last call, and those that posts have reached since."""
    marks_path = os.path.join(base, "marks")
    append_batch(spark.createDataFrame([], "newest long"), marks_path, 0)
    mark = spark.read.schema("newest long, batch long").parquet(marks_path).agg(F.max(F.struct("batch", "newest"))).first()[0]
    stored = posts.agg(F.max("batch").alias("batch"), F.max("ingested").alias("newest")).first()
    written, before = mark or (-1, 0)
    if stored["batch"] is None or stored["batch"] == written:
        return
    newest = max(before, stored["newest"])
    # Windows up to these hours are finished now, and were finished at the last call.
    last, earlier = (t // 3600 - 1 - lateness_hours for t in (newest, before))
    reached = posts.where(F.col("batch") > written).select("hour").distinct()
    again = posts.where(F.col("hour") <= earlier).join(reached, "hour", "left_semi")
    done = _counts(posts.where(F.col("hour").between(earlier + 1, last)).unionByName(again.select(*posts.columns)))
    append_batch(done, os.path.join(base, "finished_windows"), stored["batch"])
    append_batch(spark.createDataFrame([(newest,)], "newest long"), marks_path, stored["batch"])


def hourly_emotion_counts(spark: SparkSession, source: str, pairs: DataFrame, base: str,
                          lateness_hours: int = 2, files_per_trigger: int = 1) -> DataFrame:
    """window_start, dominant_emotion, posts over all posts that have arrived at ``source``."""
    posts_path = os.path.join(base, "posts")
    late = F.expr(f"INTERVAL {lateness_hours} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where((F.col("revision") == 1) & (F.col("ingested_at") - F.col("posted_at") <= late))
        hour = F.floor(F.unix_seconds("posted_at") / 3600).cast("long")
        first = on_time.dropDuplicates(["post_id"]).select(
            "post_id", "text", hour.alias("hour"), F.unix_seconds("ingested_at").alias("ingested"),
            F.floor(hour / PERIOD_HOURS).cast("long").alias("period"))
        scored = lx.with_dominant_emotion(first, pairs, "post_id", "text").drop("text")
        append_batch(scored.repartition("period"), posts_path, batch_id, "period")

    run_batches(read_posts_stream(spark, source, files_per_trigger), handle, os.path.join(base, "_checkpoint"))
    posts = spark.read.schema(_POSTS).parquet(posts_path)
    _append_finished(spark, base, posts, lateness_hours)
    # The final result covers every window, finished or still open.
    return _window(_counts(posts))
