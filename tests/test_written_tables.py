"""Tables written between passes: their rows spread over the tasks that read them."""

from __future__ import annotations

from pyspark.sql import functions as F

from affectflow.session import ROW_GROUP_BYTES, stage_table


def test_one_written_file_is_read_by_several_tasks(spark):
    rows = spark.range(0, 400_000, 1, 1).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    table = stage_table(spark, rows, "spread")
    assert len(table.inputFiles()) == 1
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400_000
    assert len(sizes) >= 3 and max(sizes) * 70 <= 2 * ROW_GROUP_BYTES
