"""How profiling deals out its rows; they are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from insightspark.operators import profile


def test_a_task_sketches_few_datasets(spark):
    rows = spark.range(4000, numPartitions=8).select(F.col("id").alias("row_id"), F.format_string("%02d", F.col("id") % 80).alias("dataset_id"))
    dealt = profile.by_dataset(rows.hint("repartition", 8)).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = dealt.groupBy("task").agg(F.count_distinct("dataset_id").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["n"] for r in found) < 40
