"""Long chart lists of dashboard records; all rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.plans.findings import with_chart_series


def test_long_chart_lists_are_put_together_from_blocks(spark):
    chart = spark.range(7).select(
        F.when(F.col("id") < 6, "a").otherwise("without record").alias("dataset_id"), (6 - F.col("id")).alias("position"),
        F.timestamp_seconds(6 - F.col("id")).alias("date"), *[F.lit(1.5).alias(m) for m in METRIC_COLUMNS],
    )
    records = spark.createDataFrame([("a", 1), ("without rows", 2)], "dataset_id string, size int")
    found = {r["dataset_id"]: r for r in with_chart_series(records, chart, block_rows=2).collect()}
    assert set(found) == {"a", "without rows"}
    assert [x["date"].second for x in found["a"]["chart_series"]] == [1, 2, 3, 4, 5, 6]
    assert found["without rows"]["chart_series"] == [] and found["without rows"]["size"] == 2
