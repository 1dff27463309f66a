"""Tasks that stay small however long a series is."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from insightspark.functions.ordering import BLOCK_ROWS, deal_out
from insightspark.operators.anomaly import exact_quantiles
from insightspark.operators.series import with_statistics

POINT = "dataset_id string, metric string, value double"


def test_more_rows_get_more_tasks(spark):
    rows = spark.range(10)
    assert deal_out(rows, ["id"], 10_000, task_rows=100).rdd.getNumPartitions() == 100


def test_statistics_reach_every_block_of_a_series_without_a_sort(spark, capsys):
    n = 2 * BLOCK_ROWS + 1
    points = spark.range(n).select(F.lit("a").alias("dataset_id"), F.lit("m").alias("metric"), F.col("id").alias("seq"))
    stats = spark.createDataFrame([("a", "m", n, 0.5)], "dataset_id string, metric string, n long, mean double")
    joined = with_statistics(points, stats)
    assert joined.where("mean = 0.5").count() == n
    joined.explain()
    assert "Sort" not in capsys.readouterr().out


def test_quartiles_count_equal_values(spark):
    values = [4.0] * 5 + [-1.0, 4.001, 9.0, 9.0, 0.0]
    found = exact_quantiles(spark.createDataFrame([("a", "m", v) for v in values], POINT)).first()
    assert [found["q1"], found["median"], found["q3"]] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])))
    assert found["n"] == len(values)
