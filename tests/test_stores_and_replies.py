"""Small cases of stores, CSV parsing and briefing replies; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from insightspark.operators import landing
from insightspark.plans.findings import STORED, store_findings


def test_long_csv_field_is_parsed(spark):
    body = ("date,notes\n2024-01-01," + "x" * 140_000 + "\n").encode()
    uploads = spark.createDataFrame([(1, bytearray(body))], "file_id long, body binary")
    screen = spark.createDataFrame([(1, True, ",")], "file_id long, accepted boolean, delimiter string")
    cells = landing.csv_scan(landing.parse_files(uploads, screen)).orderBy("column_number").collect()
    assert [len(c["cell"]) for c in cells] == [10, 140_000]


def test_empty_analysis_replaces_findings(spark, tmp_path):
    path = str(tmp_path / "findings")
    findings = spark.createDataFrame(
        [("7", "trend", "m", 0.9, "e", "{}")], "dataset_id string, analysis_type string, metric string, confidence double, explanation string, result string"
    )
    insights = spark.createDataFrame([], "dataset_id string, rank int, type string, metric string, priority int, confidence double, title string")
    analysed = findings.select("dataset_id")
    store_findings(findings, insights, analysed, path)
    store_findings(findings.where("false"), insights, analysed, path)
    found = spark.read.schema(STORED).parquet(path).collect()
    assert [(r["dataset_id"], r["analysis_type"], r["result"]) for r in found] == [("7", "summary", "[]")]


PANEL = (
    "row_id long, dataset_id string, row_index long, obs_time timestamp, attendances long, admissions long, long_waits long, "
    "handover_delays long, staff_on_duty long, wait_minutes double, within_4h_pct double, satisfaction double"
)


def _files(path) -> int:
    return len(list(path.rglob("*.parquet")))


def test_findings_are_one_file_per_dataset(spark, tmp_path):
    found = spark.range(300, numPartitions=8).select(
        F.format_string("d%d", F.col("id") % 3).alias("dataset_id"), F.lit("trend").alias("analysis_type"), F.lit("m").alias("metric"),
        F.lit(0.9).alias("confidence"), F.lit("e").alias("explanation"), F.lit("{}").alias("result"),
    )
    insights = spark.createDataFrame([], "dataset_id string, rank int, type string, metric string, priority string, confidence double, title string")
    store_findings(found, insights, found.select("dataset_id").distinct(), str(tmp_path))
    assert _files(tmp_path) == 3
    assert spark.read.schema(STORED).parquet(str(tmp_path)).count() == 303


def test_many_datasets_share_files(spark, tmp_path):
    insights = spark.createDataFrame([], "dataset_id string, rank int, type string, metric string, priority string, confidence double, title string")
    found = spark.range(300, numPartitions=8).select(
        F.format_string("%03d", "id").alias("dataset_id"), F.lit("trend").alias("analysis_type"), F.lit("m").alias("metric"),
        F.lit(0.9).alias("confidence"), F.lit("e").alias("explanation"), F.lit("{}").alias("result"),
    )
    store_findings(found, insights, found.select("dataset_id"), str(tmp_path))
    store_findings(found.where("false"), insights, found.where("dataset_id = '007'").select("dataset_id"), str(tmp_path))
    stored = spark.read.schema(STORED).parquet(str(tmp_path))
    assert _files(tmp_path) <= 64
    assert {tuple(r) for r in stored.groupBy("analysis_type").count().collect()} == {("trend", 299), ("summary", 300)}
    assert stored.where("dataset_id = '007'").count() == 1
