"""Which datasets are analysed again; all small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from insightspark.plans.findings import STORED, analysis_states, refresh_analyses

NOON = dt.datetime(2025, 3, 1, 12)


def hours(n: int) -> dt.datetime:
    return NOON + dt.timedelta(hours=n)


def test_states(spark):
    datasets = spark.createDataFrame([(d,) for d in ("new", "late", "busy", "done", "failed", "bare")], "dataset_id string")
    runs = [
        ("new", 0, "no_analysis", None),
        ("late", 1, "completed", hours(0)), ("late", 2, "completed", hours(4)), ("late", 3, "failed", hours(9)),
        ("busy", 1, "completed", hours(0)), ("busy", 2, "running", hours(5)),
        ("done", 1, "failed", hours(0)), ("done", 2, "completed", hours(5)),
        ("failed", 1, "failed", hours(5)),
        ("bare", 0, "no_analysis", None),
    ]
    rows = [(d, hours(n)) for d in ("new", "late", "busy", "done", "failed", "gone") for n in (1, 4, 5)]
    found = analysis_states(
        datasets,
        spark.createDataFrame(rows, "dataset_id string, loaded_at timestamp"),
        spark.createDataFrame(runs, "dataset_id string, run long, status string, started_at timestamp"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("new", "due", None, 3, 3),
        ("late", "due", hours(4), 3, 1),
        ("busy", "running", hours(0), 3, 3),
        ("done", "current", hours(5), 3, 0),
        ("failed", "due", None, 3, 3),
        ("bare", "current", None, 0, 0),
    }


def test_only_due_datasets_are_replaced(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "findings")
    known = [r[0] for r in spark.read.parquet(f"{folder}/datasets.parquet").select("dataset_id").collect()]
    old = [("old", None, 0.9, "made up", "{}", NOON, d) for d in known]
    spark.createDataFrame(old, STORED).write.partitionBy("dataset_id").parquet(path)
    states = {r["dataset_id"]: r for r in refresh_analyses(spark, folder, path).collect()}
    stored = spark.read.schema(STORED).parquet(path).collect()
    assert set(states) == set(known)
    assert {r["dataset_id"] for r in stored if r["analysis_type"] == "old"} == {d for d, r in states.items() if r["status"] != "due"}
    for d, r in states.items():
        now = [s for s in stored if s["dataset_id"] == d and s["analysis_type"] not in ("old", "summary", "error")]
        assert r["findings"] == (len(now) if r["status"] == "due" else None)
