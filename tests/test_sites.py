"""Site questions and analysis runs on small rows against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from insightspark.operators import anomaly, dashboard, usage
from insightspark.operators.series import metric_series

PANEL = (
    "row_id long, dataset_id string, row_index long, obs_time timestamp, site string, attendances long, admissions long, long_waits long, "
    "handover_delays long, staff_on_duty long, wait_minutes double, within_4h_pct double, satisfaction double"
)


def panel(spark, rows):
    """Rows of (dataset, time, site, attendances, within_4h_pct)."""
    filled = [(i, d, i, t, s, a, *[None] * 5, w, None) for i, (d, t, s, a, w) in enumerate(rows)]
    return spark.createDataFrame(filled, PANEL).repartition(3)


def test_analysis_runs(spark):
    pick = random.Random(5)
    kinds = ["analysis_started", "analysis_started", "analysis_completed", "analysis_failed", "request"]
    start = dt.datetime(2025, 1, 1)
    events = [(i, start + dt.timedelta(minutes=pick.randint(0, 30)), pick.choice(["a", "b", "c", None]), pick.choice(kinds), pick.choice([200, 202, 429, None]), f"k{i}") for i in range(120)]
    expected = {("never", 0, "no_analysis", None, None, None, 0)}
    for dataset in "abc":
        runs, active = [], None
        for i, ts, _, kind, status, client in sorted((e for e in events if e[2] == dataset), key=lambda e: (e[1], e[0])):
            if kind == "analysis_started" and status in (200, 202):
                if active:
                    active[6] += 1
                else:
                    active = [dataset, len(runs) + 1, "running", client, ts, None, 0]
                    runs.append(active)
            elif active and kind in ("analysis_completed", "analysis_failed"):
                active[2], active[5], active = kind.removeprefix("analysis_"), ts, None
        expected |= {tuple(run) for run in runs}
    frame = spark.createDataFrame(events, "event_id long, ts timestamp, dataset_id string, kind string, status int, client_id string").repartition(4)
    datasets = spark.createDataFrame([("a",), ("never",)], "dataset_id string")
    assert {tuple(r) for r in usage.analysis_runs(frame, datasets).collect()} == expected


def test_insight_sources(spark):
    rows = panel(spark, [("a", dt.datetime(2023, 1, day), "x", 10 + 500 * (day == 8), None) for day in range(1, 20)])
    series = metric_series(rows)
    odd = anomaly.anomalies(series)
    pairs = spark.createDataFrame([("a", "attendances", "row_index", 1)], "dataset_id string, column_1 string, column_2 string, rank int")
    insights = spark.createDataFrame([("a", 1, "anomaly", "attendances"), ("a", 2, "trend", "attendances")], "dataset_id string, rank int, type string, metric string")
    found = dashboard.insight_sources(insights, series, odd, pairs, rows).collect()
    assert [tuple(r)[1:] for r in found if r["type"] == "anomaly"] == [(1, 7, "anomaly", dt.datetime(2023, 1, 8), 510.0, None)]
    assert sorted(r["row_id"] for r in found if r["rank"] == 2) == list(range(19))
