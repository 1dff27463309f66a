"""Limits on requests and uploads; all requests are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from insightspark.functions import ordering
from insightspark.operators import usage

EVENT = "event_id long, ts timestamp, client_id string, route string, kind string, status int, bytes long"
START = dt.datetime(2024, 12, 31, 23, 59, 0)


@pytest.fixture
def nothing_stored(monkeypatch):
    """Fails a job that stores its rows to number them."""

    def refuse(df):
        raise AssertionError("rows were stored")

    monkeypatch.setattr(ordering, "materialize", refuse)


def _after(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_a_run_of_requests_goes_on_after_midnight(spark, nothing_stored):
    # One request each 50 seconds over midnight, a pause, and one more run on the next day.
    rows = [(i, _after(s), "c", "GET:/x", "request", 200, None) for i, s in enumerate([0, 50, 100, 150, 4000, 4050])]
    limits = spark.createDataFrame([("c", 1)], "client_id string, requests_per_minute int")
    got = {r["event_id"]: (r["in_window"], r["admitted"], r["ts"]) for r in usage.rate_limit(spark.createDataFrame(rows, EVENT), limits).collect()}
    admitted = [True, False, True, False, True, False]
    assert got == {i: (0 if ok else 1, ok, rows[i][1]) for i, ok in enumerate(admitted)}


def test_upload_bytes_start_anew_each_day(spark, nothing_stored):
    rows = [(i, _after(s), "c", "POST:/x", "upload", 200, size) for i, (s, size) in enumerate([(0, 6), (10, 5), (20, 4), (70, 9), (80, None)])]
    events = spark.createDataFrame(rows, EVENT)
    limits = spark.createDataFrame(
        [("c", 9, 10, 1)], "client_id string, daily_requests_limit int, daily_upload_bytes_limit long, daily_analysis_jobs_limit int"
    )
    admission = events.select("event_id", F.lit(True).alias("admitted"))
    got = {r["event_id"]: (r["requests_used"], r["bytes_used"], r["accepted"]) for r in usage.quota_check(events, limits, admission).collect()}
    assert got == {0: (0, 0, True), 1: (1, 6, False), 2: (2, 6, True), 3: (0, 0, True), 4: (1, 9, True)}
