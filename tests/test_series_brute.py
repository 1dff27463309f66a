"""Series jobs compared with plain pandas loops written from their definitions."""

from __future__ import annotations

import brute
import pandas as pd
import pytest
from compare import mismatches

from insightspark.plans import series, usage


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    path = f"{data_dir}/{request.param}"
    panel = pd.read_parquet(f"{path}/panel_rows.parquet")
    return path, brute.metric_series(panel)


def test_anomalies(spark, case):
    path, s = case
    want = brute.anomalies(s)
    got = series.anomalies(spark, path).toPandas()
    assert mismatches(got[want.columns], want, ["dataset_id", "metric", "seq"]) == []


def test_trend_findings(spark, case):
    path, s = case
    want = brute.trend_findings(s).drop(columns=["first_value", "last_value"])
    got = series.trend_findings(spark, path).toPandas()
    assert mismatches(got, want, ["dataset_id", "metric"], tol=1e-5) == []


def test_moving_average(spark, case):
    path, s = case
    got = series.moving_average(spark, path).toPandas()
    assert mismatches(got, brute.moving_average(s), ["dataset_id", "metric", "seq"]) == []


def test_daily_resample_and_decomposition(spark, case):
    path, s = case
    grid = brute.daily_resample(s)
    got = series.daily_resample(spark, path).toPandas()
    assert mismatches(got, grid, ["dataset_id", "metric", "k"]) == []
    parts = series.seasonal_decompose(spark, path).toPandas()
    want = brute.seasonal_decompose(grid)
    assert mismatches(parts, want[parts.columns], ["dataset_id", "metric", "k"]) == []
    ok = parts["trend"].notna()
    total = parts.loc[ok, "trend"] + parts.loc[ok, "seasonal"] + parts.loc[ok, "resid"]
    assert (total - parts.loc[ok, "value"]).abs().max() < 1e-6
    found = series.seasonal_findings(spark, path).toPandas()
    findings = brute.seasonal_findings(want)
    assert mismatches(found[findings.columns], findings, ["dataset_id", "metric"]) == []
    # The peak is the first day with the largest seasonal value, give or take rounding.
    top = found.merge(want, left_on=["dataset_id", "metric", "peak_ts"], right_on=["dataset_id", "metric", "grid_ts"])
    highest = top.merge(want.groupby(["dataset_id", "metric"])["seasonal"].max().rename("most").reset_index())
    assert len(highest) == len(found) and (highest["most"] - highest["seasonal"]).max() < 1e-6


def test_change_points(spark, case):
    path, s = case
    scores = brute.change_point_scores(s)
    got = series.change_point_scores(spark, path).toPandas()
    assert mismatches(got, scores, ["dataset_id", "metric", "seq"]) == []
    kept = series.change_points(spark, path).toPandas()
    want = brute.change_points(scores)
    assert mismatches(kept[want.columns], want, ["dataset_id", "metric", "rank"]) == []


def test_rate_limit(spark, case):
    path, _ = case
    events = pd.read_parquet(f"{path}/api_requests.parquet")
    limits = usage.effective_limits(spark, path).toPandas().set_index("client_id")["requests_per_minute"].to_dict()
    got = usage.rate_limit(spark, path).toPandas()[["event_id", "in_window", "admitted"]]
    assert mismatches(got, brute.rate_limit(events, limits), ["event_id"]) == []


def test_quota_check(spark, case):
    path, _ = case
    events = pd.read_parquet(f"{path}/api_requests.parquet")
    clients = pd.read_parquet(f"{path}/api_clients.parquet")
    admission = usage.rate_limit(spark, path).toPandas()
    want = brute.quota_check(events, clients, dict(zip(admission["event_id"], admission["admitted"])))
    got = usage.quota_check(spark, path).toPandas()
    assert mismatches(got, want, ["event_id"]) == []
