"""Dashboard, ranking and profile operators on small rows, with results worked out by hand at thresholds and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from insightspark.operators import anomaly, correlation, dashboard, profile, trend

JAN_1, JAN_2, JAN_3 = (dt.datetime(2024, 1, day) for day in (1, 2, 3))
PANEL = (
    "row_id long, dataset_id string, row_index long, obs_time timestamp, site string, area string, attendances long, admissions long, "
    "long_waits long, handover_delays long, staff_on_duty long, wait_minutes double, within_4h_pct double, satisfaction double, note string"
)


def panel_row(row_id, row_index, when, site=None, attendances=None, admissions=None, long_waits=None, wait_minutes=None, note=None):
    return (row_id, "a", row_index, when, site, None, attendances, admissions, long_waits, None, None, wait_minutes, None, None, note)


def listed(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def flags(spark):
    metrics = ["attendances", "long_waits", "wait_minutes", "satisfaction"]
    roles = [("a", m, "numeric", "metric") for m in metrics] + [("a", "admissions", "numeric", "identifier"), ("a", "site", "text", "metric")]
    return dashboard.chart_metrics(spark.createDataFrame(roles, "dataset_id string, column_name string, data_type string, role string"))


@pytest.fixture(scope="module")
def chart(spark, flags):
    rows = [
        panel_row(1, 2, JAN_2, attendances=100, admissions=5, long_waits=0),
        panel_row(2, 1, JAN_1, attendances=80, admissions=6, long_waits=4),
        panel_row(3, 0, JAN_2, attendances=120, admissions=7, wait_minutes=0.5),
        panel_row(4, 3, None, attendances=1),
        panel_row(5, 4, JAN_3, admissions=9),
    ]
    return dashboard.dashboard_series(spark.createDataFrame(rows, PANEL), flags)


def test_chart_rows_need_a_date_and_a_chart_metric(chart):
    found = sorted(listed(chart, "position", "row_id", "attendances", "admissions"))
    assert found == [(1, 2, 80.0, None), (2, 3, 120.0, None), (3, 1, 100.0, None)]
    assert listed(dashboard.series_extent(chart), "records", "first_date", "last_date") == [(3, JAN_1.date(), JAN_2.date())]


def test_latest_change_skips_missing_values(chart, flags):
    found = {r["metric"]: (r["latest"], r["previous"], r["change_pct"]) for r in dashboard.latest_change(chart, flags).collect()}
    assert found == {
        "attendances": (100.0, 120.0, pytest.approx(-100 / 6)),
        "long_waits": (0.0, 4.0, -100.0),
        "wait_minutes": (0.5, None, 0.0),
    }


@pytest.mark.parametrize(
    ("sort_by", "direction", "expected"),
    [
        ("date", "desc", {3: (1, 20.0), 1: (2, 25.0), 2: (3, None)}),
        ("date", "asc", {2: (1, None), 3: (2, 50.0), 1: (3, pytest.approx(-100 / 6))}),
        ("long_waits", "desc", {2: (1, -20.0), 1: (2, pytest.approx(-100 / 6)), 3: (3, None)}),
    ],
)
def test_period_changes(chart, flags, sort_by, direction, expected):
    found = dashboard.period_changes(chart, flags, sort_by, direction)
    assert {r["row_id"]: (r["display_rank"], r["change_pct"]) for r in found.where("metric = 'attendances'").collect()} == expected
    assert found.where("shown and coalesce(abs(change_pct), 0) <= 0.1").count() == 0


def test_key_metrics_prefer_reported_trends(spark):
    latest = spark.createDataFrame(
        [("a", "attendances", 1.0, 0.1), ("a", "admissions", 1.0, -0.2), ("a", "long_waits", 1.0, -9.0)],
        "dataset_id string, metric string, latest double, change_pct double",
    )
    findings = spark.createDataFrame(
        [("a", "long_waits", "increasing", 0.7, True), ("a", "admissions", "increasing", 0.6, False)],
        "dataset_id string, metric string, direction string, confidence double, reported boolean",
    )
    found = sorted(listed(dashboard.key_metrics(latest, findings), "metric", "trend", "confidence"))
    assert found == [("admissions", "down", 0.5), ("attendances", "stable", 0.5), ("long_waits", "up", 0.7)]


def test_markers_stand_at_anomalous_rows(spark, chart, flags):
    found = spark.createDataFrame([("a", "attendances", 3, "high")], "dataset_id string, metric string, row_id long, severity string")
    marked = dashboard.anomaly_markers(chart, found, dashboard.selected_metrics(flags))
    assert marked.count() == 6
    assert listed(marked.where("is_anomaly"), "row_id", "metric", "severity", "month_label") == [(3, "attendances", "high", "Jan 2024")]


def test_anomaly_feed_order_and_text(spark):
    rows = [
        ("a", "long_waits", 1, JAN_1, 50.0, 100.0, "medium", 0.5),
        ("a", "admissions", 3, JAN_1, 96.0, 100.0, "medium", 0.5),
        ("a", "attendances", 5, JAN_2, 105.0, 100.0, "low", 0.4),
        ("a", "attendances", 6, JAN_2, 10.0, 0.0, "high", 0.9),
    ]
    found = spark.createDataFrame(rows, "dataset_id string, metric string, seq long, ts timestamp, value double, expected double, severity string, confidence double")
    assert sorted(listed(dashboard.anomaly_feed(found), "feed_rank", "seq", "deviation_text", "arrow")) == [
        (1, 6, "n/a", None), (2, 5, "+5.0%", "up"), (3, 3, "-4.0%", None), (4, 1, "-50.0%", "down"),
    ]


def test_insights_and_their_cards(spark):
    trends = "dataset_id string, metric string, slope double, confidence double, direction string, reported boolean, r_squared double"
    findings = spark.createDataFrame(
        [
            ("a", "attendances", 1.0, 0.8, "increasing", True, 0.9),
            ("a", "admissions", -2.0, 0.8, "decreasing", True, 0.9),
            ("a", "long_waits", 5.0, 0.6, "increasing", False, 0.9),
        ],
        trends,
    )
    strong = spark.createDataFrame(
        [("a", "admissions", 0.71), ("a", "admissions", 0.9), ("a", "admissions", 0.7), ("a", "attendances", 0.7), ("a", "long_waits", 0.8)],
        "dataset_id string, metric string, confidence double",
    )
    pairs = spark.createDataFrame(
        [("a", "attendances", "admissions", -0.8, "negative", 0.8, 1), ("a", "attendances", "long_waits", 0.75, "positive", 0.75, 2)],
        "dataset_id string, column_1 string, column_2 string, r double, direction string, confidence double, rank int",
    )
    insights = dashboard.key_insights(findings, strong, pairs)
    assert sorted(listed(insights, "rank", "priority", "title")) == [
        (1, "high", "admissions shows decreasing trend"),
        (2, "high", "2 significant anomalies in admissions"),
        (3, "high", "1 significant anomalies in long_waits"),
        (4, "medium", "attendances shows increasing trend"),
        (5, "medium", "Strong correlation between attendances and admissions"),
    ]
    # The second dataset has trends but no insights, so its first three trends stand in.
    metrics = ["satisfaction", "attendances", "long_waits", "admissions"]
    other = spark.createDataFrame([("b", m, 0.1, 0.7, "stable", True, 0.9) for m in metrics], trends)
    ranking = trend.trend_ranking(other.unionByName(findings))
    assert sorted(listed(ranking.where("dataset_id = 'b'"), "rank", "metric")) == [(1, "attendances"), (2, "admissions"), (3, "long_waits"), (4, "satisfaction")]
    texts = spark.createDataFrame([("a", "admissions", "why")], "dataset_id string, metric string, explanation string")
    cards = dashboard.insight_feed(insights, ranking, texts, pairs)
    assert sorted(listed(cards, "dataset_id", "rank", "impact", "highlighted")) == [
        ("a", 1, "high", True), ("a", 2, "high", True), ("a", 3, "high", False), ("a", 4, "medium", False), ("a", 5, "medium", False),
        ("b", 1, "medium", False), ("b", 2, "medium", False), ("b", 3, "medium", False),
    ]
    assert sorted(listed(cards.where("dataset_id = 'a' and rank in (1, 2, 5)"), "rank", "description")) == [
        (1, "why"),
        (2, "Found 2 data points that deviate significantly from normal patterns"),
        (5, "Strong negative correlation between attendances and admissions"),
    ]


def test_severity_counts_keep_zeros(spark):
    series = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4)], "dataset_id string, n long")
    found = spark.createDataFrame([("a", "high"), ("a", "low"), ("a", "low")], "dataset_id string, severity string")
    assert sorted(listed(anomaly.severity_counts(series, found), "*")) == [("a", 1, 0, 2, 3), ("b", 0, 0, 0, 0)]


def test_correlation_thresholds_and_ties(spark):
    rows = [("attendances", "long_waits", 0.7), ("attendances", "admissions", -0.7), ("admissions", "long_waits", 0.99), ("admissions", "satisfaction", 0.5), ("long_waits", "satisfaction", None)]
    matrix = spark.createDataFrame([("a", *r) for r in rows], "dataset_id string, column_1 string, column_2 string, r double")
    found = correlation.significant_correlations(matrix)
    assert sorted(listed(found, "rank", "column_2", "strength", "direction", "confidence")) == [
        (1, "long_waits", "strong", "positive", 0.95), (2, "admissions", "moderate", "negative", 0.7), (3, "long_waits", "moderate", "positive", 0.7),
    ]


def test_finding_text_at_its_thresholds(spark):
    rows = [
        ("a", "attendances", 10.0, 12.25, 22.5, 0.7, 0.5, "increasing"),
        ("a", "admissions", 10.0, 5.0, -50.0, 0.71, 0.9, "decreasing"),
        ("a", "long_waits", 1.0, 1.0, 0.0, 0.4, 0.49, "stable"),
    ]
    columns = "dataset_id string, metric string, first_value double, last_value double, change_pct double, r_squared double, confidence double, direction string"
    found = {r["metric"]: (r["explanation"], r["action"]) for r in trend.finding_text(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        "attendances": (
            "The data shows an upward trend with a 22.5% increase from 10.0 to 12.2. The trend shows moderate consistency with some variation.",
            "Investigate drivers of positive trend and consider scaling successful practices",
        ),
        "admissions": (
            "The data shows a downward trend with a 50.0% decrease from 10.0 to 5.0. The trend is highly consistent.",
            "Investigate causes of decline and implement corrective measures",
        ),
        "long_waits": (
            "The data shows a stable pattern with minimal change from 1.0 to 1.0. The trend is weak with high variation.",
            "Monitor for more data to establish clear trends",
        ),
    }


def test_report_text(spark):
    rows = [
        ("a", "1", 1_250_000.0, 0.25, 0.8), ("a", "2", 1000.0, -0.25, 0.6), ("a", "3", 0.5, 0.0, 0.59), ("a", "4", 12.5, 1.0, 0.8),
        ("a", "5", 0.0, 1.0, 0.8), ("b", "6", None, 1.0, 0.8), ("a", "7", -1234.5, 1.0, 0.8),
    ]
    kpis = spark.createDataFrame(rows, "dataset_id string, metric string, value double, change_pct double, confidence double")
    extent = spark.createDataFrame([("a", JAN_1.date(), JAN_2.date())], "dataset_id string, first_date date, last_date date")
    found = sorted(listed(dashboard.report_format(kpis, extent), "metric", "value_text", "change_text", "first_text", "band"))
    assert found == [
        ("1", "1.3M", "+0.3%", "01 Jan 2024", "high"), ("2", "1.0K", "-0.3%", "01 Jan 2024", "medium"), ("3", "50.0%", "0.0%", "01 Jan 2024", "low"),
        ("4", "12.5", "+1.0%", "01 Jan 2024", "high"), ("5", "0", "+1.0%", "01 Jan 2024", "high"), ("6", "-", "+1.0%", "-", "high"),
        ("7", "-1,234.5", "+1.0%", "01 Jan 2024", "high"),
    ]


def test_profile_roles_and_catalog(spark):
    rows = [panel_row(i, 20 - i, JAN_1, site="North", attendances=i, admissions=i % 8, note=f"n{i % 2}") for i in range(11)]
    panel = spark.createDataFrame(rows, PANEL)
    found = {r["column_name"]: (r["unique_count"], r["data_type"], r["role"]) for r in profile.dataset_profile(panel).collect()}
    assert found == {
        "obs_time": (1, "datetime", "time"), "site": (1, "categorical", "dimension"), "attendances": (11, "numeric", "identifier"),
        "admissions": (8, "numeric", "metric"), "note": (2, "text", "text"),
    }
    assert listed(profile.dataset_profile(panel).where("column_name = 'note'"), "sample_values") == [(["n0", "n1", "n0", "n1", "n0"],)]

    types = profile.profile_types(panel)
    overrides = [
        (1, "a", " Attendances ", " METRIC", JAN_1), (2, "a", "attendances", "text", JAN_1), (3, "a", "attendances", "unheard of", JAN_2),
        (4, "a", "site", "text", JAN_2), (5, "a", "SITE　", "time", JAN_1), (6, "b", "note", "time", JAN_1),
    ]
    overrides = spark.createDataFrame(overrides, "override_id long, dataset_id string, column_name string, role string, set_at timestamp")
    for dropped, role in ((0, "text"), (2, "metric")):
        effective = profile.column_roles(types, overrides.where(f"override_id != {dropped}"))
        assert sorted(listed(effective.where("overridden"), "column_name", "role")) == [("attendances", role), ("site", "text")]

    datasets = spark.createDataFrame(
        [("a", "A", None, "a.csv", 1, JAN_1), ("empty", "E", None, "e.csv", 0, JAN_1)],
        "dataset_id string, name string, description string, file_name string, file_size long, created_at timestamp",
    )
    catalog = {r["dataset_id"]: (r["stored_rows"], [c["name"] for c in r["columns"]]) for r in profile.dataset_catalog(datasets, panel, types).collect()}
    assert catalog == {"a": (11, ["obs_time", "site", "attendances", "admissions", "note"]), "empty": (0, [])}


def test_changes_need_no_positions(spark, flags):
    rows = [
        panel_row(1, 2, JAN_2, attendances=100),
        panel_row(2, 1, JAN_1, attendances=80),
        panel_row(3, 0, JAN_2, attendances=120),
    ]
    chart = dashboard.chart_rows(spark.createDataFrame(rows, PANEL), flags)
    assert "position" not in chart.columns
    latest = dashboard.latest_change(chart, flags, dashboard.CHART_ORDER)
    assert listed(latest, "metric", "latest", "previous") == [("attendances", 100.0, 120.0)]
    changes = dashboard.period_changes(chart, flags, order=dashboard.CHART_ORDER).where("metric = 'attendances'")
    assert sorted(listed(changes, "display_rank", "row_id", "change_pct")) == [(1, 3, 20.0), (2, 1, 25.0), (3, 2, None)]
