"""What the dashboard jobs of one folder compute once."""

from __future__ import annotations

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.plans.dashboard import DashboardInputs


def test_only_metric_columns_get_chart_roles(spark, data_dir):
    found = {r[0] for r in DashboardInputs(spark, f"{data_dir}/sf0.001").roles.select("column_name").distinct().collect()}
    assert found and found <= set(METRIC_COLUMNS)


def test_small_results_are_stored(spark, data_dir, capsys):
    ins = DashboardInputs(spark, f"{data_dir}/sf0.001")
    for frame in (ins.trends, ins.correlations, ins.insights):
        frame.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan and "Exchange" not in plan


def test_anomalies_are_found_once(spark, data_dir, capsys):
    DashboardInputs(spark, f"{data_dir}/sf0.001").flagged.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
