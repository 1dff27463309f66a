"""Series analysis jobs over the row store of a table folder.

Each function takes a SparkSession and the folder holding the raw tables and
returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.functions.formatting import strip
from insightspark.operators import anomaly as an
from insightspark.operators import changepoint as cp
from insightspark.operators import correlation as co
from insightspark.operators import seasonal as sz
from insightspark.operators import series as se
from insightspark.operators import sites as si
from insightspark.operators import trend as tr
from insightspark.sources.tables import panel_rows


def load_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long metric series of every stored dataset (series of 3+ points)."""
    return se.metric_series(panel_rows(spark, folder))


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    return se.series_output(load_series(spark, folder))


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return an.zscore_outliers(load_series(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return an.iqr_outliers(load_series(spark, folder))


def iqr_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return an.iqr_outliers_approx(load_series(spark, folder))


def anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return an.anomalies(load_series(spark, folder))


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    series = load_series(spark, folder)
    return an.anomaly_summary(series, an.anomalies(series))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    series = load_series(spark, folder)
    return an.severity_counts(series, an.anomalies(series))


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trend_fit(load_series(spark, folder))


def trend_findings(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trend_findings(tr.trend_stats(load_series(spark, folder)))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return tr.moving_average(load_series(spark, folder))


def finding_text(spark: SparkSession, folder: str) -> DataFrame:
    return tr.finding_text(tr.trend_stats(load_series(spark, folder)))


def trend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trend_ranking(tr.trend_stats(load_series(spark, folder)))


def site_breakdown_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of every metric per dataset and reporting site (site compared trimmed, lower-cased)."""
    panel = panel_rows(spark, folder).withColumn("site_key", F.lower(strip(F.col("site"))))
    panel = panel.where(F.col("site_key").isNotNull() & (F.col("site_key") != ""))
    points = se.unpivot_metrics(panel, keep=["site_key"]).where(F.col("obs_time").isNotNull())
    points = points.withColumnRenamed("obs_time", "ts")
    return tr.grouped_trends(points, ["dataset_id", "site_key", "metric"])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return co.correlation_matrix(panel_rows(spark, folder))


def significant_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return co.significant_correlations(co.correlation_matrix(panel_rows(spark, folder)))


def daily_resample(spark: SparkSession, folder: str) -> DataFrame:
    return sz.daily_resample(load_series(spark, folder))


def seasonal_decompose(spark: SparkSession, folder: str) -> DataFrame:
    return sz.seasonal_decompose(sz.daily_spans(load_series(spark, folder)))


def seasonal_findings(spark: SparkSession, folder: str) -> DataFrame:
    return sz.seasonal_findings(sz.daily_spans(load_series(spark, folder)))


def change_point_scores(spark: SparkSession, folder: str) -> DataFrame:
    return cp.change_point_scores(load_series(spark, folder))


def change_points(spark: SparkSession, folder: str) -> DataFrame:
    return cp.change_points(cp.change_point_scores(load_series(spark, folder)))


def change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites drove each quarter-on-quarter change of a dataset's counts."""
    return si.change_drivers(panel_rows(spark, folder))


def contextual_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Values that are odd for their season and peer sites, usual or not within the whole series."""
    panel = panel_rows(spark, folder)
    return si.contextual_anomalies(panel, an.anomalies(se.metric_series(panel)))


def target_misses(spark: SparkSession, folder: str, target: float = 95.0) -> DataFrame:
    """Which sites keep missing the target for treatment within four hours."""
    return si.target_misses(panel_rows(spark, folder), target)
