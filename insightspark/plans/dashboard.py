"""Dashboard jobs: chart rows, KPIs, feeds, insights and report text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.functions.ordering import materialize
from insightspark.operators import anomaly as an
from insightspark.operators import correlation as co
from insightspark.operators import dashboard as db
from insightspark.operators import series as se
from insightspark.operators import trend as tr
from insightspark.plans.profile import effective_roles
from insightspark.sources.tables import panel_rows, read_table


class DashboardInputs:
    """Lazily built frames shared by the dashboard jobs of one table folder.

    The numbers of all rows, and the small results that several jobs read, are stored once.
    ``only`` names the datasets (column dataset_id) to read; without it all are read.
    """

    def __init__(self, spark: SparkSession, folder: str, only: DataFrame | None = None):
        self.spark = spark
        self.only = only
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _chosen(self, rows: DataFrame) -> DataFrame:
        return rows if self.only is None else rows.join(self.only, "dataset_id", "left_semi")

    @property
    def datasets(self) -> DataFrame:
        return self._get("datasets", lambda: self._chosen(read_table(self.spark, self.folder, "datasets")))

    @property
    def panel(self) -> DataFrame:
        return self._get("panel", lambda: self._chosen(panel_rows(self.spark, self.folder)))

    @property
    def numbers(self) -> DataFrame:
        """Keys, times and metrics of the rows, without texts."""
        return self._get("numbers", lambda: materialize(self.panel.select("dataset_id", "row_id", "row_index", "obs_time", *METRIC_COLUMNS)))

    @property
    def roles(self) -> DataFrame:
        """Roles of the metric columns; charts show no others."""
        return self._get("roles", lambda: effective_roles(self.spark, self.folder, self.numbers, METRIC_COLUMNS))

    @property
    def flags(self) -> DataFrame:
        return self._get("flags", lambda: materialize(db.chart_metrics(self.roles)))

    @property
    def chart_rows(self) -> DataFrame:
        """Chart rows without their position, for jobs that don't return it."""
        return self._get("chart_rows", lambda: db.chart_rows(self.numbers, self.flags))

    @property
    def chart(self) -> DataFrame:
        return self._get("chart", lambda: db.dashboard_series(self.numbers, self.flags))

    @property
    def series(self) -> DataFrame:
        return self._get("series", lambda: se.metric_series(self.numbers, stored=True))

    @property
    def trends(self) -> DataFrame:
        return self._get("trends", lambda: materialize(tr.trend_stats(self.series)))

    @property
    def anomalies(self) -> DataFrame:
        return self._get("anomalies", lambda: an.ranked_points(self.flagged))

    @property
    def correlations(self) -> DataFrame:
        return self._get("correlations", lambda: materialize(co.significant_correlations(co.correlation_matrix(self.numbers))))

    @property
    def flagged(self) -> DataFrame:
        """Anomalies without their ranks; finding them takes several passes over all points, so they are stored."""
        return self._get("flagged", lambda: materialize(an.flagged_points(self.series)))

    @property
    def insights(self) -> DataFrame:
        return self._get("insights", lambda: materialize(db.key_insights(self.trends, self.flagged, self.correlations)))

    @property
    def ranking(self) -> DataFrame:
        return self._get("ranking", lambda: tr.trend_ranking(self.trends))

    @property
    def cards(self) -> DataFrame:
        return self._get("cards", lambda: db.insight_feed(self.insights, self.ranking, tr.finding_text(self.trends), self.correlations))

    @property
    def latest(self) -> DataFrame:
        return self._get("latest", lambda: db.latest_change(self.chart_rows, self.flags, db.CHART_ORDER))

    @property
    def kpis(self) -> DataFrame:
        return self._get("kpis", lambda: db.key_metrics(self.latest, self.trends))


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    return DashboardInputs(spark, folder).chart


def latest_change(spark: SparkSession, folder: str) -> DataFrame:
    return DashboardInputs(spark, folder).latest


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return DashboardInputs(spark, folder).kpis


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    return db.series_extent(DashboardInputs(spark, folder).chart_rows)


def anomaly_feed(spark: SparkSession, folder: str) -> DataFrame:
    return db.anomaly_feed(DashboardInputs(spark, folder).anomalies)


def anomaly_markers(spark: SparkSession, folder: str, metrics: Sequence[str] | None = None) -> DataFrame:
    ins = DashboardInputs(spark, folder)
    return db.anomaly_markers(ins.chart, ins.flagged, db.selected_metrics(ins.flags, metrics))


def key_insights(spark: SparkSession, folder: str) -> DataFrame:
    return DashboardInputs(spark, folder).insights


def insight_feed(spark: SparkSession, folder: str) -> DataFrame:
    return DashboardInputs(spark, folder).cards


def insight_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every key insight with the stored rows it rests on."""
    ins = DashboardInputs(spark, folder)
    return db.insight_sources(ins.insights, ins.series, ins.flagged, ins.correlations, ins.numbers)


def period_changes(spark: SparkSession, folder: str, sort_by: str = "date", direction: str = "desc") -> DataFrame:
    ins = DashboardInputs(spark, folder)
    return db.period_changes(ins.chart_rows, ins.flags, sort_by, direction, db.CHART_ORDER)


def report_format(spark: SparkSession, folder: str) -> DataFrame:
    ins = DashboardInputs(spark, folder)
    return db.report_format(ins.kpis, db.series_extent(ins.chart_rows))
