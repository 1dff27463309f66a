"""Usage metering jobs over the API request events of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insightspark.operators import usage as us
from insightspark.sources.tables import read_table, read_unique


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique(spark, folder, "api_requests")


def _limits(spark: SparkSession, folder: str) -> DataFrame:
    return us.effective_limits(read_table(spark, folder, "api_clients"))


def effective_limits(spark: SparkSession, folder: str) -> DataFrame:
    return _limits(spark, folder)


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    return us.daily_usage(_events(spark, folder))


def request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return us.request_metrics(_events(spark, folder))


def recent_errors(spark: SparkSession, folder: str) -> DataFrame:
    return us.recent_errors(_events(spark, folder))


def analysis_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    return us.analysis_job_counts(_events(spark, folder))


def rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    return us.rate_limit(_events(spark, folder), _limits(spark, folder))


def quota_check(spark: SparkSession, folder: str) -> DataFrame:
    events = _events(spark, folder)
    limits = _limits(spark, folder)
    return us.quota_check(events, limits, us.rate_limit(events, limits))


def analysis_runs(spark: SparkSession, folder: str) -> DataFrame:
    return us.analysis_runs(_events(spark, folder), read_table(spark, folder, "datasets"))
