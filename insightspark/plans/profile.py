"""Profiling and catalog jobs over the row store of a table folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from insightspark.functions.constants import PROFILE_COLUMNS
from insightspark.operators import profile as pr
from insightspark.sources.tables import panel_rows, read_table, read_unique


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pr.dataset_profile(panel_rows(spark, folder))


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.column_stats(panel_rows(spark, folder))


def column_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pr.column_distinct_approx(panel_rows(spark, folder))


def effective_roles(spark: SparkSession, folder: str, panel: DataFrame | None = None, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Detected type and effective role of every stored dataset column, or of some."""
    panel = panel if panel is not None else panel_rows(spark, folder)
    return pr.column_roles(pr.profile_types(panel, columns), read_table(spark, folder, "role_overrides"))


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return effective_roles(spark, folder)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.dataset_summary(panel_rows(spark, folder))


def dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    panel = panel_rows(spark, folder)
    return pr.dataset_catalog(read_table(spark, folder, "datasets"), panel, pr.profile_types(panel))


def row_preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return pr.row_preview(read_unique(spark, folder, "panel_rows"), n)
