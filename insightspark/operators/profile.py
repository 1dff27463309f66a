"""Column profiling of stored datasets: counts, types, roles, samples.

The row store is unpivoted into one cell per (row, non-null column) and
aggregated per (dataset_id, column_name).  Partial aggregation means a huge
dataset is summarised map-side before any shuffle; exact distinct counts
shuffle on (dataset, column, value), which spreads a large dataset over many
tasks.  First sample values use a row-number limit that Spark applies
map-side (WindowGroupLimit), so only five rows per column move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS, PROFILE_COLUMNS, TEXT_COLUMNS, VALID_ROLES
from insightspark.functions.formatting import strip

# Text form of a timestamp in samples.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def column_position(col: str = "column_name") -> Column:
    """0-based position of a column in the fixed profile order."""
    return F.array_position(F.array(*[F.lit(c) for c in PROFILE_COLUMNS]), F.col(col)) - 1


def cells(panel: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row per stored row and non-null profiled column.

    Columns: dataset_id, row_id, row_index, column_name, text (exact text
    form, used for distinct counts and samples) and number (metric value as
    double, null for other columns).
    """
    items = []
    for c in columns:
        if c == "obs_time":
            text = F.date_format(F.col(c), TIME_TEXT)
        else:
            text = F.col(c).cast("string")
        number = F.col(c).cast("double") if c in METRIC_COLUMNS else F.lit(None).cast("double")
        items.append(F.struct(F.lit(c).alias("column_name"), text.alias("text"), number.alias("number")))
    return (
        panel.select("dataset_id", "row_id", "row_index", F.explode(F.array(*items)).alias("_c"))
        .select("dataset_id", "row_id", "row_index", "_c.column_name", "_c.text", "_c.number")
        .where(F.col("text").isNotNull())
    )


def dataset_rows(panel: DataFrame) -> DataFrame:
    """Row count per dataset."""
    return panel.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows"))


def _types(unique: Column, rows: Column, name: Column) -> tuple[Column, Column]:
    ratio = unique / rows
    data_type = (
        F.when(name.isin(*METRIC_COLUMNS), F.lit("numeric"))
        .when(name == "obs_time", F.lit("datetime"))
        .when(ratio < 0.1, F.lit("categorical"))
        .otherwise(F.lit("text"))
    )
    role = (
        F.when(data_type == "numeric", F.when(ratio > 0.8, F.lit("identifier")).otherwise(F.lit("metric")))
        .when(data_type == "datetime", F.lit("time"))
        .when(data_type == "categorical", F.lit("dimension"))
        .otherwise(F.lit("text"))
    )
    return data_type, role


def column_stats_base(panel: DataFrame, approx_rsd: float | None = None, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per dataset and non-empty column: rows, null and unique counts, numeric range and mean."""
    aggs = [
        F.count(F.lit(1)).alias("non_null"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean_value"),
    ]
    rows = panel
    if approx_rsd is None:
        aggs.append(F.count_distinct("text").alias("unique_count"))
    else:
        aggs.append(F.approx_count_distinct("text", approx_rsd).alias("approx_unique"))
        rows = by_dataset(panel)
    stats = cells(rows, columns).groupBy("dataset_id", "column_name").agg(*aggs)
    return stats.join(dataset_rows(panel), "dataset_id").withColumn(
        "null_count", F.col("rows") - F.col("non_null")
    )


def by_dataset(panel: DataFrame) -> DataFrame:
    """Bring the rows of a dataset into one task, or a few neighbouring ones if it is large.

    A sketch of distinct values takes kilobytes, so a task should hold those of few datasets.
    """
    return panel.repartitionByRange("dataset_id", "row_id")


def first_values(panel: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` non-null values of each column, in (row_index, row_id) order, as text."""
    order = Window.partitionBy("dataset_id", "column_name").orderBy("row_index", "row_id")
    top = cells(panel).withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k)
    return top.groupBy("dataset_id", "column_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "text"))), lambda x: x["text"]
        ).alias("sample_values")
    )


def dataset_profile(panel: DataFrame, samples: int = 5) -> DataFrame:
    """Profile of every column holding a value: counts, data type, role and first samples."""
    stats = column_stats_base(panel)
    data_type, role = _types(F.col("unique_count"), F.col("rows"), F.col("column_name"))
    return (
        stats.join(first_values(panel, samples), ["dataset_id", "column_name"], "left")
        .select(
            "dataset_id",
            "column_name",
            "rows",
            "null_count",
            "unique_count",
            data_type.alias("data_type"),
            role.alias("role"),
            F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
        )
    )


def profile_types(panel: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Detected data type and role of every non-empty column, or of some (no samples)."""
    stats = column_stats_base(panel, columns=columns)
    data_type, role = _types(F.col("unique_count"), F.col("rows"), F.col("column_name"))
    return stats.select("dataset_id", "column_name", "rows", data_type.alias("data_type"), role.alias("role"))


def column_stats(panel: DataFrame) -> DataFrame:
    """Null count, exact distinct count and numeric minimum, maximum and mean per column."""
    return column_stats_base(panel).select(
        "dataset_id", "column_name", "null_count", "unique_count", "min_value", "max_value", "mean_value"
    )


def column_distinct_approx(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count per column (HyperLogLog++), exact rows and nulls."""
    return column_stats_base(panel, approx_rsd=rsd).select(
        "dataset_id", "column_name", "rows", "null_count", "approx_unique"
    )


def column_roles(types: DataFrame, overrides: DataFrame) -> DataFrame:
    """Effective role of each column: the latest valid override, else the detected role."""
    valid = (
        overrides.select(
            "dataset_id",
            F.lower(strip(F.col("column_name"))).alias("_name"),
            F.lower(strip(F.col("role"))).alias("_role"),
            "set_at",
            "override_id",
        ).where(F.col("_role").isin(*VALID_ROLES))
    )
    latest = Window.partitionBy("dataset_id", "_name").orderBy(F.col("set_at").desc(), F.col("override_id").desc())
    winner = valid.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    cols = types.select("dataset_id", "column_name", "data_type", F.col("role").alias("detected_role"))
    joined = cols.join(
        winner,
        (cols["dataset_id"] == winner["dataset_id"]) & (F.lower(strip(cols["column_name"])) == winner["_name"]),
        "left",
    )
    return joined.select(
        cols["dataset_id"],
        cols["column_name"],
        "data_type",
        "detected_role",
        F.coalesce(winner["_role"], F.col("detected_role")).alias("role"),
        winner["_role"].isNotNull().alias("overridden"),
    )


def dataset_summary(panel: DataFrame) -> DataFrame:
    """Rows, columns, numeric columns, percent missing and date span per dataset."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count(c).alias(f"_nn_{c}") for c in PROFILE_COLUMNS]
    aggs += [F.min("obs_time").alias("start_time"), F.max("obs_time").alias("end_time")]
    wide = panel.groupBy("dataset_id").agg(*aggs)
    present = [F.col(f"_nn_{c}") > 0 for c in PROFILE_COLUMNS]
    total_cols = sum((p.cast("int") for p in present), F.lit(0))
    numeric_cols = sum(
        (p.cast("int") for c, p in zip(PROFILE_COLUMNS, present) if c in METRIC_COLUMNS), F.lit(0)
    )
    missing = sum(
        (F.when(p, F.col("total_rows") - F.col(f"_nn_{c}")).otherwise(F.lit(0)) for c, p in zip(PROFILE_COLUMNS, present)),
        F.lit(0),
    )
    span = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(86_400_000_000))
    return wide.select(
        "dataset_id",
        "total_rows",
        total_cols.cast("int").alias("total_columns"),
        numeric_cols.cast("int").alias("numeric_columns"),
        F.try_divide(F.lit(100.0) * missing, F.col("total_rows") * total_cols).alias("missing_pct"),
        "start_time",
        "end_time",
        span.cast("long").alias("days_span"),
    )


def dataset_catalog(datasets: DataFrame, panel: DataFrame, types: DataFrame) -> DataFrame:
    """Catalog fields of every dataset with its stored row count and nested columns."""
    stored = dataset_rows(panel).withColumnRenamed("rows", "stored_rows")
    nested = types.groupBy("dataset_id").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct(column_position().alias("_o"), "column_name", "data_type", "role"))
            ),
            lambda x: F.struct(
                x["column_name"].alias("name"), x["data_type"].alias("data_type"), x["role"].alias("role")
            ),
        ).alias("columns")
    )
    empty = F.array().cast("array<struct<name:string,data_type:string,role:string>>")
    return (
        datasets.select("dataset_id", "name", "description", "file_name", "file_size", "created_at")
        .join(stored, "dataset_id", "left")
        .join(nested, "dataset_id", "left")
        .select(
            "dataset_id",
            "name",
            "description",
            "file_name",
            "file_size",
            "created_at",
            F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
            F.coalesce("columns", empty).alias("columns"),
        )
    )


def row_preview(panel: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows of each dataset in file order (row_index, row_id), 1 <= n <= 5000."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 1 or n > 5000:
        raise ValueError("preview size must be an integer from 1 to 5000")
    order = Window.partitionBy("dataset_id").orderBy("row_index", "row_id")
    top = panel.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    rest = [c for c in panel.columns if c != "dataset_id"]
    return top.select("dataset_id", F.col("position").cast("int").alias("position"), *rest)


__all__ = [
    "cells",
    "column_distinct_approx",
    "column_roles",
    "column_stats",
    "dataset_catalog",
    "dataset_profile",
    "dataset_summary",
    "profile_types",
    "row_preview",
    "TEXT_COLUMNS",
]
