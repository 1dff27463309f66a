"""Readers for the service's raw tables.

Every table is one Parquet dataset under a folder.  Timestamps are stored
without a zone and are UTC by convention; they are loaded as Spark
``timestamp`` values, so sessions must run with
``spark.sql.session.timeZone=UTC``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from insightspark.functions.constants import METRIC_COLUMNS

# Tables that may hold the same event delivered twice, with their unique key.
DUPLICATE_KEYS: dict[str, str] = {
    "panel_rows": "row_id",
    "chat_messages": "message_id",
    "api_requests": "event_id",
}


def with_zone_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to session (UTC) timestamps."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: stored wall-clock times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, timestamps as UTC ``timestamp``."""
    use_utc(spark)
    return with_zone_timestamps(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def read_unique(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and keep each delivered event once (copies are identical)."""
    df = read_table(spark, folder, name)
    key = DUPLICATE_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


def nan_to_null(col: str) -> F.Column:
    """NaN and null are one missing value in the row store."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def clean_panel(df: DataFrame) -> DataFrame:
    """Row store with double metrics' NaN turned into null."""
    out = df
    for m in METRIC_COLUMNS:
        if dict(df.dtypes)[m] == "double":
            out = out.withColumn(m, nan_to_null(m))
    return out


def panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The row store, each row_id once, NaN as null."""
    return clean_panel(read_unique(spark, folder, "panel_rows"))
