"""Landing-folder jobs: screen, parse, detect types, coerce and ingest uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.functions.storage import fresh_location
from insightspark.operators import json_records as js
from insightspark.operators import landing as ld
from insightspark.sources.landing_store import ingest_batch, ingest_outcome, ingested_columns
from insightspark.sources.tables import read_table


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "uploads")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    uploads = _uploads(spark, folder)
    return ld.parse_files(uploads, ld.csv_file_screen(uploads))


def csv_file_screen(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_file_screen(_uploads(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_scan(_parsed(spark, folder))


def csv_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_column_roles(_parsed(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parsed(spark, folder)
    return ld.coerce_numeric(parsed, ld.csv_column_roles(parsed))


def coerce_timestamp(spark: SparkSession, folder: str, dayfirst: bool = False) -> DataFrame:
    parsed = _parsed(spark, folder)
    return ld.coerce_timestamp(parsed, ld.csv_column_roles(parsed), dayfirst)


def ingest_landing_files(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest every upload into a dataset store (a fresh one by default) and report outcomes."""
    store = store or fresh_location(spark, "landing-store")
    ingest_batch(_uploads(spark, folder), store)
    return ingest_outcome(spark, store)


def json_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest every upload that holds JSON records, and report its outcome and columns."""
    return ingest_json_files(_uploads(spark, folder), store or fresh_location(spark, "json-store"))


def ingest_json_files(uploads: DataFrame, store: str) -> DataFrame:
    """Store the records of JSON files as datasets, and others that start like JSON in quarantine.

    One row per file: its status, its number of records and its columns with their detected types.
    """
    spark = uploads.sparkSession
    batch = ingest_batch(js.json_uploads(uploads), store, screen_files=js.json_screen, parse_files=js.parse_json_files)
    columns = ingested_columns(spark, store, batch)
    none = F.array().cast(columns.schema["columns"].dataType)
    found = ingest_outcome(spark, store, batch).join(columns, "file_id", "left")
    return found.select("file_id", "status", "rows_count", F.coalesce("columns", none).alias("columns"))
