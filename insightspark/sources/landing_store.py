"""Ingest of landing files into a dataset store, batch or streaming.

Layout under a store root (a shared folder, one sub-folder per table):

* ``rows/``       typed cells of every ingested file, with dataset key and row ordinal
* ``profile/``    one row per ingested column: detected type and role
* ``quarantine/`` rejected and failed files with their reason
* ``catalog/``    one row per ingested file; written last, it is the commit point

Each batch writes into its own ``batch=<id>`` folders with overwrite, so a
replayed batch replaces its own output instead of adding to it; files
already in the catalog or quarantine are skipped, so a rerun after a stop
ingests no file twice.  Rows of a batch that stopped before its catalog
write are never visible, because readers go through the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from insightspark.operators import landing as ld
from insightspark.streaming.event_log import read_or_empty

CATALOG_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("dataset_key", StringType()),
        StructField("name", StringType()),
        StructField("rows_count", LongType()),
        StructField("columns_count", IntegerType()),
    ]
)


def handled_files(spark: SparkSession, root: str, except_batch: str) -> DataFrame:
    """file_id of every file ingested or quarantined by batches other than ``except_batch``.

    Leaving the batch's own output out makes a replay of the same batch id
    rewrite the same files instead of finding them handled and writing nothing.
    """
    schema = StructType(list(CATALOG_SCHEMA.fields)).add("batch", StringType())
    parts = []
    for table in ("catalog", "quarantine"):
        df = read_or_empty(spark, f"{root}/{table}", schema)
        parts.append(df.where(F.col("batch") != except_batch).select("file_id"))
    return parts[0].unionByName(parts[1])


#: What is stored about each column of a file, apart from its batch.
PROFILE = "file_id long, column_number int, column_name string, null_count long, data_type string, role string"


def ingest_batch(
    uploads: DataFrame,
    root: str,
    batch_id: str | None = None,
    max_bytes: int = ld.MAX_UPLOAD_BYTES,
    screen_files: Callable[[DataFrame, int], DataFrame] = ld.csv_file_screen,
    parse_files: Callable[[DataFrame, DataFrame], DataFrame] = ld.parse_files,
) -> str:
    """Screen, parse, profile and store one batch of landing files; returns the batch's id.

    Files are taken for CSV unless functions for another format are given.
    """
    spark = uploads.sparkSession
    batch_id = batch_id or uuid.uuid4().hex
    fresh = uploads.dropDuplicates(["file_id"]).join(handled_files(spark, root, batch_id), "file_id", "left_anti")
    fresh = fresh.persist()
    screen = screen_files(fresh, max_bytes).persist()
    parsed = parse_files(fresh, screen).persist()
    roles = ld.csv_column_roles(parsed)

    ok_files = parsed.where(F.col("parse_ok") == 1).groupBy("file_id").agg(
        F.first("n_records").alias("rows_count"), F.first("n_columns").alias("columns_count")
    )
    key = F.concat(F.lit(batch_id), F.lit("-"), F.col("file_id").cast("string"))
    cells = ld.csv_scan(parsed).join(roles.select("file_id", "column_number", "data_type"), ["file_id", "column_number"])
    typed = cells.select(
        key.alias("dataset_key"),
        "file_id",
        F.col("record_number").alias("row_ordinal"),
        "column_number",
        "column_name",
        "data_type",
        F.when(F.col("data_type") == "numeric", ld.number_value(F.col("cell"))).alias("number_value"),
        F.when(F.col("data_type") == "datetime", ld.timestamp_value(F.col("cell"))).alias("time_value"),
        F.when(~F.col("data_type").isin("numeric", "datetime"), F.col("cell")).alias("text_value"),
    )
    typed.write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
    roles.withColumn("dataset_key", key).write.mode("overwrite").parquet(f"{root}/profile/batch={batch_id}")

    names = fresh.select("file_id", "file_name")
    short = F.regexp_extract("file_name", r"([^/]*)$", 1)
    name = F.expr("substring(_short, 1, greatest(char_length(_short) - 4, 0))")
    failed = (
        screen.where(F.col("accepted"))
        .select("file_id")
        .join(ok_files, "file_id", "left_anti")
        .withColumn("reason", F.lit("parse"))
        .withColumn("status", F.lit("failed"))
    )
    rejected = screen.where(~F.col("accepted")).select("file_id", "reason").withColumn("status", F.lit("rejected"))
    quarantined = (
        failed.unionByName(rejected)
        .join(names, "file_id")
        .withColumn("_short", short)
        .select(
            "file_id",
            "status",
            "reason",
            F.lit(None).cast("string").alias("dataset_key"),
            name.alias("name"),
            F.lit(None).cast("long").alias("rows_count"),
            F.lit(None).cast("int").alias("columns_count"),
        )
    )
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
    catalog = (
        ok_files.join(names, "file_id")
        .withColumn("_short", short)
        .select(
            "file_id",
            F.lit("ingested").alias("status"),
            F.lit(None).cast("string").alias("reason"),
            key.alias("dataset_key"),
            name.alias("name"),
            F.col("rows_count").cast("long").alias("rows_count"),
            F.col("columns_count").cast("int").alias("columns_count"),
        )
    )
    catalog.write.mode("overwrite").parquet(f"{root}/catalog/batch={batch_id}")
    for df in (parsed, screen, fresh):
        df.unpersist()
    return batch_id


def ingest_outcome(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """One row per handled file, of all batches or one: ingested files from the catalog, others from quarantine."""
    cols = [f.name for f in CATALOG_SCHEMA.fields]
    part = f"/batch={batch_id}" if batch_id else ""
    catalog = read_or_empty(spark, f"{root}/catalog{part}", CATALOG_SCHEMA).select(*cols)
    quarantine = read_or_empty(spark, f"{root}/quarantine{part}", CATALOG_SCHEMA).select(*cols)
    pending = quarantine.select(*cols).join(catalog.select("file_id"), "file_id", "left_anti")
    return catalog.select(*cols).unionByName(pending).dropDuplicates(["file_id"])


def ingested_columns(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """Per file of a batch its columns in file order: name, data type, role and null cells."""
    profile = spark.read.schema(PROFILE).parquet(f"{root}/profile/batch={batch_id}")
    column = F.struct("column_number", F.col("column_name").alias("name"), "data_type", "role", "null_count")
    return profile.groupBy("file_id").agg(F.transform(F.array_sort(F.collect_list(column)), lambda c: c.dropFields("column_number")).alias("columns"))
