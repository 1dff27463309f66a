"""From landing file to insights: ingest uploads and analyse the columns that each file has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.functions.ordering import materialize
from insightspark.functions.storage import fresh_location
from insightspark.operators import anomaly as an
from insightspark.operators import changepoint as cp
from insightspark.operators import correlation as co
from insightspark.operators import dashboard as db
from insightspark.operators import landing as ld
from insightspark.operators import seasonal as sz
from insightspark.operators import trend as tr
from insightspark.operators import uploads as up
from insightspark.operators.series import long_series
from insightspark.plans.findings import family_findings
from insightspark.sources.landing_store import ingest_batch, ingest_outcome
from insightspark.sources.tables import read_table

FAMILIES = {"trend": "trends", "anomaly": "anomalies", "correlation": "correlations", "seasonality": "seasonal_patterns", "change_point": "change_points"}
NO_INSIGHTS = "array<struct<type:string,metric:string,priority:string,confidence:double,title:string>>"


def analyse_files(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings and key insights of files, given their typed cells; a file's id is its dataset_id."""
    records = materialize(up.file_records(cells))
    series = long_series(up.record_points(records))
    stats, anomalies = tr.trend_stats(series), an.anomalies(series)
    correlations = co.significant_correlations(co.record_correlations(records), position=F.col)
    seasonal = sz.seasonal_findings(sz.daily_spans(series))
    points = cp.change_points(cp.change_point_scores(series))
    findings = family_findings(stats, anomalies, correlations, seasonal, points, label=up.key_name)
    return findings, db.key_insights(stats, anomalies, correlations, order=F.col, label=up.key_name)


def ingest_and_analyse(uploads: DataFrame, store: str) -> DataFrame:
    """Ingest new files into a dataset store, analyse them and report one row per file.

    The findings go to the store's ``findings`` table, beside the rows and profiles of the batch.
    Files without a time are only searched for correlations.
    """
    spark = uploads.sparkSession
    batch = ingest_batch(uploads, store)
    table = lambda name: spark.read.parquet(f"{store}/{name}/batch={batch}")
    findings, insights = analyse_files(table("rows"))
    findings.write.mode("overwrite").parquet(f"{store}/findings/batch={batch}")
    counts = table("findings").groupBy("dataset_id").agg(*[F.count_if(F.col("analysis_type") == kind).alias(name) for kind, name in FAMILIES.items()])
    results = counts.join(up.insight_lists(insights), "dataset_id", "full").withColumn("file_id", F.col("dataset_id").cast("long"))
    numeric = table("profile").where("data_type = 'numeric'").select("file_id").distinct().withColumn("analysed", F.lit(True))
    outcome = ingest_outcome(spark, store, batch).select("file_id", "status", "reason").join(numeric, "file_id", "left").join(results, "file_id", "left")
    status = F.when(F.col("status") != "ingested", F.col("status")).when(F.col("analysed"), "analysed").otherwise("no_metrics")
    return outcome.select(
        "file_id",
        status.alias("status"),
        "reason",
        *[F.when(F.col("analysed"), F.coalesce(name, F.lit(0))).cast("long").alias(name) for name in FAMILIES.values()],
        F.coalesce("insights", F.array()).cast(NO_INSIGHTS).alias("insights"),
    )


def upload_insights(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest every upload into a dataset store (a fresh one by default) and return its insights."""
    return ingest_and_analyse(read_table(spark, folder, "uploads"), store or fresh_location(spark, "landing-store"))


def upload_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, format issues and outliers of every column of every parsed upload."""
    uploads = read_table(spark, folder, "uploads")
    return up.column_quality(ld.csv_scan(ld.parse_files(uploads, ld.csv_file_screen(uploads))))
