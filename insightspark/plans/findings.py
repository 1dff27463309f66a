"""Whole-dataset analysis, the findings store and the nested dashboard record.

``analysis_findings`` runs every analysis family over all stored datasets
in one plan and returns one row per finding (plus an error row for datasets
without rows or without numeric columns).  ``store_findings`` replaces each
analysed dataset's findings in the stored table, keeping findings
above confidence 0.3 plus one summary record per dataset with insights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.functions.ordering import BLOCK_ROWS, materialize
from insightspark.functions.storage import fresh_location
from insightspark.operators import anomaly as an
from insightspark.operators import briefing as br
from insightspark.operators import changepoint as cp
from insightspark.operators import dashboard as db
from insightspark.operators import profile as pr
from insightspark.operators import seasonal as sz
from insightspark.operators import trend as tr
from insightspark.operators.usage import analysis_runs
from insightspark.plans.dashboard import DashboardInputs
from insightspark.sources.dataset_tables import replace_datasets
from insightspark.sources.tables import panel_rows, read_table, read_unique

STORED = (
    "analysis_type string, metric string, confidence double, explanation string, result string, "
    "created_at timestamp, dataset_id string"
)
FINDING_COLUMNS = ("dataset_id", "analysis_type", "metric", "confidence", "explanation", "result")


def _finding(df: DataFrame, kind: str, metric, confidence, explanation, payload_cols) -> DataFrame:
    return df.select(
        "dataset_id",
        F.lit(kind).alias("analysis_type"),
        metric.alias("metric"),
        confidence.cast("double").alias("confidence"),
        explanation.alias("explanation"),
        F.to_json(F.struct(*payload_cols)).alias("result"),
    )


def family_findings(
    stats: DataFrame, anomalies: DataFrame, correlations: DataFrame, seasonal: DataFrame, points: DataFrame, label: Callable[[str], Column] = F.col
) -> DataFrame:
    """One row per finding of every analysis family, with gates applied; ``label`` gives a metric's shown name."""
    trends = stats.where(F.col("reported"))
    texts = tr.finding_text(stats)
    t = _finding(
        trends.join(texts, ["dataset_id", "metric"]),
        "trend",
        F.col("metric"),
        F.col("confidence"),
        F.col("explanation"),
        ["direction", "slope", "r_squared", "short_term_trend", "change_pct", "action"],
    )
    a = _finding(
        anomalies,
        "anomaly",
        F.col("metric"),
        F.col("confidence"),
        F.format_string("%s value %s at %s deviates from the expected %s (%s, %s).", label("metric"), "value", "ts", "expected", "type", "severity"),
        ["seq", "row_id", "ts", "value", "expected", "z_score", "z_flag", "iqr_flag", "type", "severity", "rank"],
    )
    c = _finding(
        correlations,
        "correlation",
        F.concat(F.col("column_1"), F.lit(" & "), F.col("column_2")),
        F.col("confidence"),
        F.format_string("%s correlation (r = %.2f) between %s and %s.", "strength", "r", label("column_1"), label("column_2")),
        ["column_1", "column_2", "r", "strength", "direction", "rank"],
    )
    s = _finding(
        seasonal.where(F.col("reported")),
        "seasonality",
        F.col("metric"),
        F.col("confidence"),
        F.format_string("%s seasonal pattern with period %d; peak around %s, trough around %s.", "pattern", "period", "peak_label", "trough_label"),
        ["period", "strength", "peak_ts", "trough_ts", "amplitude", "pattern"],
    )
    p = _finding(
        points,
        "change_point",
        F.col("metric"),
        F.col("confidence"),
        F.format_string("Level shift in %s at %s from %.2f to %.2f.", label("metric"), "ts", "before_mean", "after_mean"),
        ["rank", "seq", "ts", "value", "before_mean", "after_mean", "magnitude", "total_kept"],
    )
    return t.unionByName(a).unionByName(c).unionByName(s).unionByName(p)


def analysis_findings(spark: SparkSession, folder: str, ins: DashboardInputs | None = None) -> DataFrame:
    """The findings of every stored dataset, plus error rows."""
    ins = ins or DashboardInputs(spark, folder)
    seasonal = sz.seasonal_findings(sz.daily_spans(ins.series))
    points = cp.change_points(cp.change_point_scores(ins.series))
    found = family_findings(ins.trends, ins.anomalies, ins.correlations, seasonal, points)
    summary = pr.dataset_summary(ins.panel)
    checked = ins.datasets.select("dataset_id").join(summary, "dataset_id", "left")
    error = F.when(F.col("total_rows").isNull(), F.lit("Dataset has no rows")).when(
        F.col("numeric_columns") == 0, F.lit("Dataset has no numeric columns")
    )
    e = _finding(
        checked.where(error.isNotNull()).withColumn("_error", error),
        "error",
        F.lit(None).cast("string"),
        F.lit(1.0),
        F.col("_error"),
        ["_error"],
    )
    return found.unionByName(e)


def analyze_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding of every stored dataset, as stored by an analysis run."""
    return analysis_findings(spark, folder).withColumn("analyzed_at", F.current_timestamp())


def store_findings(findings: DataFrame, insights: DataFrame, analysed: DataFrame, path: str, min_confidence: float = 0.3) -> None:
    """Replace the findings of the analysed datasets; keep confident ones plus a summary.

    Every analysed dataset gets a summary, also without insights: it records
    that the analysis ran, and replaces what an earlier one had found.
    """
    kept = findings.where(F.col("confidence") > min_confidence)
    cards = insights.groupBy("dataset_id").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("rank", "type", "metric", "priority", "confidence", "title")))).alias("result"),
        F.count(F.lit(1)).alias("_n"),
    )
    summary = analysed.select("dataset_id").distinct().join(cards, "dataset_id", "left").select(
        "dataset_id",
        F.lit("summary").alias("analysis_type"),
        F.lit(None).cast("string").alias("metric"),
        F.lit(0.9).alias("confidence"),
        F.format_string("%d key insights", F.coalesce("_n", F.lit(0))).alias("explanation"),
        F.coalesce("result", F.lit("[]")).alias("result"),
    )
    replace_datasets(kept.unionByName(summary).withColumn("created_at", F.current_timestamp()), path)


def findings_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Run the analysis, store its findings and return the stored table."""
    path = path or fresh_location(spark, "findings")
    ins = DashboardInputs(spark, folder)
    store_findings(analysis_findings(spark, folder, ins), ins.insights, ins.datasets, path)
    return spark.read.schema(STORED).parquet(path)


def analysis_states(datasets: DataFrame, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each dataset's analysis is running, due or current, and how many rows are new to it.

    ``rows`` must hold each row_id once.  A row is new if it was loaded after the start of the latest
    completed run; without such a run all rows are.  When its values were observed doesn't matter.
    """
    completed = F.when(F.col("status") == "completed", F.col("run"))
    latest = runs.groupBy("dataset_id").agg(F.max_by("status", "run").alias("_latest"), F.max_by("started_at", completed).alias("analysed_at"))
    known = datasets.select("dataset_id").distinct().join(latest, "dataset_id", "left")
    new = F.col("analysed_at").isNull() | (F.col("loaded_at") > F.col("analysed_at"))
    counts = rows.join(known, "dataset_id").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(new).alias("new_rows"))
    return known.join(counts, "dataset_id", "left").na.fill(0, ["total_rows", "new_rows"]).select(
        "dataset_id",
        F.when(F.col("_latest") == "running", "running").when(F.col("new_rows") > 0, "due").otherwise("current").alias("status"),
        "analysed_at", "total_rows", "new_rows",
    )


def refresh_analyses(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Analyse the datasets that got rows since their last completed analysis, and report the state of all.

    The findings of due datasets in the store at ``path`` are replaced; those of other datasets stay as they
    are.  ``findings`` counts what a due dataset has now, without its summary and error records.
    """
    path = path or fresh_location(spark, "findings")
    runs = analysis_runs(read_unique(spark, folder, "api_requests"), read_table(spark, folder, "datasets"))
    # Pinned, so that rows that arrive meanwhile can't change which datasets are due.
    states = materialize(analysis_states(read_table(spark, folder, "datasets"), panel_rows(spark, folder), runs))
    due = states.where("status = 'due'").select("dataset_id")
    ins = DashboardInputs(spark, folder, due)
    store_findings(analysis_findings(spark, folder, ins), ins.insights, due, path)
    found = spark.read.schema(STORED).parquet(path).where(~F.col("analysis_type").isin("summary", "error"))
    counts = found.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_found"))
    findings = F.when(F.col("status") == "due", F.coalesce("_found", F.lit(0).cast("long")))
    return states.join(counts, "dataset_id", "left").withColumn("findings", findings).drop("_found")


def group_findings(stored: DataFrame) -> DataFrame:
    """Stored findings newest first with their group's count, last update, status and refresh flag.

    Groups are (dataset_id, analysis_type).  Group figures are small
    aggregates joined back to the findings, so no group is ever gathered
    into one row or task, however many findings it holds.
    """
    keys = ["dataset_id", "analysis_type"]
    groups = stored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.max("created_at").alias("last_updated"),
        F.when(F.max(F.col("analysis_type") == "error"), F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
        F.bool_or(
            ~F.col("analysis_type").isin("summary", "error") & F.col("metric").isNull()
        ).alias("requires_refresh"),
    )
    return stored.join(groups, keys).select(
        *keys, "count", "last_updated", "status", "requires_refresh",
        "created_at", "metric", "confidence", "explanation", "result",
    ).orderBy(F.col("created_at").desc(), *keys, F.col("confidence").desc())


def findings_grouped(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return group_findings(findings_store(spark, folder, path))


def _nested(rows: DataFrame, order: Column, fields: Sequence[str], name: str) -> DataFrame:
    """The rows of each dataset as one ordered list of records."""
    listed = F.array_sort(F.collect_list(F.struct(order.alias("_order"), *fields)))
    return rows.groupBy("dataset_id").agg(F.transform(listed, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))


def with_chart_series(records: DataFrame, chart: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add to each dataset's record its chart rows in order of ``position``, as the list ``chart_series``.

    Rows are sorted in blocks of positions, which are then put one after the other.  The records come in by
    the same grouping, so that no long list is sorted, joined or copied from one row to another.
    """
    fields = ["date", *METRIC_COLUMNS]
    listed = F.array_sort(F.collect_list(F.struct("position", *fields)))
    block = F.floor((F.col("position") - 1) / F.lit(block_rows)).alias("_blk")
    blocks = chart.groupBy("dataset_id", block).agg(F.transform(listed, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("_rows"))
    parts = records.select("dataset_id", F.struct(*[c for c in records.columns if c != "dataset_id"]).alias("_record")).unionByName(
        blocks.select("dataset_id", F.struct("_blk", "_rows").alias("_block")), allowMissingColumns=True
    )
    whole = parts.groupBy("dataset_id").agg(F.first("_record", ignorenulls=True).alias("_record"), F.array_sort(F.collect_list("_block")).alias("_blocks"))
    series = F.flatten(F.transform("_blocks", lambda x: x["_rows"]))
    return whole.where(F.col("_record").isNotNull()).select("dataset_id", "_record.*", series.alias("chart_series"))


def dashboard_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One nested dashboard record per catalogued dataset that has rows.

    Every part holds all of the dataset's rows, chart rows included, so one record must fit into an
    executor's memory.  Parts without rows are empty lists, zero counts and null dates.
    """
    ins = DashboardInputs(spark, folder)
    rank = F.col("rank")
    trends = ins.ranking.join(tr.finding_text(ins.trends), ["dataset_id", "metric"])
    feed = ["metric", "ts", "value", "expected", "severity", "confidence", "deviation_pct", "deviation_text", "arrow"]
    lists = {
        "kpis": _nested(ins.kpis, db.metric_order(), ["metric", "value", "change_pct", "trend", "confidence"], "kpis"),
        "trends": _nested(trends, rank, ["metric", "direction", "slope", "r_squared", "confidence", "explanation"], "trends"),
        "anomalies": _nested(db.anomaly_feed(ins.anomalies), F.col("feed_rank"), feed, "anomalies"),
        "insights": _nested(ins.cards, rank, ["type", "title", "description", "confidence", "impact", "highlighted"], "insights"),
    }
    summary = pr.dataset_summary(ins.panel)
    summary = summary.select("dataset_id", F.struct(*[c for c in summary.columns if c != "dataset_id"]).alias("summary"))
    out = summary.join(read_table(spark, folder, "datasets").select("dataset_id").distinct(), "dataset_id", "left_semi")
    for part in (*lists.values(), an.severity_counts(ins.series, ins.anomalies), db.series_extent(ins.chart_rows)):
        out = out.join(part, "dataset_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    records = out.select(
        "dataset_id",
        "summary",
        *[F.coalesce(name, F.array().cast(lists[name].schema[name].dataType)).alias(name) for name in ("kpis", "trends", "anomalies", "insights")],
        F.struct(*[count(c) for c in ("high", "medium", "low", "total")]).alias("anomaly_counts"),
        F.struct(count("records"), "first_date", "last_date").alias("chart_extent"),
    )
    return with_chart_series(records, ins.chart)


def dataset_briefings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Executive briefing of every dataset with key insights; also written as one Markdown report each."""
    ins = DashboardInputs(spark, folder)
    briefings = br.dataset_briefings(ins.insights, ins.ranking, tr.finding_text(ins.trends), ins.flagged, ins.correlations)
    briefings = materialize(briefings)
    br.markdown_reports(briefings).write.parquet(path or fresh_location(spark, "briefings"))
    return briefings
