"""Executive briefings written from a dataset's own findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.functions.formatting import one_decimal
from insightspark.operators.dashboard import insight_descriptions
from insightspark.operators.series import metric_order

ANOMALY_ACTION = "Investigate these anomalies for data quality issues or significant events"
CORRELATION_ACTION = "Monitor these metrics together for comprehensive insights"


def _listed(rows: DataFrame, order: Column, fields: list[Column], name: str) -> DataFrame:
    """The rows of each dataset as one ordered list; it holds a few rows per metric at most."""
    ordered = F.array_sort(F.collect_list(F.struct(order.alias("_order"), F.struct(*fields).alias("_item"))))
    return rows.groupBy("dataset_id").agg(F.transform(ordered, lambda x: x["_item"]).alias(name))


def dataset_briefings(insights: DataFrame, ranking: DataFrame, texts: DataFrame, found: DataFrame, correlations: DataFrame, top: int = 5) -> DataFrame:
    """Summary, key findings, anomalies and risks, trends and recommendations of every dataset with insights."""
    rank = F.col("rank")
    findings = insight_descriptions(insights.where(rank <= top), texts, correlations)
    actions = texts.select("dataset_id", "metric", "action", F.lit("trend").alias("type"))
    findings = findings.join(actions, ["dataset_id", "metric", "type"], "left")
    action = F.when(F.col("type") == "anomaly", ANOMALY_ACTION).when(F.col("type") == "correlation", CORRELATION_ACTION).otherwise(F.col("action"))
    key = _listed(findings, rank, [F.col("title"), F.col("description"), F.col("confidence"), F.col("priority").alias("impact")], "key_findings")
    advice = _listed(findings, rank, [F.col("title"), action.alias("action"), F.col("priority")], "recommendations")
    risks = found.where(F.col("severity") == "high").groupBy("dataset_id", "metric").agg(F.count(F.lit(1)).alias("anomalies"), F.max("ts").alias("latest"))
    risks = _listed(risks, metric_order(), [F.col("metric"), F.col("anomalies"), F.col("latest")], "anomalies_risks")
    trends = ranking.join(texts, ["dataset_id", "metric"])
    trends = _listed(trends, rank, [F.col("metric"), F.col("direction"), F.col("explanation"), F.col("confidence")], "trend_analysis")
    out = key.join(advice, "dataset_id").join(risks, "dataset_id", "left").join(trends, "dataset_id", "left")
    empty = lambda name, frame: F.coalesce(name, F.array().cast(frame.schema[name].dataType)).alias(name)
    titles = F.array_join(F.transform(F.slice("key_findings", 1, 3), lambda x: x["title"]), "; ")
    high = F.size(F.filter("key_findings", lambda x: x["impact"] == "high"))
    summary = F.concat(
        F.lit("Most important: "), titles, F.lit(". "), high.cast("string"), F.lit(" of "), F.size("key_findings").cast("string"), F.lit(" key findings have a high impact.")
    )
    return out.select(
        "dataset_id", summary.alias("executive_summary"), "key_findings", empty("anomalies_risks", risks), empty("trend_analysis", trends), "recommendations"
    )


def markdown_reports(briefings: DataFrame) -> DataFrame:
    """One Markdown report per briefing, with its five sections."""

    def section(title: str, items: str, line) -> Column:
        lines = F.transform(items, lambda x, i: F.concat((i + 1).cast("string"), F.lit(". "), line(x)))
        return F.concat(F.lit(f"\n\n## {title}\n\n"), F.when(F.size(items) > 0, F.array_join(lines, "\n")).otherwise("_None reported._"))

    percent = lambda c: F.concat(one_decimal(c * 100), F.lit("%"))
    text = F.concat(
        F.lit("## Executive summary\n\n"),
        "executive_summary",
        section("Key findings", "key_findings", lambda x: F.concat(F.lit("**"), x["title"], F.lit("**: "), x["description"], F.lit(" (confidence "), percent(x["confidence"]), F.lit(")"))),
        section("Anomalies and risks", "anomalies_risks", lambda x: F.format_string("**%s**: %d strong anomalies, the latest at %s", x["metric"], x["anomalies"], x["latest"])),
        section("Trends", "trend_analysis", lambda x: F.concat(F.lit("**"), x["metric"], F.lit("**: "), x["explanation"])),
        section("Recommendations", "recommendations", lambda x: F.concat(F.lit("**"), x["title"], F.lit("**: "), x["action"])),
        F.lit("\n"),
    )
    return briefings.select("dataset_id", text.alias("report"))
