"""Trend fitting, moving averages and their explanation text.

The least-squares fit is one aggregate per series (``regr_slope`` and
``regr_r2`` are mergeable, so a large series is reduced map-side).  The
short-term change needs only the last few points of a series, picked by
conditional averages over ``seq`` inside the same aggregate.  The moving
average uses a fixed 7-row frame over blocks of ``seq`` with a halo, so no
task holds more than one block of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.formatting import one_decimal
from insightspark.functions.ordering import deal_out, with_halo
from insightspark.operators.series import SERIES_KEYS, metric_order

KEYS = list(SERIES_KEYS)


def _seconds(ts: str = "ts") -> Column:
    return F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)


def _fit_aggs(with_seq: bool) -> list[Column]:
    x = _seconds()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("value", x).alias("_slope"),
        F.regr_r2("value", x).alias("_r2"),
        F.min("value").alias("_vmin"),
        F.max("value").alias("_vmax"),
        F.min("ts").alias("_tmin"),
        F.max("ts").alias("_tmax"),
        F.stddev_pop("value").alias("sigma"),
    ]
    if with_seq:
        n = F.col("n")
        w = F.least(F.lit(7), F.floor(n / 2))
        k = F.least(F.lit(3), F.floor(n / 3))
        seq = F.col("seq")
        aggs += [
            F.min_by("value", "seq").alias("first_value"),
            F.max_by("value", "seq").alias("last_value"),
            F.avg(F.when(seq >= n - w, F.col("value"))).alias("_ma_last"),
            F.avg(F.when((seq >= n - k - w + 1) & (seq <= n - k), F.col("value"))).alias("_ma_prev"),
            F.first(F.lit(True)).alias("_has_seq"),
        ]
    return aggs


def _fit_columns(df: DataFrame) -> DataFrame:
    flat_values = F.col("_vmin") == F.col("_vmax")
    flat_time = F.col("_tmin") == F.col("_tmax")
    slope = F.when(flat_values, F.lit(0.0)).when(flat_time, F.lit(0.0)).otherwise(F.coalesce("_slope", F.lit(0.0)))
    r2 = F.when(flat_values, F.lit(1.0)).when(flat_time, F.lit(0.0)).otherwise(F.coalesce("_r2", F.lit(0.0)))
    return df.withColumn("slope", slope).withColumn("r_squared", r2)


def _findings_columns(df: DataFrame, gate: float) -> DataFrame:
    direction = (
        F.when(F.col("slope") > 0, F.lit("increasing"))
        .when(F.col("slope") < 0, F.lit("decreasing"))
        .otherwise(F.lit("stable"))
    )
    confidence = F.least(
        F.lit(0.8) * F.col("r_squared") + F.lit(0.2) * F.abs("slope") / (F.col("sigma") + F.lit(1e-6)),
        F.lit(1.0),
    )
    return (
        df.withColumn("direction", direction)
        .withColumn("confidence", confidence)
        .withColumn("reported", F.col("confidence") > gate)
    )


def trend_stats(series: DataFrame, gate: float = 0.6) -> DataFrame:
    """Fit and findings of every series in one aggregate."""
    agg = series.groupBy(*KEYS).agg(*_fit_aggs(with_seq=True))
    out = _findings_columns(_fit_columns(agg), gate)
    short = F.when(F.col("n") < 7, F.lit(0.0)).otherwise(F.col("_ma_last") - F.col("_ma_prev"))
    change = F.when(F.col("first_value") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("last_value") - F.col("first_value")) / F.col("first_value")
    )
    return out.withColumn("short_term_trend", short).withColumn("change_pct", change)


def trend_fit(series: DataFrame) -> DataFrame:
    """Least-squares slope per second, R squared, first and last value of each series."""
    return trend_stats(series).select(*KEYS, "n", "slope", "r_squared", "first_value", "last_value")


def trend_findings(stats: DataFrame) -> DataFrame:
    """Direction, confidence, short-term change, percent change and the reported flag."""
    return stats.select(
        *KEYS, "n", "slope", "r_squared", "direction", "confidence", "short_term_trend", "change_pct", "reported"
    )


def grouped_trends(points: DataFrame, keys: Sequence[str], min_points: int = 3, gate: float = 0.6) -> DataFrame:
    """Trend direction and confidence of arbitrary point groups (ts, value per row)."""
    agg = points.groupBy(*keys).agg(*_fit_aggs(with_seq=False)).where(F.col("n") >= min_points)
    out = _findings_columns(_fit_columns(agg), gate)
    return out.select(*keys, "n", "slope", "r_squared", "direction", "confidence", "reported")


def moving_average(series: DataFrame, min_points: int = 7, max_width: int = 7) -> DataFrame:
    """Trailing mean over width min(7, n//2); null for the first width-1 points."""
    pts = series.where(F.col("n") >= min_points).withColumn(
        "width", F.least(F.lit(max_width), F.floor(F.col("n") / 2)).cast("int")
    )
    halo = with_halo(pts.select(*KEYS, "seq", "value", "width"), "seq", before=max_width - 1)
    halo = deal_out(halo, [*KEYS, "_blk"], series.count())
    frame = Window.partitionBy(*KEYS, "_blk").orderBy("seq").rowsBetween(-(max_width - 1), 0)
    recent = F.collect_list("value").over(frame)
    windowed = halo.withColumn("_recent", recent).where(~F.col("_halo"))
    tail = F.slice(F.col("_recent"), -F.col("width"), F.col("width"))
    mean = F.aggregate(tail, F.lit(0.0), lambda acc, v: acc + v) / F.col("width")
    return windowed.select(
        *KEYS,
        "seq",
        "value",
        "width",
        F.when(F.col("seq") >= F.col("width") - 1, mean).alias("moving_avg"),
    )


def finding_text(findings: DataFrame) -> DataFrame:
    """Explanation and suggested action for every trend finding."""
    s = one_decimal(F.col("first_value"))
    e = one_decimal(F.col("last_value"))
    c = one_decimal(F.col("change_pct"))
    c_abs = one_decimal(F.abs("change_pct"))
    d = F.col("direction")
    head = (
        F.when(d == "increasing", F.concat(F.lit("The data shows an upward trend with a "), c, F.lit("% increase from "), s, F.lit(" to "), e, F.lit(".")))
        .when(d == "decreasing", F.concat(F.lit("The data shows a downward trend with a "), c_abs, F.lit("% decrease from "), s, F.lit(" to "), e, F.lit(".")))
        .otherwise(F.concat(F.lit("The data shows a stable pattern with minimal change from "), s, F.lit(" to "), e, F.lit(".")))
    )
    r2 = F.col("r_squared")
    tail = (
        F.when(r2 > 0.7, F.lit(" The trend is highly consistent."))
        .when(r2 > 0.4, F.lit(" The trend shows moderate consistency with some variation."))
        .otherwise(F.lit(" The trend is weak with high variation."))
    )
    action = (
        F.when(F.col("confidence") < 0.5, F.lit("Monitor for more data to establish clear trends"))
        .when(d == "increasing", F.lit("Investigate drivers of positive trend and consider scaling successful practices"))
        .when(d == "decreasing", F.lit("Investigate causes of decline and implement corrective measures"))
        .otherwise(F.lit("Monitor for any emerging patterns and maintain current performance"))
    )
    return findings.select(*KEYS, F.concat(head, tail).alias("explanation"), action.alias("action"))


def trend_ranking(findings: DataFrame) -> DataFrame:
    """Reported trends of each dataset ranked by confidence, then fixed metric order."""
    order = Window.partitionBy("dataset_id").orderBy(F.col("confidence").desc(), metric_order())
    return (
        findings.where(F.col("reported"))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("dataset_id", "rank", "metric", "direction", "slope", "r_squared", "confidence")
    )
