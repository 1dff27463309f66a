"""Outlier detection on long series: z-scores, IQR fences and anomalies.

Per-series statistics are one aggregate (partial aggregation keeps a large
series from landing on one task) joined back to the points.  Exact quartiles
come from counting values in narrow bins and sorting only the few bins that
hold them, so no task sorts a whole series; approximate quartiles use the
mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.ordering import materialize, rank_in_order
from insightspark.operators.series import SERIES_KEYS, with_statistics

KEYS = list(SERIES_KEYS)
# Bins of values, for each factor of e in size, that exact quantiles are narrowed down to.
BINS_PER_E = 200


def exact_quantiles(series: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75), names: Sequence[str] = ("q1", "median", "q3")) -> DataFrame:
    """Linear-interpolation quantiles per series: position p*(n-1) of the sorted values.

    Values are counted in bins that keep their order. Only the bins that hold a wanted position are sorted, with equal
    values counted as one. Also returns the size ``n`` of each series.
    """
    bins = F.floor(F.signum("value") * F.log1p(F.abs("value")) * BINS_PER_E)
    points = series.select(*KEYS, "value", bins.alias("_bin"))
    whole = Window.partitionBy(*KEYS)
    upto = whole.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    counts = points.groupBy(*KEYS, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.select(*KEYS, "_bin", F.sum("_c").over(whole).alias("n"), (F.sum("_c").over(upto) - F.col("_c")).alias("_before"), "_c")
    places = [F.lit(p) * (F.col("n") - 1) for p in probs]
    ends = F.array(*[end(place) for place in places for end in (F.floor, F.ceil)])
    wanted = counts.where(F.exists(ends, lambda e: (e >= F.col("_before")) & (e < F.col("_before") + F.col("_c"))))
    order = Window.partitionBy(*KEYS, "_bin").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = points.join(wanted.hint("shuffle_hash"), [*KEYS, "_bin"])
    near = near.groupBy(*KEYS, "_bin", "value", "n", "_before").agg(F.count(F.lit(1)).alias("_same"))
    ranked = near.withColumn("_end", F.col("_before") + F.sum("_same").over(order))
    at = lambda place: F.max(F.when((place < F.col("_end")) & (place >= F.col("_end") - F.col("_same")), F.col("value")))
    aggs = [F.first("n").alias("n")]
    for pos, name in zip(places, names):
        lo, hi = at(F.floor(pos)), at(F.ceil(pos))
        frac = F.max(pos - F.floor(pos))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    return ranked.groupBy(*KEYS).agg(*aggs)


def approx_quartiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1/q3 per series from a mergeable quantile sketch."""
    return series.groupBy(*KEYS).agg(
        F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    ).select(*KEYS, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def moments(series: DataFrame) -> DataFrame:
    """Size, mean and population standard deviation per series."""
    return series.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sigma")
    )


def zscore_outliers(series: DataFrame, threshold: float = 2.5, min_points: int = 5) -> DataFrame:
    """Absolute z-score of each point; flagged strictly above ``threshold``."""
    pts = series.where(F.col("n") >= min_points)
    z = F.when(F.col("sigma") > 0, F.abs(F.col("value") - F.col("mean")) / F.col("sigma"))
    return (
        with_statistics(pts, moments(pts))
        .withColumn("z_score", z)
        .withColumn("z_flag", F.coalesce(F.col("z_score") > threshold, F.lit(False)))
        .select(*KEYS, "seq", "value", "z_score", "z_flag")
    )


def _fence_flag(value: F.Column, q1: F.Column, q3: F.Column, k: float) -> F.Column:
    iqr = q3 - q1
    return (value < q1 - F.lit(k) * iqr) | (value > q3 + F.lit(k) * iqr)


def iqr_outliers(series: DataFrame, k: float = 1.5, min_points: int = 5) -> DataFrame:
    """Exact quartiles and the strict 1.5-IQR fence flag of each point."""
    pts = series.where(F.col("n") >= min_points)
    q = exact_quantiles(pts)
    return (
        with_statistics(pts, q)
        .withColumn("iqr_flag", _fence_flag(F.col("value"), F.col("q1"), F.col("q3"), k))
        .select(*KEYS, "seq", "value", "q1", "median", "q3", "iqr_flag")
    )


def iqr_outliers_approx(series: DataFrame, k: float = 1.5, min_points: int = 5, accuracy: int = 10_000) -> DataFrame:
    """IQR fence flags from approximate quartiles, for very long series."""
    pts = series.where(F.col("n") >= min_points)
    q = approx_quartiles(pts, accuracy)
    return (
        with_statistics(pts, q)
        .withColumn("iqr_flag", _fence_flag(F.col("value"), F.col("q1"), F.col("q3"), k))
        .select(*KEYS, "seq", "value", "q1", "q3", "iqr_flag")
    )


def scored_points(series: DataFrame, z_threshold: float = 2.5, k: float = 1.5, min_points: int = 5) -> DataFrame:
    """Every point of series with n >= ``min_points`` with both outlier flags."""
    pts = series.where(F.col("n") >= min_points)
    stats = moments(pts).join(exact_quantiles(pts).drop("n"), KEYS)
    z = F.when(F.col("sigma") > 0, F.abs(F.col("value") - F.col("mean")) / F.col("sigma"))
    return (
        with_statistics(pts, stats)
        .drop("_blk")
        .withColumn("z_score", z)
        .withColumn("z_flag", F.coalesce(F.col("z_score") > z_threshold, F.lit(False)))
        .withColumn("iqr_flag", _fence_flag(F.col("value"), F.col("q1"), F.col("q3"), k))
    )


def flagged_points(series: DataFrame, z_threshold: float = 2.5, k: float = 1.5, severe_k: float = 2.0, min_points: int = 5) -> DataFrame:
    """Points flagged by z-score or IQR, with expected value, confidence, type and severity."""
    flagged = scored_points(series, z_threshold, k, min_points).where(F.col("z_flag") | F.col("iqr_flag"))
    both = F.col("z_flag") & F.col("iqr_flag")
    severe = _fence_flag(F.col("value"), F.col("q1"), F.col("q3"), severe_k)
    return (
        flagged.withColumn("expected", F.col("median"))
        .withColumn("confidence", F.when(both, F.lit(0.8)).otherwise(F.lit(0.5)))
        .withColumn("type", F.when(severe, F.lit("severe")).otherwise(F.lit("moderate")))
        .withColumn(
            "severity",
            F.when(both, F.lit("high")).when(F.col("type") == "moderate", F.lit("medium")).otherwise(F.lit("low")),
        )
        .select(*KEYS, "seq", "row_id", "ts", "value", "expected", "z_score", "z_flag", "iqr_flag", "confidence", "type", "severity")
    )


def anomalies(series: DataFrame, z_threshold: float = 2.5, k: float = 1.5, severe_k: float = 2.0, min_points: int = 5) -> DataFrame:
    """The flagged points of every series, ranked by confidence."""
    return ranked_points(materialize(flagged_points(series, z_threshold, k, severe_k, min_points)))


def ranked_points(flagged: DataFrame) -> DataFrame:
    """Add the rank by confidence within each series; ``flagged`` is read twice, so it should be a stored table."""
    ranked = rank_in_order(flagged, KEYS, [F.col("confidence").desc(), F.col("seq")], rank_col="_r")
    return ranked.select(*flagged.columns, (F.col("_r") + 1).cast("int").alias("rank"))


def anomaly_summary(series: DataFrame, found: DataFrame, min_points: int = 5) -> DataFrame:
    """Anomaly count, high-confidence count and rate of every series with n >= ``min_points``."""
    sizes = series.where(F.col("n") >= min_points).groupBy(*KEYS).agg(F.first("n").alias("n"))
    counts = found.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.count_if(F.col("confidence") > 0.7).alias("high_confidence"),
    )
    return (
        sizes.join(counts, KEYS, "left")
        .select(
            *KEYS,
            "n",
            F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
            F.coalesce("high_confidence", F.lit(0)).cast("long").alias("high_confidence"),
        )
        .withColumn("anomaly_rate", F.lit(100.0) * F.col("anomaly_count") / F.col("n"))
    )


def severity_counts(series: DataFrame, found: DataFrame, min_points: int = 5) -> DataFrame:
    """High, medium and low anomaly counts per dataset, zeros included."""
    datasets = series.where(F.col("n") >= min_points).select("dataset_id").distinct()
    counts = found.groupBy("dataset_id").agg(
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
    )
    out = datasets.join(counts, "dataset_id", "left").select(
        "dataset_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("high", "medium", "low")]
    )
    return out.withColumn("total", F.col("high") + F.col("medium") + F.col("low"))
