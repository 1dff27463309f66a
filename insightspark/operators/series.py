"""Long metric series built from the row store.

A series is one (dataset_id, metric) pair; its points are the rows whose
time and metric value are both present, numbered by ``seq`` from 0 in order
``obs_time, row_index, row_id``.  Every statistical operator works on this
long frame, so all series of all datasets are analysed in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS
from insightspark.functions.ordering import BLOCK_ROWS, deal_out, materialize, rank_in_order

SERIES_KEYS = ("dataset_id", "metric")
# Rows with all metrics that one task numbers.
WIDE_TASK_ROWS = 100_000


def unpivot_metrics(panel: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and non-null metric: (keys..., metric, value)."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return (
        panel.select("dataset_id", "row_id", "row_index", "obs_time", *keep, F.explode(cells).alias("_c"))
        .select("dataset_id", "row_id", "row_index", "obs_time", *keep, "_c.metric", "_c.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def metric_series(panel: DataFrame, min_points: int = 3, metrics: Sequence[str] = METRIC_COLUMNS, stored: bool = False) -> DataFrame:
    """Long series of every dataset's metrics against ``obs_time``.

    ``panel`` must hold each row_id once.  It is read twice, so it is stored first unless ``stored`` says
    that it comes from a table as it is.  Returns
    (dataset_id, metric, row_id, row_index, seq, ts, value, n) for series of
    at least ``min_points`` points.

    Rows are numbered before they are split into metrics, month by month: a month's first number is the
    count of values in earlier months.  So no task holds more than a month of a dataset.
    """
    number = lambda m: F.col(m).cast("double")
    month = ["dataset_id", "month"]
    rows = panel.where(F.col("obs_time").isNotNull()).select(
        "dataset_id", "row_id", "row_index", F.col("obs_time").alias("ts"), F.trunc("obs_time", "month").alias("month"),
        *[F.when(~F.isnan(number(m)), number(m)).alias(m) for m in metrics],
    )
    rows = rows if stored else materialize(rows)
    counts = rows.groupBy(*month).agg(*[F.count(m).alias(m) for m in metrics])
    dataset = Window.partitionBy("dataset_id")
    earlier = dataset.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        *month,
        *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_before_{m}") for m in metrics],
        *[F.sum(m).over(dataset).alias(f"_n_{m}") for m in metrics],
    )
    so_far = Window.partitionBy(*month).orderBy("ts", "row_index", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = deal_out(rows, month, rows.count(), WIDE_TASK_ROWS).join(places, month).select(
        "dataset_id", "row_id", "row_index", "ts",
        *[
            F.when(F.col(m).isNotNull(), F.struct(
                F.lit(m).alias("metric"), (F.col(f"_before_{m}") + F.count(m).over(so_far) - 1).alias("seq"), F.col(m).alias("value"), F.col(f"_n_{m}").alias("n")
            )).alias(m)
            for m in metrics
        ],
    )
    cells = materialize(numbered).select("dataset_id", "row_id", "row_index", "ts", F.explode(F.array(*metrics)).alias("_c"))
    return cells.where(F.col("_c.n") >= min_points).select(
        "dataset_id", "_c.metric", "row_id", "row_index", "_c.seq", "ts", "_c.value", "_c.n"
    )


def with_statistics(points: DataFrame, stats: DataFrame) -> DataFrame:
    """Add to every point the statistics of its series; ``stats`` has one row per series, with its size ``n``.

    Points are joined by series and block of positions (``_blk``, kept or added), so that a long series is spread
    over many tasks. Only the statistics are held in memory, and points need no sort.
    """
    keys = [*SERIES_KEYS, "_blk"]
    if "_blk" not in points.columns:
        points = points.withColumn("_blk", F.floor(F.col("seq") / F.lit(BLOCK_ROWS)))
    last = F.floor((F.col("n") - 1) / F.lit(BLOCK_ROWS))
    blocks = stats.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("n")
    return points.join(blocks.hint("shuffle_hash"), keys)


def long_series(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Number the points of every series; ``points`` has the columns of ``unpivot_metrics``."""
    points = points.where(F.col("obs_time").isNotNull())
    ranked = rank_in_order(
        points, list(SERIES_KEYS), ["obs_time", "row_index", "row_id"], rank_col="seq", size_col="n"
    )
    return ranked.where(F.col("n") >= min_points).select(
        "dataset_id",
        "metric",
        "row_id",
        "row_index",
        "seq",
        F.col("obs_time").alias("ts"),
        "value",
        "n",
    )


def series_output(series: DataFrame) -> DataFrame:
    """Columns of the published metric series table."""
    return series.select("dataset_id", "metric", "row_id", "seq", "ts", "value", "n")


def metric_order(col: str = "metric") -> F.Column:
    """0-based position of a metric name in the fixed column order (unknown last)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in METRIC_COLUMNS]), F.col(col))
    return F.when(pos > 0, pos - 1).otherwise(F.lit(len(METRIC_COLUMNS)))
