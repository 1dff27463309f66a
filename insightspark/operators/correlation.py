"""Pairwise Pearson correlation between a dataset's numeric columns.

All 28 column pairs are computed in one wide aggregate per dataset:
co-moments (``regr_sxy``, ``regr_sxx``, ``regr_syy``) are mergeable, so the
aggregate is partial on the map side and a large dataset never meets one
task.  Pairwise-complete: each pair uses the rows where both are present.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.constants import METRIC_COLUMNS


def correlation_matrix(panel: DataFrame, columns: tuple[str, ...] = METRIC_COLUMNS) -> DataFrame:
    """One row per dataset and column pair of present numeric columns: pairs and r."""
    num = {c: F.col(c).cast("double") for c in columns}
    aggs = [F.count(num[c]).alias(f"_nn_{i}") for i, c in enumerate(columns)]
    pairs = list(combinations(range(len(columns)), 2))
    for i, j in pairs:
        a, b = num[columns[i]], num[columns[j]]
        both = a.isNotNull() & b.isNotNull()
        aggs += [
            F.count_if(both).alias(f"_n_{i}_{j}"),
            F.regr_sxy(b, a).alias(f"_sxy_{i}_{j}"),
            F.regr_sxx(b, a).alias(f"_sxx_{i}_{j}"),
            F.regr_syy(b, a).alias(f"_syy_{i}_{j}"),
            F.min(F.when(both, a)).alias(f"_amin_{i}_{j}"),
            F.max(F.when(both, a)).alias(f"_amax_{i}_{j}"),
            F.min(F.when(both, b)).alias(f"_bmin_{i}_{j}"),
            F.max(F.when(both, b)).alias(f"_bmax_{i}_{j}"),
        ]
    wide = panel.groupBy("dataset_id").agg(*aggs)
    items = []
    for i, j in pairs:
        n = F.col(f"_n_{i}_{j}")
        flat = (F.col(f"_amin_{i}_{j}") == F.col(f"_amax_{i}_{j}")) | (F.col(f"_bmin_{i}_{j}") == F.col(f"_bmax_{i}_{j}"))
        r = F.try_divide(F.col(f"_sxy_{i}_{j}"), F.sqrt(F.col(f"_sxx_{i}_{j}") * F.col(f"_syy_{i}_{j}")))
        r = F.when((n >= 2) & ~flat, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        present = (F.col(f"_nn_{i}") > 0) & (F.col(f"_nn_{j}") > 0)
        items.append(
            F.when(
                present,
                F.struct(
                    F.lit(columns[i]).alias("column_1"),
                    F.lit(columns[j]).alias("column_2"),
                    n.cast("long").alias("pairs"),
                    r.alias("r"),
                ),
            )
        )
    return (
        wide.select("dataset_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_p"))
        .select("dataset_id", "_p.column_1", "_p.column_2", "_p.pairs", "_p.r")
    )


def record_correlations(records: DataFrame) -> DataFrame:
    """Correlations of columns that differ from dataset to dataset.

    A row of ``records`` has a dataset_id and ``numbers``, its present numbers as (metric, value) in
    column order.  Returns the columns of ``correlation_matrix`` for pairs with a row in common.
    """
    after = lambda i: F.slice("numbers", i + 2, F.size("numbers"))
    pair = lambda x, y: F.struct(x["metric"].alias("column_1"), y["metric"].alias("column_2"), x["value"].alias("a"), y["value"].alias("b"))
    pairs = F.flatten(F.transform("numbers", lambda x, i: F.transform(after(i), lambda y: pair(x, y))))
    found = records.select("dataset_id", F.explode(pairs).alias("_p")).select("dataset_id", "_p.*").groupBy("dataset_id", "column_1", "column_2").agg(
        F.count(F.lit(1)).alias("pairs"),
        ((F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))).alias("_flat"),
        F.try_divide(F.regr_sxy("b", "a"), F.sqrt(F.regr_sxx("b", "a") * F.regr_syy("b", "a"))).alias("_r"),
    )
    r = F.when(~F.col("_flat"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_r")))
    return found.select("dataset_id", "column_1", "column_2", "pairs", r.alias("r"))


def _position(col: str) -> F.Column:
    return F.array_position(F.array(*[F.lit(m) for m in METRIC_COLUMNS]), F.col(col))


def significant_correlations(
    matrix: DataFrame, threshold: float = 0.5, strong: float = 0.7, position: Callable[[str], F.Column] = _position
) -> DataFrame:
    """Pairs with |r| above ``threshold``: strength, direction, confidence and rank; ``position`` orders the columns."""
    order = Window.partitionBy("dataset_id").orderBy(F.abs("r").desc(), position("column_1"), position("column_2"))
    return (
        matrix.where(F.col("r").isNotNull() & (F.abs("r") > threshold))
        .select(
            "dataset_id",
            "column_1",
            "column_2",
            "r",
            F.when(F.abs("r") > strong, F.lit("strong")).otherwise(F.lit("moderate")).alias("strength"),
            F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
            F.least(F.abs("r"), F.lit(0.95)).alias("confidence"),
        )
        .withColumn("rank", F.row_number().over(order).cast("int"))
    )
