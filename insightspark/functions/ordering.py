"""Skew-safe ordering primitives.

A window partitioned by a group key runs each group in one task, so a single
very large group (one dataset holding a third of all rows) becomes one
straggler.  These helpers compute per-group ranks, prefix sums and
neighbour windows with bounded tasks instead:

* ``rank_in_order`` range-partitions on (group, order) keys so a large group
  is spread over many partitions, numbers rows inside each partition and adds
  the row counts of earlier partitions of the same group.
* ``running_sums`` cuts each group into fixed-size blocks of a dense sequence
  number, sums inside blocks with a bounded window and adds earlier blocks'
  totals from a small block table.
* ``with_halo`` copies the few neighbour rows a fixed-width window needs into
  the adjacent block, so a window partitioned by (group, block) sees them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.storage import fresh_location

BLOCK_ROWS = 1 << 16
TASK_ROWS = 500_000


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return int(conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame as a table in the session's shared folder and return that table.

    Cuts lineage and pins the rows, so the two readers of a range-partitioned
    frame always see the same rows in the same positions, even when an
    executor is lost and work is recomputed.  Parquet takes a fraction of the
    space of a checkpoint, and a reader loads only the columns that it needs.
    """
    path = fresh_location(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal_out(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Partition a frame of ``rows`` rows by ``keys`` for windows over them.

    There are as many tasks as the rows need, so the memory that one takes to sort them doesn't grow with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // task_rows))
    return df.repartition(tasks, *keys)


def rank_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    rank_col: str = "seq",
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based dense position of each row within its group.

    ``order_cols`` must make the order total within a group (end with a
    unique key).  Group keys must be non-null.  Optionally adds the group
    size as ``size_col``.  No task ever holds more than one range partition,
    whatever the size of the largest group.
    """
    n_parts = partitions or _partitions(df)
    keys = [F.col(c) for c in group_cols] + [
        F.col(c) if isinstance(c, str) else c for c in order_cols
    ]
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    spans = ranged.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if size_col:
        spans = spans.withColumn(size_col, F.sum("_rows").over(Window.partitionBy(*group_cols)))
    out = ranged.join(spans, ["_part", *group_cols]).withColumn(
        rank_col, F.col("_offset") + F.col("_pos") - F.col("_first")
    )
    return out.drop("_part", "_pos", "_first", "_rows", "_offset")


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    value_cols: dict[str, str],
    block_rows: int = BLOCK_ROWS,
    inclusive: bool = False,
    blocked: bool = False,
) -> DataFrame:
    """Add prefix sums of columns in ``seq_col`` order within each group.

    ``value_cols`` maps input column to output column.  ``seq_col`` must be a
    dense 0-based sequence (from ``rank_in_order``).  With
    ``inclusive=False`` the sum covers rows strictly before the current one.
    Tasks are bounded by ``block_rows`` rows.  ``blocked`` says that ``df`` has
    the column ``_blk`` of ``with_halo`` and is partitioned by it already.
    """
    blocked = df if blocked else df.withColumn("_blk", F.floor(F.col(seq_col) / F.lit(block_rows)))
    in_block = Window.partitionBy(*group_cols, "_blk").orderBy(seq_col)
    frame = in_block.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    for src, dst in value_cols.items():
        blocked = blocked.withColumn(dst, F.coalesce(F.sum(src).over(frame), F.lit(0)))
    totals = blocked.groupBy(*group_cols, "_blk").agg(
        *[F.sum(src).alias(f"_tot_{dst}") for src, dst in value_cols.items()]
    )
    before = (
        Window.partitionBy(*group_cols)
        .orderBy("_blk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = totals.select(
        *group_cols,
        "_blk",
        *[
            F.coalesce(F.sum(f"_tot_{dst}").over(before), F.lit(0)).alias(f"_off_{dst}")
            for dst in value_cols.values()
        ],
    )
    out = blocked.join(totals, [*group_cols, "_blk"])
    for dst in value_cols.values():
        out = out.withColumn(dst, F.col(dst) + F.col(f"_off_{dst}")).drop(f"_off_{dst}")
    return out.drop("_blk")


def with_halo(
    df: DataFrame,
    seq_col: str,
    before: int,
    after: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign rows to blocks of ``seq_col`` and copy neighbours across edges.

    Adds ``_blk`` and ``_halo``.  The last ``before`` rows of each block are
    also emitted into the next block and the first ``after`` rows into the
    previous one, flagged ``_halo``.  A window partitioned by the group keys
    and ``_blk`` then sees up to ``before`` earlier and ``after`` later rows
    for every non-halo row; callers drop halo rows afterwards.
    """
    blk = F.floor(F.col(seq_col) / F.lit(block_rows))
    off = F.col(seq_col) - blk * F.lit(block_rows)
    choices = [F.struct(blk.alias("b"), F.lit(False).alias("h"))]
    if before > 0:
        choices.append(
            F.when(off >= F.lit(block_rows - before), F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))
        )
    if after > 0:
        choices.append(
            F.when((off < F.lit(after)) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(True).alias("h")))
        )
    exploded = df.withColumn("_bh", F.explode(F.filter(F.array(*choices), lambda x: x.isNotNull())))
    return exploded.withColumn("_blk", F.col("_bh.b")).withColumn("_halo", F.col("_bh.h")).drop("_bh")
