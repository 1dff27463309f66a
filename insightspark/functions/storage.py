"""Locations for tables a job writes: always under the cluster's shared folder."""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (reliable storage on a cluster)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/insightspark/{name}-{uuid.uuid4().hex}"


def partition_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Overwriting writer of a table partitioned by ``columns``.

    Rows of one partition are brought together first, so that each folder gets one file, or a few if it
    is very large.  Otherwise every task would write a small file into every folder.
    """
    return df.hint("rebalance", *columns).write.mode("overwrite").partitionBy(*columns)
