"""Analysis of uploaded files by their own columns.

Stored datasets share a fixed list of metrics; an uploaded file has whatever numeric columns its
header names, and two of them may have one name.  So a column's key is its number and name, which
keeps equal names apart and sorts in file order.  With such keys the operators on long series work
for files as they do for stored datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.functions.ordering import materialize
from insightspark.operators.anomaly import iqr_outliers
from insightspark.operators.landing import number_value, timestamp_value

NUMBER_WIDTH = 8


def column_key(number: str = "column_number", name: str = "column_name") -> Column:
    """Key of a file's column: sorts by its place and ends with its name."""
    return F.format_string(f"%0{NUMBER_WIDTH}d %s", F.col(number), F.col(name))


def key_name(key: str) -> Column:
    """The name in a column key."""
    return F.substr(F.col(key), F.lit(NUMBER_WIDTH + 2))


def file_records(cells: DataFrame) -> DataFrame:
    """One row per record of a file: its time and its numbers, from typed cells.

    The time comes from the file's first datetime column.  Infinite numbers count as missing.
    """
    value = F.col("number_value")
    number = (F.col("data_type") == "numeric") & value.isNotNull() & (F.abs(value) < float("inf"))
    return cells.groupBy(F.col("file_id").cast("string").alias("dataset_id"), "row_ordinal").agg(
        F.min_by("time_value", F.when(F.col("data_type") == "datetime", F.col("column_number"))).alias("obs_time"),
        F.array_sort(F.collect_list(F.when(number, F.struct(column_key().alias("metric"), value.alias("value"))))).alias("numbers"),
    )


def record_points(records: DataFrame) -> DataFrame:
    """The numbers of all records as points of long series; equal times stand in file order."""
    row = F.col("row_ordinal")
    return records.select("dataset_id", row.alias("row_id"), row.alias("row_index"), "obs_time", F.inline("numbers"))


def insight_lists(insights: DataFrame) -> DataFrame:
    """The ranked insights of each dataset in one list; there are at most ten."""
    fields = ["type", "metric", "priority", "confidence", "title"]
    ranked = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return insights.groupBy("dataset_id").agg(F.transform(ranked, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("insights"))


def column_quality(cells: DataFrame) -> DataFrame:
    """Quality check of every column of parsed files: missing cells, format issues and outliers.

    A cell is a number, a date or text.  The commonest kind is what the column should hold, and other
    cells are its format issues; among equally common kinds a number comes first, then a date.
    Outliers are sought in columns of numbers with at least five of them.
    """
    cell, number = F.col("cell"), number_value(F.col("cell"))
    finite = F.when(F.abs(number) < float("inf"), number)
    date = F.coalesce(timestamp_value(cell), timestamp_value(cell, dayfirst=True))
    kind = F.when(cell.isNull(), None).when(finite.isNotNull(), "number").when(date.isNotNull(), "date").otherwise("text")
    keys = ["file_id", "column_number"]
    seen = materialize(cells.select(*keys, "column_name", "record_number", "cell", finite.alias("value"), kind.alias("kind")))
    other = lambda expected: F.min_by("cell", F.when(F.col("kind") != expected, F.col("record_number")))
    columns = seen.groupBy(*keys).agg(
        F.first("column_name").alias("column_name"),
        F.count(F.lit(1)).alias("cells"),
        F.count("cell").alias("filled"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("number", "date", "text")],
        other("number").alias("not_number"),
        other("date").alias("not_date"),
    )
    most = F.greatest("number", "date", "text")
    expected = F.when(F.col("filled") == 0, None).when(F.col("number") == most, "number").when(F.col("date") == most, "date").otherwise("text")
    columns = columns.withColumn("expected_kind", expected)

    sized = seen.where("value is not null").join(columns.where("expected_kind = 'number'").select(*keys, F.col("number").alias("n")), keys)
    series = sized.select(
        F.col("file_id").cast("string").alias("dataset_id"), F.col("column_number").cast("string").alias("metric"),
        F.col("record_number").alias("row_id"), F.col("record_number").alias("seq"), "value", "n",
    )
    outliers = iqr_outliers(series).where("iqr_flag").groupBy("dataset_id", "metric").agg(F.count(F.lit(1)).alias("outliers"))
    outliers = outliers.select(F.col("dataset_id").cast("long").alias("file_id"), F.col("metric").cast("int").alias("column_number"), "outliers")
    issues = F.when(F.col("expected_kind") == "number", F.col("filled") - F.col("number")).when(F.col("expected_kind") == "date", F.col("filled") - F.col("date"))
    first_issue = F.when(F.col("expected_kind") == "number", F.col("not_number")).when(F.col("expected_kind") == "date", F.col("not_date"))
    return columns.join(outliers, keys, "left").select(
        *keys,
        "column_name",
        "expected_kind",
        "cells",
        (F.col("cells") - F.col("filled")).alias("missing"),
        F.coalesce(issues, F.lit(0)).cast("long").alias("format_issues"),
        first_issue.alias("first_issue"),
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    )
