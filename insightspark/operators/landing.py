"""Landing-folder CSV files: screening, parsing, type detection and coercion.

Screening is pure column expressions over the binary body (size, suffix,
content type and a delimiter check on the first 8 KiB).  Parsing needs a
real CSV state machine because quoted fields may hold delimiters and line
breaks, so each accepted file (at most a few MiB) is parsed by Python's
``csv`` module inside ``mapInPandas``; Spark spreads files over tasks and
everything after the parse - null tokens, detection, coercion - runs as
Spark expressions and aggregations over the exploded cells.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from insightspark.functions.constants import (
    CSV_CONTENT_TYPES,
    DATE_PREFIX_PATTERNS,
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    MAX_UPLOAD_BYTES,
    NA_TOKENS,
    SNIFF_BYTES,
)
from insightspark.functions.formatting import strip

# English month names, full and three-letter, in calendar order.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def csv_file_screen(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Accept or reject each landing file as CSV; detect encoding and delimiter."""
    files = uploads.dropDuplicates(["file_id"])
    size = F.octet_length("body").cast("long")
    head = F.substring("body", 1, SNIFF_BYTES)
    utf8 = F.is_valid_utf8(head.cast("string"))
    text = F.when(utf8, F.decode(head, "UTF-8")).otherwise(F.decode(head, "ISO-8859-1"))
    lines = F.filter(F.split(text, r"\r\n|\r|\n"), lambda ln: strip(ln) != "")
    first = F.try_element_at(lines, F.lit(1))
    has_delim = first.contains(",") | first.contains(";") | first.contains("\t")
    looks_csv = (F.size(lines) >= 2) & has_delim
    ctype = F.col("content_type")
    reason = (
        F.when(~F.lower("file_name").endswith(".csv"), F.lit("extension"))
        .when(~(ctype.isNull() | (ctype == "") | ctype.isin(*CSV_CONTENT_TYPES)), F.lit("content_type"))
        .when(size > max_bytes, F.lit("too_large"))
        .when(size <= 0, F.lit("empty"))
        .when(~F.coalesce(looks_csv, F.lit(False)), F.lit("not_csv"))
    )
    delimiter = F.when(first.contains(","), F.lit(",")).when(first.contains(";"), F.lit(";")).otherwise(F.lit("\t"))
    screened = files.select(
        "file_id", "file_name", size.alias("size_bytes"), reason.alias("reason"), utf8.alias("_utf8"), delimiter.alias("_delim")
    )
    accepted = F.col("reason").isNull()
    return screened.select(
        "file_id",
        "file_name",
        "size_bytes",
        accepted.alias("accepted"),
        "reason",
        F.when(accepted, F.when(F.col("_utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1"))).alias("encoding"),
        F.when(accepted, F.col("_delim")).alias("delimiter"),
    )


# Cells that a worker holds before it hands them on.
CELLS_PER_FRAME = 50_000

PARSED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("parse_ok", IntegerType()),
        StructField("n_records", LongType()),
        StructField("n_columns", IntegerType()),
        StructField("record_number", LongType()),
        StructField("column_number", IntegerType()),
        StructField("column_name", StringType()),
        StructField("cell", StringType()),
    ]
)


def parse_files(uploads: DataFrame, screen: DataFrame) -> DataFrame:
    """Parse every accepted file into cells; failed files give one row with parse_ok 0.

    Cells keep their text unchanged; null tokens become null; missing
    trailing fields of short records are null.
    """
    files = (
        uploads.dropDuplicates(["file_id"])
        .select("file_id", "body")
        .join(screen.where(F.col("accepted")).select("file_id", "delimiter"), "file_id")
    )
    na = frozenset(NA_TOKENS)

    def frame(rows):
        return pd.DataFrame(rows, columns=[f.name for f in PARSED_SCHEMA.fields])

    def parse_batches(batches):
        # A field may be as long as the largest accepted file.
        csv.field_size_limit(max(MAX_UPLOAD_BYTES, csv.field_size_limit()))
        for pdf in batches:
            out = []
            for file_id, body, delim in zip(pdf["file_id"], pdf["body"], pdf["delimiter"]):
                raw = bytes(body)
                try:
                    text = raw.decode("utf-8")
                except UnicodeDecodeError:
                    out.append((file_id, 0, None, None, None, None, None, None))
                    continue
                if text.startswith("\ufeff"):
                    text = text[1:]
                try:
                    records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"', doublequote=True) if r]
                except csv.Error:
                    records = []
                header = records[0] if records else []
                data = records[1:]
                if not header or not data or any(len(r) > len(header) for r in data):
                    out.append((file_id, 0, None, None, None, None, None, None))
                    continue
                width = len(header)
                for rn, rec in enumerate(data):
                    if len(out) >= CELLS_PER_FRAME:
                        yield frame(out)
                        out = []
                    for cn in range(width):
                        cell = rec[cn] if cn < len(rec) else None
                        if cell is not None and cell in na:
                            cell = None
                        out.append((file_id, 1, len(data), width, rn, cn, header[cn], cell))
            yield frame(out)

    return files.mapInPandas(parse_batches, PARSED_SCHEMA)


def csv_scan(parsed: DataFrame) -> DataFrame:
    """Cells of successfully parsed files."""
    cells = parsed.where((F.col("parse_ok") == 1) & F.col("column_number").isNotNull())
    return cells.select("file_id", "record_number", "column_number", "column_name", "cell")


def number_value(cell: Column) -> Column:
    """Decimal or infinite number in a trimmed cell, else null."""
    t = strip(cell)
    inf = F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(t.rlike(INFINITY_PATTERN), inf)


def _date_like_pairs(cell: Column) -> Column:
    hits = [F.when(cell.rlike("(?U)^" + p), 1).otherwise(0) for p in DATE_PREFIX_PATTERNS]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def csv_column_roles(parsed: DataFrame, sample: int = 20) -> DataFrame:
    """Data type and role of every column of every parsed file, from its text cells."""
    cells = csv_scan(parsed).join(
        parsed.where(F.col("parse_ok") == 1).select("file_id", "n_records").distinct(), "file_id"
    )
    numeric_ok = F.col("cell").isNull() | strip(F.col("cell")).rlike(DECIMAL_PATTERN) | strip(F.col("cell")).rlike(INFINITY_PATTERN)
    first = Window.partitionBy("file_id", "column_number").orderBy("record_number")
    firsts = (
        cells.where(F.col("cell").isNotNull())
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= sample)
        .groupBy("file_id", "column_number")
        .agg((F.sum(_date_like_pairs(F.col("cell"))) / F.count(F.lit(1))).alias("_date_share"))
    )
    keys = ["file_id", "column_number"]
    stats = cells.groupBy(*keys).agg(
        F.first("column_name").alias("column_name"),
        F.first("n_records").alias("rows"),
        F.count("cell").alias("_nn"),
        F.bool_and(numeric_ok).alias("_all_num"),
        F.count_distinct("cell").alias("_distinct_text"),
        F.count_distinct(number_value(F.col("cell"))).alias("_distinct_num"),
    )
    out = stats.join(firsts, keys, "left")
    is_numeric = (F.col("_nn") > 0) & F.col("_all_num")
    unique = F.when(is_numeric, F.col("_distinct_num")).otherwise(F.col("_distinct_text"))
    is_dt = F.coalesce(F.col("_date_share") >= 0.6, F.lit(False))
    ratio = F.col("unique_count") / F.col("rows")
    out = out.select(
        *keys,
        "column_name",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_nn")).cast("long").alias("null_count"),
        unique.cast("long").alias("unique_count"),
        is_numeric.alias("is_numeric"),
        is_dt.alias("is_datetime"),
        F.col("_nn").alias("_nn"),
    )
    data_type = (
        F.when(F.col("_nn") == 0, F.lit("unknown"))
        .when(F.col("is_numeric"), F.lit("numeric"))
        .when(F.col("is_datetime"), F.lit("datetime"))
        .when(ratio < 0.1, F.lit("categorical"))
        .otherwise(F.lit("text"))
    )
    role = (
        F.when(F.col("data_type") == "unknown", F.lit("unknown"))
        .when(F.col("data_type") == "numeric", F.when(ratio > 0.8, F.lit("identifier")).otherwise(F.lit("metric")))
        .when(F.col("data_type") == "datetime", F.lit("time"))
        .when(F.col("data_type") == "categorical", F.lit("dimension"))
        .otherwise(F.lit("text"))
    )
    out = out.withColumn("data_type", data_type).withColumn("role", role)
    return out.select(
        "file_id", F.col("column_number").cast("int").alias("column_number"), "column_name", "rows", "null_count",
        "unique_count", "is_numeric", "is_datetime", "data_type", "role",
    )


def coerce_numeric(parsed: DataFrame, roles: DataFrame) -> DataFrame:
    """Numbers of the cells of numeric, text and categorical columns (junk becomes null)."""
    cols = roles.where(F.col("data_type").isin("numeric", "text", "categorical")).select("file_id", "column_number")
    return csv_scan(parsed).join(cols, ["file_id", "column_number"]).select(
        "file_id", "record_number", "column_number", "cell", number_value(F.col("cell")).alias("value")
    )


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    full = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), lowered)
    short = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), lowered)
    return F.when(full > 0, full).when(short > 0, short)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))


def timestamp_value(cell: Column, dayfirst: bool = False) -> Column:
    """Timestamp of a date cell by the first matching format; impossible dates are null."""
    t = strip(cell)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    iso_d = r"^(\d{4})-(\d{2})-(\d{2})$"
    iso_t = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(:(\d{2})(\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$"
    slash = r"^(\d{2})/(\d{2})/(\d{4})$"
    dash = r"^(\d{2})-(\d{2})-(\d{4})$"
    ymd_slash = r"^(\d{4})/(\d{2})/(\d{2})$"
    mdy_name = r"^([A-Za-z]+) (\d{1,2}), (\d{4})$"
    dmy_name = r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$"

    frac = F.rpad(F.substring(grp(iso_t, 9), 1, 6), 6, "0")
    sec = F.when(grp(iso_t, 7) == "", F.lit("00")).otherwise(grp(iso_t, 7))
    base = F.concat(
        grp(iso_t, 1), F.lit("-"), grp(iso_t, 2), F.lit("-"), grp(iso_t, 3), F.lit(" "),
        grp(iso_t, 4), F.lit(":"), grp(iso_t, 5), F.lit(":"), sec, F.lit("."), frac,
    )
    local = F.try_to_timestamp(base, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    zone = grp(iso_t, 10)
    offset_min = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
        * F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    )
    iso_ts = F.timestamp_micros(F.unix_micros(local) - offset_min.cast("long") * F.lit(60_000_000))

    a, b = (2, 1) if dayfirst else (1, 2)
    return (
        F.when(t.rlike(iso_d), _ymd(grp(iso_d, 1), grp(iso_d, 2), grp(iso_d, 3)))
        .when(t.rlike(iso_t), iso_ts)
        .when(t.rlike(slash), _ymd(grp(slash, 3), grp(slash, a), grp(slash, b)))
        .when(t.rlike(dash), _ymd(grp(dash, 3), grp(dash, a), grp(dash, b)))
        .when(t.rlike(ymd_slash), _ymd(grp(ymd_slash, 1), grp(ymd_slash, 2), grp(ymd_slash, 3)))
        .when(t.rlike(mdy_name), _ymd(grp(mdy_name, 3), _month_number(grp(mdy_name, 1)), grp(mdy_name, 2)))
        .when(t.rlike(dmy_name), _ymd(grp(dmy_name, 3), _month_number(grp(dmy_name, 2)), grp(dmy_name, 1)))
    )


def coerce_timestamp(parsed: DataFrame, roles: DataFrame, dayfirst: bool = False) -> DataFrame:
    """Timestamps (UTC) of the cells of datetime columns; blanks and junk become null."""
    cols = roles.where(F.col("data_type") == "datetime").select("file_id", "column_number")
    return csv_scan(parsed).join(cols, ["file_id", "column_number"]).select(
        "file_id", "record_number", "column_number", "cell", timestamp_value(F.col("cell"), dayfirst).alias("ts")
    )
