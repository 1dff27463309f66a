"""Small hand-built inputs at the edges of each rule."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from insightspark.functions.formatting import one_decimal, signed_percent
from insightspark.functions.ordering import rank_in_order, running_sums
from insightspark.operators import anomaly, landing, trend, usage
from insightspark.operators.series import metric_series


def _panel(spark, rows):
    cols = "row_id long, dataset_id string, row_index long, obs_time timestamp, site string, area string, attendances long, admissions long, long_waits long, handover_delays long, staff_on_duty long, wait_minutes double, within_4h_pct double, satisfaction double, note string, loaded_at timestamp"
    return spark.createDataFrame(rows, cols)


def _daily(spark, values, dataset="d1", start=dt.datetime(2024, 1, 1)):
    rows = []
    for i, v in enumerate(values):
        rows.append((i, dataset, i, start + dt.timedelta(days=i), None, None, v, None, None, None, None, None, None, None, None, start))
    return _panel(spark, rows)


def test_tiny_trend(spark):
    s = metric_series(_daily(spark, [100, 110, 105, 115, 120]))
    got = trend.trend_stats(s).collect()[0]
    assert got["slope"] == pytest.approx(4.5 / 86400)
    assert got["r_squared"] == pytest.approx(0.81)
    assert got["confidence"] == pytest.approx(0.648001, abs=1e-6)
    assert got["short_term_trend"] == 0
    assert got["change_pct"] == pytest.approx(20.0)
    assert anomaly.anomalies(s).count() == 0


def test_rank_in_order_matches_row_number_for_any_partitioning(spark):
    pdf = pd.DataFrame({"g": ["a"] * 50 + ["b"] * 3, "t": list(range(50)) + [5, 1, 3]})
    df = spark.createDataFrame(pdf)
    for parts in (1, 3, 7):
        got = rank_in_order(df, ["g"], ["t"], partitions=parts, size_col="n").toPandas()
        got = got.sort_values(["g", "t"])
        want = pdf.sort_values(["g", "t"]).groupby("g").cumcount().to_numpy()
        assert (got["seq"].to_numpy() == want).all()
        assert set(got.loc[got.g == "a", "n"]) == {50}


def test_running_sums_cross_blocks(spark):
    df = spark.range(0, 100).select(F.lit("k").alias("g"), F.col("id").alias("seq"), F.lit(1).alias("one"))
    got = running_sums(df, ["g"], "seq", {"one": "before"}, block_rows=8).orderBy("seq").collect()
    assert [r["before"] for r in got] == list(range(100))


def test_one_decimal_rounds_the_exact_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (-0.04,), (2.5e-1,), (12.45,), (None,)], "x double")
    even = [r[0] for r in df.select(one_decimal(F.col("x"))).collect()]
    away = [r[0] for r in df.select(one_decimal(F.col("x"), "away")).collect()]
    assert even == ["0.2", "0.3", "-0.0", "0.2", "12.4", None]
    assert away == ["0.3", "0.3", "-0.0", "0.3", "12.4", None]
    assert df.select(signed_percent(F.col("x"))).first()[0] == "+0.2%"


def test_rate_limit_third_request_is_rejected(spark):
    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [
        (1, t0, "c", "GET:/x", "request", 200, None),
        (2, t0 + dt.timedelta(seconds=1), "c", "GET:/x", "request", 200, None),
        (3, t0 + dt.timedelta(seconds=2), "c", "GET:/x", "request", 200, None),
        (4, t0 + dt.timedelta(seconds=60), "c", "GET:/x", "request", 200, None),
        (5, t0 + dt.timedelta(seconds=61, microseconds=1), "c", "GET:/x", "request", 200, None),
    ]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp, client_id string, route string, kind string, status int, bytes long")
    limits = spark.createDataFrame([("c", 2)], "client_id string, requests_per_minute int")
    got = {r["event_id"]: r["admitted"] for r in usage.rate_limit(events, limits).collect()}
    # Event 4 still sees events 1 and 2 in its closed window; event 5's window starts just after event 2.
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True}


def test_csv_parse_quotes_tokens_and_failures(spark):
    bodies = [
        (1, "a.csv", "text/csv", b'\xef\xbb\xbfdate,site,n\n2024-01-01,"Ash, East",NA\n\n2024-01-02,North,5\n'),
        (2, "b.csv", "text/csv", b"date,n\n2024-01-01,1,2\n"),
        (3, "c.txt", "text/csv", b"date,n\n2024-01-01,1\n"),
        (4, "d.csv", "text/csv", b"date;n\n2024-01-01;1"),
        (5, "e.csv", "text/csv", b"date,site\n2024-01-01,K\xf6ln\n"),
    ]
    uploads = spark.createDataFrame(bodies, "file_id long, file_name string, content_type string, body binary")
    screen = {r["file_id"]: r for r in landing.csv_file_screen(uploads).collect()}
    assert screen[3]["reason"] == "extension"
    assert screen[4]["delimiter"] == ";"
    assert screen[5]["encoding"] == "latin-1"
    parsed = landing.parse_files(uploads, landing.csv_file_screen(uploads))
    ok = {r["file_id"]: r["parse_ok"] for r in parsed.select("file_id", "parse_ok").distinct().collect()}
    assert ok == {1: 1, 2: 0, 4: 1, 5: 0}
    cells = {(r["record_number"], r["column_name"]): r["cell"] for r in landing.csv_scan(parsed).where("file_id = 1").collect()}
    assert cells[(0, "site")] == "Ash, East"
    assert cells[(0, "n")] is None
    assert cells[(1, "n")] == "5"


def test_timestamp_formats(spark):
    cells = ["2024-02-29", "2023-02-29", "2024-03-05T10:30:00+01:00", "03/05/2024", "March 5, 2024", "5 Mar 2024", "13/01/2024", " 2024/03/05 ", "junk", None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = [r[0] for r in df.select(landing.timestamp_value(F.col("cell"))).collect()]
    assert got[0] == dt.datetime(2024, 2, 29)
    assert got[1] is None
    assert got[2] == dt.datetime(2024, 3, 5, 9, 30)
    assert got[3] == dt.datetime(2024, 3, 5)
    assert got[4] == dt.datetime(2024, 3, 5)
    assert got[5] == dt.datetime(2024, 3, 5)
    assert got[6] is None
    assert got[7] == dt.datetime(2024, 3, 5)
    assert got[8] is None and got[9] is None
