"""Analysis of uploaded files; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from insightspark.functions.storage import shared_root
from insightspark.operators import correlation, uploads
from insightspark.operators.series import metric_series
from insightspark.plans.uploads import ingest_and_analyse

FILES = "file_id long, file_name string, content_type string, body binary"
DAY = dt.datetime(2024, 1, 1)
NAMES = {"attendances": "beds in use", "admissions": "wait", "wait_minutes": "wait"}


@pytest.fixture(scope="module")
def numbers():
    pick = random.Random(1)
    rows = [(i, 40 + 3 * i + pick.randint(0, 4), pick.randint(10, 20) + 30 * (i > 60), pick.random()) for i in range(90)]
    rows[30] = (30, 900, 15, 40.5)
    return rows


@pytest.fixture(scope="module")
def found(spark, numbers):
    lines = [f"{(DAY + dt.timedelta(i)):%Y-%m-%d},{a},{b},{c}" for i, a, b, c in numbers]
    body = "\n".join(["date,beds in use,wait,wait", *lines])
    without_time = "\n".join(["x,y,name", *[f"{i},{2 * i},n{i}" for i in range(9)]])
    files = [
        (1, "beds.csv", "text/csv", body.encode()),
        (2, "pairs.csv", "", without_time.encode()),
        (3, "names.csv", None, b"a,b\nx,y\nz,w"),
        (4, "notes.txt", "text/plain", b"a,b\n1,2"),
        (5, "broken.csv", "text/csv", b"a,b\n1,2,3"),
    ]
    frame = spark.createDataFrame([(i, name, kind, bytearray(body)) for i, name, kind, body in files], FILES)
    return {r["file_id"]: r for r in ingest_and_analyse(frame, f"{shared_root(spark)}/uploads-{uuid.uuid4().hex}").collect()}


def test_files_without_time_or_numbers(found):
    assert tuple(found[2])[1:8] == ("analysed", None, 0, 0, 1, 0, 0)
    assert found[2]["insights"][0]["title"] == "Strong correlation between x and y"
    assert [(found[i]["status"], found[i]["reason"], found[i]["trends"], found[i]["insights"]) for i in (3, 4, 5)] == [
        ("no_metrics", None, None, []), ("rejected", "extension", None, []), ("failed", "parse", None, []),
    ]


def test_column_quality(spark):
    columns = [
        ["1", " 2 ", None, "3", "4", "900", "x", "2024-01-02"],
        ["2024-01-02", "31/12/2023", "5", "-", None, "12/31/2023", None, None],
        ["1", "2024-01-02", None, None, None, None, None, None],
        ["2024-01-02", "text", None, None, None, None, None, None],
        [None] * 8,
        ["inf", "word", "1", None, None, None, None, None],
    ]
    cells = [(7, r, c, f"c{c}", cell) for c, column in enumerate(columns) for r, cell in enumerate(column)]
    frame = spark.createDataFrame(cells, "file_id long, record_number long, column_number int, column_name string, cell string").repartition(3)
    found = {r["column_number"]: tuple(r)[3:] for r in uploads.column_quality(frame).collect()}
    assert found == {
        0: ("number", 8, 1, 2, "x", 1),
        1: ("date", 8, 3, 2, "5", 0),
        2: ("number", 8, 6, 1, "2024-01-02", 0),
        3: ("date", 8, 6, 1, "text", 0),
        4: (None, 8, 8, 0, None, 0),
        5: ("text", 8, 5, 0, None, 0),
    }
