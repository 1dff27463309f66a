"""Ingest of landing files that hold JSON records; all files are made up for the tests."""

from __future__ import annotations

import json
import uuid

import pytest

from insightspark.functions.storage import shared_root
from insightspark.operators.json_records import json_uploads, read_records
from insightspark.plans.landing import ingest_json_files

FILES = "file_id long, file_name string, content_type string, body binary"
DAYS = [{"day": f"2024-01-{i + 1:02d}", "beds": i % 3 + 0.5, "ward": "A"} for i in range(12)]
BODIES = [
    json.dumps(DAYS).encode(),
    b"\xef\xbb\xbf \n" + "\n".join(json.dumps(day) for day in DAYS).encode(),
    b'[{"a": 1, "b": null, "a": "N/A"}, {"c": {"x": [1, true]}, "": "\\ud800"}]',
    b"[{}, {}]",
    b"[]",
    b"[1, 2]",
    b'{"a": 1} x',
    b'{"a": NaN}',
    b'{"a": "\xff"}',
    b"[" * 100_000,
    b'{"a": "' + b"x" * (10 << 20) + b'"}',
    b"day,beds\n2024-01-01,3\n",
    b"",
    None,
]


@pytest.fixture(scope="module")
def store(spark):
    return f"{shared_root(spark)}/json-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def found(spark, store):
    files = [(i, f"file{i}.csv", None, body) for i, body in enumerate(BODIES)]
    return {r["file_id"]: r for r in ingest_json_files(spark.createDataFrame(files + files[:2], FILES), store).collect()}


def test_status(found):
    ingested, failed = dict.fromkeys(range(4), "ingested"), dict.fromkeys(range(4, 10), "failed")
    assert {i: r["status"] for i, r in found.items()} == ingested | failed | {10: "rejected"}
    assert [found[i]["rows_count"] for i in range(5)] == [12, 12, 2, 2, None]
    assert all(found[i]["columns"] == [] for i in range(3, 11))


def test_columns(found):
    days = [("day", "datetime", "time", 0), ("beds", "numeric", "metric", 0), ("ward", "categorical", "dimension", 0)]
    assert [tuple(c) for c in found[0]["columns"]] == days == [tuple(c) for c in found[1]["columns"]]
    assert [(c["name"], c["null_count"], c["data_type"]) for c in found[2]["columns"]] == [
        ("a", 2, "unknown"), ("b", 2, "unknown"), ("c", 1, "text"), ("", 1, "text"),
    ]


def test_stored_rows(spark, store, found):
    rows = spark.read.parquet(f"{store}/rows")
    beds = rows.where("file_id = 0 and column_name = 'beds'").orderBy("row_ordinal").collect()
    assert [r["number_value"] for r in beds] == [day["beds"] for day in DAYS]
    assert rows.where("file_id = 2 and column_name = 'c'").first()["text_value"] == '{"x":[1,true]}'


def test_long_numbers():
    assert read_records(b'{"a": ' + b"9" * 5000 + b"}") == [{"a": float("inf")}]


def test_no_files(spark, store):
    empty = spark.createDataFrame([], FILES)
    assert json_uploads(empty).count() == 0
    assert ingest_json_files(empty, f"{store}-empty").count() == 0
