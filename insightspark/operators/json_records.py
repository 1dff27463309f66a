"""Landing files that hold JSON records: finding them, and parsing them into cells.

A body that starts with a bracket or a brace is taken for JSON whatever the file's name says.
It holds one array of objects, or objects one after another.  Each object is a record and each
member name a column, in order of first appearance.  The cells have the shape that parsed CSV
files have, so type detection, coercion and storage are shared with them.  Only members that an
object has become cells, so that files with many different names stay small; a missing one
counts as null.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.functions.constants import MAX_UPLOAD_BYTES, NA_TOKENS
from insightspark.operators.landing import CELLS_PER_FRAME, PARSED_SCHEMA

SPACE = " \t\r\n"
# Longer whole numbers exceed the range of a double anyway.
LONGEST_INTEGER = 400


def json_uploads(uploads: DataFrame) -> DataFrame:
    """The files whose body starts like JSON, after an optional byte-order mark and white space."""
    # Latin-1 gives each byte one character, so that bodies in any encoding can be looked at.
    return uploads.where(F.decode("body", "ISO-8859-1").rlike(rf"^(\xEF\xBB\xBF)?[{SPACE}]*+[\[{{]"))


def json_screen(uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Accept every file that is not too large."""
    fits = F.octet_length("body") <= max_bytes
    return uploads.select("file_id", fits.alias("accepted"), F.when(~fits, "too_large").alias("reason"))


def read_records(body: bytes) -> list[dict]:
    """The objects of a JSON body; ValueError if it holds anything else or none."""
    text = body.decode("utf-8").removeprefix("\ufeff").strip(SPACE)

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decoder = json.JSONDecoder(parse_constant=refuse, parse_int=lambda x: int(x) if len(x) <= LONGEST_INTEGER else float(x))
    try:
        if text.startswith("["):
            records = decoder.decode(text)
        else:
            records, at, space = [], 0, re.compile(f"[{SPACE}]*")
            while at < len(text):
                record, at = decoder.raw_decode(text, at)
                records.append(record)
                at = space.match(text, at).end()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if not records or not all(isinstance(record, dict) for record in records):
        raise ValueError("not a list of objects")
    return records


def _whole(text: str) -> str:
    """The text with halves of surrogate pairs replaced: JSON can write them, but they aren't characters."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _cell(value: object) -> str | None:
    """A member as a cell: texts as they are, null tokens as null, other values as compact JSON."""
    if value is None or (isinstance(value, str) and value in NA_TOKENS):
        return None
    return _whole(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def parse_json_files(uploads: DataFrame, screen: DataFrame) -> DataFrame:
    """Cells of every accepted file, like those of ``landing.parse_files``.

    A failed file gives one row with parse_ok 0.  Each other file also has one row without a
    column, so that records without members are known too.
    """
    files = uploads.select("file_id", "body").join(screen.where("accepted").select("file_id"), "file_id")

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=PARSED_SCHEMA.names).astype({"n_records": "Int64", "n_columns": "Int32", "record_number": "Int64", "column_number": "Int32"})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for file_id, body in zip(batch["file_id"], batch["body"], strict=True):
                try:
                    records = read_records(bytes(body))
                except ValueError:
                    out.append((file_id, 0, None, None, None, None, None, None))
                    continue
                columns = {name: i for i, name in enumerate(dict.fromkeys(name for record in records for name in record))}
                size = (file_id, 1, len(records), len(columns))
                out.append((*size, None, None, None, None))
                for number, record in enumerate(records):
                    out += [(*size, number, columns[name], _whole(name), _cell(value)) for name, value in record.items()]
                    if len(out) >= CELLS_PER_FRAME:
                        yield frame(out)
                        out = []
            yield frame(out)

    return files.mapInPandas(parse, PARSED_SCHEMA)
