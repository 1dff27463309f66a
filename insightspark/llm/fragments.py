"""Shared steps of the operators that compare every text with all others.

Map tasks hash the word windows of many texts at once and deal the hashes to fragments, so
that equal hashes meet in one place.  A fragment gets one row of packed bytes from each map
block, not one row per window, and a hash that repeats inside a block is sent once.  So even
a passage that stands in a third of all texts brings a fragment one entry per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insightspark.llm import words as w

#: Characters of text whose windows one fragment holds on average.
FRAGMENT_CHARS = 8 << 20
#: Bytes of text that a map task hashes before it sends what it has.
BLOCK_BYTES = 8 << 20

PACKED = "fragment int, runs binary, hashes binary, settled binary"


def store(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back, as ``schema`` if given; this also cuts its lineage."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have, made from ``name``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or set on the context."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return folder.rstrip("/")


def fragment_count(docs: DataFrame) -> int:
    """Fragments for a table of texts: each holds about as much, however large the table is."""
    chars = docs.select(F.sum(F.char_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // FRAGMENT_CHARS + 1)


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of each hash, by its leading bits."""
    return (((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int32)


def pack(hashes: np.ndarray) -> bytes:
    """The low 48 bits of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Packed hashes as 64-bit values."""
    out = np.zeros((len(packed) // 6, 4), dtype=np.uint16)
    out[:, :3] = np.frombuffer(packed, dtype=np.uint16).reshape(-1, 3)
    return out.view(np.uint64).reshape(-1)


def blocks(batches: Iterator[pa.RecordBatch], read: Callable[[w.Texts, np.ndarray], tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``read`` makes of the texts and their ids, joined up to a bounded size."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for texts in w.pieces(batch.column("text")):
            held.append(read(texts, ids[texts.row : texts.row + len(texts)]))
            size += len(texts.data) + 100 * len(texts)
            if size >= BLOCK_BYTES:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def packed_rows(fragment: np.ndarray, bounds: np.ndarray, runs: np.ndarray, run_bounds: np.ndarray, hashes: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    """One row per fragment, and one that carries what the block has already settled."""
    rows = [(int(f), runs[a:b].tobytes(), pack(hashes[c:d]), None) for f, a, b, c, d in zip(fragment, run_bounds[:-1], run_bounds[1:], bounds[:-1], bounds[1:], strict=True)]
    if len(settled):
        rows.append((int(fragment[len(fragment) // 2]) if len(fragment) else 0, b"", b"", settled.tobytes()))
    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names=["fragment", "runs", "hashes", "settled"]
    )


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys that occur more than once, in key order, and where each key's places begin."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    inside = same[1:] | same[:-1]
    return order[inside], np.flatnonzero(~same[:-1][inside])


def joined(table: pa.Table, name: str) -> bytes:
    """The packed bytes of a column over all rows of a fragment."""
    return b"".join([x for x in table.column(name).to_pylist() if x])
