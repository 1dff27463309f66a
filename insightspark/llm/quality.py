"""Quality rules: fixed text measures, then a calibrated classifier trained on labelled rows.

A text fails the base rules when it has too few words or repeats itself too much.  The
others are judged by logistic regression over hashed word and character n-grams.  Its
margin is calibrated on rows it did not learn from, and a text is rejected when the
probability of low quality reaches a fixed threshold.

A null or empty text has no words and fails.  Repeated rows are each judged alike.
Without labels of both kinds there is nothing to learn, and only the base rules count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insightspark.llm import words as w
from insightspark.llm.fragments import store

#: Labelled rows that training reads at most, picked by a hash of their id.
TRAINING_ROWS = 12_000
#: Hash buckets of each n-gram family: words, word pairs, three characters.
BUCKETS = 1 << 13
#: Shares of n-grams are small; this brings them to the size that the penalty on weights expects.
SCALE = 20.0
#: A text is rejected when low quality is at least this likely.
REJECT_AT = 0.6
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass
class Classifier:
    """Weights per bucket and the calibrated line from margin to log odds of low quality."""

    weights: np.ndarray
    slope: float
    intercept: float


def _families(texts: w.Texts, words: w.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each n-gram family, and where each text's buckets begin."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    yield (words.hashes >> shift).astype(np.int64), words.offsets
    at, pairs = words.windows(2)
    yield (pairs >> shift).astype(np.int64) + BUCKETS, np.searchsorted(at, words.offsets)
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum(texts.totals(texts.code_points()))])
    mixed = np.zeros(len(chars), dtype=np.uint32)
    if len(chars) > 2:
        mixed[:-2] = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x85EBCA77) + chars[2:]
    ends = begins[1:][np.diff(begins) > 0]
    mixed[ends - 1] = 0
    mixed[np.maximum(ends - 2, 0)] = 0
    yield ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64) + 2 * BUCKETS, begins


#: The fields of a sparse vector as tables hold them, so that Spark reads them as vectors.
FEATURES = "label double, fold int, features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text a sparse vector: the buckets it fills and the share of its n-grams in each."""
    for batch in batches:
        for texts in w.pieces(batch.column("text")):
            words = w.split_words(texts)
            keys, shares = [], []
            for buckets, offsets in _families(texts, words):
                counts = np.diff(offsets)
                own = np.repeat(np.arange(len(texts)), counts)
                key, n = np.unique(own * 3 * BUCKETS + buckets[offsets[0] : offsets[-1]], return_counts=True)
                keys.append(key)
                shares.append(SCALE * n / counts[key // (3 * BUCKETS)])
            order = np.argsort(np.concatenate(keys))
            key, share = np.concatenate(keys)[order], np.concatenate(shares)[order]
            offsets = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * 3 * BUCKETS), pa.int32())
            vectors = pa.StructArray.from_arrays(
                [
                    pa.array(np.zeros(len(texts), dtype=np.int8)),
                    pa.array(np.full(len(texts), 3 * BUCKETS, dtype=np.int32)),
                    pa.ListArray.from_arrays(offsets, pa.array((key % (3 * BUCKETS)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(share)),
                ],
                names=["type", "size", "indices", "values"],
            )
            label, fold = (batch.column(name).slice(texts.row, len(texts)) for name in ("label", "fold"))
            yield pa.RecordBatch.from_arrays([label, fold, vectors], names=["label", "fold", "features"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts, picked by a hash of the id, with a hash fold from 0 to 99."""
    picked = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label"))
        .where("_id is not null and label is not null")
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "text", "label", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(100)).cast("int").alias("fold"))
    )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier | None:
    """Fit on three quarters of the labelled sample, calibrate on the rest; None without both labels."""
    # Imported here, so that the Python workers, which import this module, don't load it.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.linalg import VectorUDT

    features = (
        labelled_sample(docs, labels.withColumn("low", 1 - F.col("quality")), "low", rows)
        .select("text", "label", "fold")
        .mapInArrow(_feature_rows, FEATURES)
    )
    # Stored in between and read as vectors, so that fitting needs neither Python workers nor a cache of its own.
    found = store(features, "features", StructType().add("label", "double").add("fold", "integer").add("features", VectorUDT()))
    kinds = {(r["learns"], r["label"]) for r in found.select((F.col("fold") < 75).alias("learns"), "label").distinct().collect()}
    if {label for learns, label in kinds if learns} != {0.0, 1.0}:
        return None
    model = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False).fit(found.where("fold < 75"))
    slope, intercept = 1.0, float(model.intercept)
    if {label for learns, label in kinds if not learns} == {0.0, 1.0}:
        margin = array_to_vector(F.array(vector_to_array("rawPrediction")[1]))
        judged = model.transform(found.where("fold >= 75")).select("label", margin.alias("features"))
        line = LogisticRegression(regParam=1e-3).fit(judged)
        if line.coefficients[0] > 0:
            slope = float(line.coefficients[0])
            intercept = slope * float(model.intercept) + float(line.intercept)
    return Classifier(model.coefficients.toArray(), slope, intercept)


def _margins(texts: w.Texts, words: w.Words, weights: np.ndarray) -> np.ndarray:
    """Sum over the families of the mean weight of a text's n-grams."""
    out = np.zeros(len(texts))
    for buckets, offsets in _families(texts, words):
        out += SCALE * w.span_totals(weights[buckets], offsets) / np.maximum(np.diff(offsets), 1)
    return out


def measure(texts: w.Texts, model: Classifier | None) -> dict[str, np.ndarray]:
    """The base measures and the verdict of each text."""
    sums = w.byte_sums(texts)
    words = w.split_words(texts, sums=sums)
    n_words = words.counts()
    in_word = w.BY_SPACE[texts.data]

    at, windows = words.windows(5)
    twice = w.repeated(words.texts()[at], windows)
    n_repeat = w.span_totals(w.covered(at[twice], 5, len(words.starts)), words.offsets)

    breaks = texts.data == 10
    line_starts = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(breaks) + 1]))
    line_ends = np.append(line_starts[1:], len(texts.data))
    closed = (line_ends > line_starts) & (line_ends > 0)
    closed[closed] = breaks[line_ends[closed] - 1]
    line_ends = line_ends - closed
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(texts.offsets, line_starts, side="right") - 1
    lines = w.mix(w.span_hashes(sums, line_starts, line_ends) + w.mix(line_text.astype(np.uint64) + np.uint64(1)))
    first = np.unique(lines, return_index=True)[1]
    n_lines = np.bincount(line_text, minlength=len(texts)) - np.bincount(line_text[first], minlength=len(texts))

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    low = np.zeros(len(texts))
    if model is not None:
        low = 1 / (1 + np.exp(-np.clip(model.slope * _margins(texts, words, model.weights) + model.intercept, -500, 500)))
    return {
        "n_words": n_words,
        "word_chars": texts.totals(in_word & texts.code_points()),
        "n_symbols": texts.totals(_SYMBOLS[texts.data]),
        "n_dup_lines": n_lines,
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & (low < REJECT_AT),
        "low_quality": low,
    }


SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, low_quality double"
)


def quality_measures(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """One row per text: its measures, the probability of low quality and whether it is kept."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                found = {k: pa.array(v) for k, v in measure(texts, model).items()}
                ids = batch.column("doc_id").slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *found.values()], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, SCHEMA)


def keep_good(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The rows whose text is kept, with all their columns; only the texts go through Python."""

    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        found = [measure(texts, model)["kept"] for texts in w.pieces(column)]
        return pa.array(np.concatenate([np.zeros(0, dtype=bool), *found]))

    return docs.where(kept("text"))
