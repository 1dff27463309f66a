"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned, not given: beginnings of words that labelled toxic texts hold far
more often than others.  Features are the density and weight of lexicon words, how many
stand near a second person, and the shares of capitals, marks and disguised words.  The
lexicon, the trees and the calibration each learn from other rows.

A null or empty text has no features but still gets a score.  Without labels of both kinds
every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm import words as w
from insightspark.llm.quality import labelled_sample

#: Labelled rows that training reads at most, picked by a hash of their id.
TRAINING_ROWS = 16_000
#: Word beginnings that the lexicon holds at most.
LEXICON_SIZE = 2_000
#: Bytes of the beginnings that are tried, besides whole words.
BEGINNINGS = (3, 4, 5, 6)
NEAR = 5
TOXIC_AT = 0.3
SECOND_PERSON = "you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer ti tú tus usted ustedes vosotros"


def _hits(texts: w.Texts) -> tuple[w.Words, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of the lower-cased texts, and per kind of beginning the words that have it and its hash."""
    lower = w.Texts(w.FOLD[texts.data], texts.offsets, texts.row)
    sums = w.byte_sums(lower)
    words = w.split_words(lower, w.BY_SYMBOL, sums)
    found = [(np.arange(len(words.starts)), words.hashes)]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        found.append((longer, w.span_hashes(sums, words.starts[longer], words.starts[longer] + size)))
    return words, found


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of toxic word beginnings and their log odds."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column("label")) > 0
            for texts in w.pieces(batch.column("text")):
                words, found = _hits(texts)
                owner = words.texts()
                pairs = np.unique(np.concatenate([np.stack([owner[at].astype(np.uint64), h], axis=1) for at, h in found]), axis=0)
                label = toxic[texts.row + pairs[:, 0].astype(np.int64)]
                gram, place = np.unique(pairs[:, 1], return_inverse=True)
                counts = [np.bincount(place[label == kind], minlength=len(gram)) for kind in (True, False)]
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), *map(pa.array, counts)], names=["gram", "toxic", "clean"])

    totals = {bool(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (totals.get(True, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(False, 0) + 1))
    best = (
        sample.select("text", "label").mapInArrow(rows, "gram long, toxic long, clean long")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("odds", odds).where("toxic >= 3 and odds > 2 and toxic * odds >= 16")
        .orderBy(F.desc(F.col("toxic") * F.col("odds")), "gram").limit(LEXICON_SIZE).select("gram", "odds").collect()
    )
    grams = np.array([r["gram"] for r in best], dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.array([r["odds"] for r in best])[order]


def features(texts: w.Texts, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of dense features per text."""
    grams, odds = lexicon
    words, found = _hits(texts)
    weight = np.zeros(len(words.starts))
    for at, hashes in found if len(grams) else []:
        place = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
        known = grams[place] == hashes
        weight[at[known]] = np.maximum(weight[at[known]], odds[place[known]])
    person = np.isin(words.hashes, _person_hashes())
    close = w.covered(np.maximum(np.flatnonzero(person) - NEAR, 0), 2 * NEAR + 1, len(weight) + 2 * NEAR + 1)[: len(weight)]
    data, at = texts.data, words.offsets
    kinds = [(data >= 65) & (data <= 90), data == 33, (data > 32) & (data < 48) | (data > 57) & (data < 65), (data >= 48) & (data <= 57)]
    digits = np.append(0, np.cumsum(kinds[3]))
    mixed = digits[words.ends] - digits[words.starts]
    disguised = (mixed > 0) & (mixed < words.ends - words.starts)
    count, chars = np.maximum(words.counts(), 1), np.maximum(np.diff(texts.offsets), 1)
    hits = w.span_totals(weight > 0, at)
    top = np.zeros(len(texts))
    np.maximum.at(top, words.texts(), weight)
    columns = [hits, hits / count, w.span_totals(weight, at), top, w.span_totals((weight > 0) & close, at), w.span_totals(person, at) / count]
    columns += [texts.totals(kind) / chars for kind in kinds[:3]] + [w.span_totals(disguised, at) / count, np.log1p(words.counts())]
    return np.stack([np.asarray(c, dtype=np.float64) for c in columns], axis=1)


def _person_hashes() -> np.ndarray:
    texts = next(w.pieces(pa.array([SECOND_PERSON])))
    return w.split_words(texts, w.BY_SYMBOL).hashes


def with_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rows with their text replaced by dense features."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                own, values = batch.slice(texts.row, len(texts)), features(texts, lexicon)
                offsets = pa.array(np.arange(len(texts) + 1) * values.shape[1], pa.int32())
                columns = [own.column(f.name) for f in kept] + [pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in kept], "features"])

    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in kept], "features array<double>"])
    return docs.mapInArrow(rows, schema).withColumn("features", array_to_vector("features"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per text: its id, a calibrated score from 0 to 1, and whether it counts as toxic."""
    sample = labelled_sample(docs, labels, "toxic", TRAINING_ROWS).persist()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    try:
        kinds = {(r["part"], r["label"]) for r in sample.select(F.expr("int(fold >= 40) + int(fold >= 80)").alias("part"), "label").distinct().collect()}
        if not {(part, label) for part in (0, 1) for label in (0.0, 1.0)} <= kinds:
            return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
        lexicon = learn_lexicon(sample.where("fold < 40"))
        known = with_features(sample.where("fold >= 40").select("text", "label", "fold"), lexicon).persist()
        trees = GBTClassifier(maxIter=12, maxDepth=3, seed=1).fit(known.where("fold < 80"))
        chance = vector_to_array("probability")[1].alias("chance")
        # Where no row is left to calibrate on, the rows of the trees have to do.
        rest = known.where("fold >= 80") if {(2, 0.0), (2, 1.0)} <= kinds else known
        steps = IsotonicRegression(featuresCol="chance").fit(trees.transform(rest).select("label", chance))
        known.unpersist()
    finally:
        sample.unpersist()
    scored = steps.transform(trees.transform(with_features(docs, lexicon)).select("doc_id", chance))
    # A hundredth of the trees' own chance keeps texts of one calibrated step in order.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("prediction") + 0.01 * F.col("chance")))
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))
