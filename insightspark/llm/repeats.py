"""Substring dedup: removes long word runs that an earlier document has too.

Every run of 50 words is an edge of a De Bruijn graph, from its first 49 words to its last
49.  Following edges mostly hold the same rarest 20-word run, their anchor; a path of edges
with one anchor travels and is compared as a whole, and all paths with that anchor meet in
one fragment.  An edge that also starts in a document with a smaller id is repeated.
Repeated edges that follow each other, in the document and in its source, are compacted to
one span; joining the spans by document gives the words to remove.  A span names its source
document and place, so that it can be looked up and verified.

Windows are judged on the input, so copies of copies go as well.  A null text has no words.
Rows without an id are neither cut nor sources.  Rows that repeat an id count as one
document, and each is cut alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm import fragments as fr
from insightspark.llm import words as w

WINDOW = 50
ANCHOR = 20

_RUN = np.dtype([("doc", "<i8"), ("anchor", "<u8"), ("start", "<i4"), ("count", "<i4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4"), ("source", "<i8"), ("source_start", "<i4")])


def _least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each value and the ``n - 1`` after it."""
    out, width = values.copy(), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = np.minimum(out[:-step], out[step:])
        width += step
    return out


def _edges(texts: w.Texts, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, place, anchor and hash of every window of the texts."""
    words = w.split_words(texts)
    at, hashes = words.windows(WINDOW)
    runs_at, runs = words.windows(ANCHOR)
    anchors = np.full(len(words.starts) + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    anchors[runs_at] = runs
    owner = words.texts()[at]
    return ids[owner], (at - words.offsets[owner]).astype(np.int32), _least_of_next(anchors, WINDOW - ANCHOR + 1)[at], hashes


def _repeated_spans(docs: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the windows that a smaller id has too, and which windows these are.

    Windows come in the order of their documents and places.
    """
    at, begins = fr.equal_runs(keys)
    sizes = np.diff(np.append(begins, len(at)))
    order = np.lexsort((places[at], docs[at], np.repeat(np.arange(len(begins)), sizes)))
    at = at[order]
    source = np.repeat(at[begins], sizes)
    later = docs[at] > docs[source]
    hit, source = at[later], source[later]
    order = np.argsort(hit)
    hit, source = hit[order], source[order]
    follows = np.zeros(len(hit), dtype=bool)
    follows[1:] = (docs[hit[1:]] == docs[hit[:-1]]) & (places[hit[1:]] == places[hit[:-1]] + 1)
    follows[1:] &= (docs[source[1:]] == docs[source[:-1]]) & (places[source[1:]] == places[source[:-1]] + 1)
    first = np.flatnonzero(~follows)
    last = np.append(first[1:], len(hit)) - 1
    spans = np.zeros(len(first), dtype=_SPAN)
    if len(first):
        spans["doc"], spans["start"], spans["end"] = docs[hit[first]], places[hit[first]], places[hit[last]] + WINDOW
        spans["source"], spans["source_start"] = docs[source[first]], places[source[first]]
    repeated = np.zeros(len(docs), dtype=bool)
    repeated[hit] = True
    return spans, repeated


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of words that a document with a smaller id has too, and where that one has them."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    fragments = fr.fragment_count(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for holders, places, anchors, hashes in fr.blocks(batches, _edges):
            settled, repeated = _repeated_spans(holders, places, hashes)
            holders, places, anchors, hashes = (x[~repeated] for x in (holders, places, anchors, hashes))
            # Anchors are minima, so their own leading bits are mostly zero; mixed, they spread over all fragments.
            order = np.argsort(fr.fragment_of(w.mix(anchors), fragments), kind="stable")
            holders, places, anchors, hashes = (x[order] for x in (holders, places, anchors, hashes))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (holders[1:] != holders[:-1]) | (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)
            first = np.flatnonzero(new)
            runs = np.zeros(len(first), dtype=_RUN)
            runs["doc"], runs["anchor"], runs["start"] = holders[first], anchors[first], places[first]
            runs["count"] = np.diff(np.append(first, len(order)))
            present, run_bounds = np.unique(fr.fragment_of(w.mix(runs["anchor"]), fragments), return_index=True)
            bounds = np.append(first[run_bounds], len(order))
            yield fr.packed_rows(present, bounds, runs, np.append(run_bounds, len(runs)), hashes, settled)

    def match(table: pa.Table) -> pa.Table:
        runs = np.frombuffer(fr.joined(table, "runs"), dtype=_RUN)
        before = np.cumsum(runs["count"]) - runs["count"]
        places = np.arange(runs["count"].sum()) - np.repeat(before - runs["start"], runs["count"])
        keys = w.mix(fr.unpack(fr.joined(table, "hashes")) ^ np.repeat(w.mix(runs["anchor"]), runs["count"]))
        spans = _repeated_spans(np.repeat(runs["doc"], runs["count"]), places, keys)[0]
        spans = np.concatenate([np.frombuffer(fr.joined(table, "settled"), dtype=_SPAN), spans])
        return pa.table({name: np.ascontiguousarray(spans[name]) for name in _SPAN.names})

    return docs.mapInArrow(deal, fr.PACKED).groupBy("fragment").applyInArrow(match, "doc long, start int, end int, source long, source_start int")


def _with_spans(docs: DataFrame) -> DataFrame:
    """The rows with all their columns, and as the last two the starts and ends of the spans to remove."""
    doc, starts, ends = (fr.free_name(docs, name) for name in ("_doc", "_starts", "_ends"))
    spans = repeated_spans(docs).groupBy(F.col("doc").alias(doc)).agg(F.collect_list("start").alias(starts), F.collect_list("end").alias(ends))
    return docs.join(spans, F.col("doc_id") == F.col(doc), "left").drop(doc)


def _removed(texts: w.Texts, batch: pa.RecordBatch) -> tuple[w.Words, np.ndarray]:
    """The words of some texts of a batch, and which of them its spans cover."""
    words = w.split_words(texts)
    starts, ends = (column.slice(texts.row, len(texts)) for column in batch.columns[-2:])
    counts = np.array([len(x) if x.is_valid else 0 for x in starts], dtype=np.int64)
    begin = np.repeat(words.offsets[:-1], counts)
    first, last = (np.asarray(x.flatten(), dtype=np.int64) + begin for x in (starts, ends))
    return words, w.covered(first, last - first, len(words.starts))


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many go, and a digest of those that stay, joined by spaces."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                words, gone = _removed(texts, batch)
                digests = [hashlib.sha256(kept).hexdigest() for kept in _kept(texts, words, gone)]
                columns = [pa.array(words.counts()), pa.array(w.span_totals(gone, words.offsets)), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.row, len(texts)), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_spans(docs).mapInArrow(rows, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _kept(texts: w.Texts, words: w.Words, gone: np.ndarray) -> Iterator[bytes]:
    """The words of each text that stay, joined by one space."""
    steps = np.zeros(len(texts.data) + 1, dtype=np.int8)
    steps[words.starts[~gone]] += 1
    steps[words.ends[~gone]] -= 1
    plain = np.where(np.cumsum(steps[:-1], dtype=np.int8) > 0, texts.data, np.uint8(32)).tobytes()
    for begin, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
        yield b" ".join(plain[begin:end].split())


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The rows with all their columns; texts with repeated runs keep their other words, joined by spaces."""
    schema = docs.schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str | None] = []
            for texts in w.pieces(batch.column("text")):
                words, gone = _removed(texts, batch)
                own = batch.column("text").slice(texts.row, len(texts)).to_pylist()
                cut = w.span_totals(gone, words.offsets)
                found += [kept.decode() if n else old for kept, n, old in zip(_kept(texts, words, gone), cut, own, strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(found, batch.schema.field(at).type)).select(schema.names)

    return _with_spans(docs).mapInArrow(rows, schema)
