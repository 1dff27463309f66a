"""Benchmark decontamination: find, drop or cut training text that repeats test items.

Every run of ten consecutive words of a test item, lower-cased, is hashed into a set that
is broadcast; an item with fewer words counts as one shorter run.  Each document's own
runs are looked up there, and a match is verified word by word.

The set is sent in blocks of bounded size, and documents pass the blocks one after the
other, so test items of any number need no shuffle and no larger broadcast.

A null text has no words.  Repeated items count once by their id; an item without an id
marks words but is not listed.  Without test items nothing is marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm import words as w

WINDOW = 10
#: Bytes of test items whose runs are broadcast together.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 20


@dataclass
class Runs:
    """Word runs of one length: hash to the run's words and the items that hold it."""

    found: dict[int, tuple[bytes, set[str]]] = field(default_factory=dict)
    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    filter: np.ndarray = field(default_factory=lambda: np.zeros(1 << _FILTER_BITS, dtype=bool))

    def close(self) -> None:
        """Fix the sorted hashes and the bit filter that most lookups stop at."""
        self.hashes = np.sort(np.fromiter(self.found, dtype=np.uint64, count=len(self.found)))
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` that hold a known run."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        return at[self.hashes[place] == hashes[at]]


def _plain(texts: w.Texts) -> w.Texts:
    """Lower-cased texts with one kind of separator."""
    lower = w.FOLD[texts.data]
    return w.Texts(np.where(w.BY_SYMBOL[lower], lower, np.uint8(32)), texts.offsets, texts.row)


def _words_of(data: np.ndarray, start: int, end: int) -> bytes:
    return b" ".join(data[start:end].tobytes().split())


def item_runs(items: list[tuple[str | None, str | None]]) -> dict[int, Runs]:
    """Runs of the items by their length."""
    out: dict[int, Runs] = {}
    for texts in w.pieces(pa.array([text for _, text in items], pa.string())):
        texts = _plain(texts)
        words = w.split_words(texts, w.BY_SYMBOL)
        counts, owner = words.counts(), words.texts()
        for n in {min(int(c), WINDOW) for c in counts if c}:
            runs = out.setdefault(n, Runs())
            for at, code in zip(*words.windows(n), strict=True):
                if n == WINDOW or counts[owner[at]] == n:
                    item = items[texts.row + owner[at]][0]
                    run = runs.found.setdefault(int(code), (_words_of(texts.data, words.starts[at], words.ends[at + n - 1]), set()))
                    run[1].update([] if item is None else [item])
    for runs in out.values():
        runs.close()
    return out


def blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[dict[int, Runs]]:
    """Runs of the test items, ``limit`` bytes of items at a time."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        held.append((item, text))
        size += len(text.encode())
        if size >= limit:
            yield item_runs(held)
            held, size = [], 0
    yield item_runs(held)


def scan(texts: w.Texts, runs: dict[int, Runs]) -> tuple[w.Texts, w.Words, np.ndarray, list[set[str]]]:
    """The plain texts, their words, which words are hit, and the items found in each text."""
    texts = _plain(texts)
    words = w.split_words(texts, w.BY_SYMBOL)
    owner, hit = words.texts(), np.zeros(len(words.starts), dtype=bool)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for n, known in runs.items():
        at, codes = words.windows(n)
        true = []
        for place in known.matches(codes):
            first = at[place]
            run, holders = known.found[int(codes[place])]
            if _words_of(texts.data, words.starts[first], words.ends[first + n - 1]) == run:
                true.append(first)
                items[owner[first]] |= holders
        hit |= w.covered(np.array(true, dtype=np.int64), n, len(hit))
    return texts, words, hit, items


FOUND = "doc_id long, text string, n_words long, hit_words array<int>, items array<string>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, limit: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its number of words, places of the words that test items share, and those items."""
    out = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
        F.lit([]).cast("array<int>").alias("hit_words"), F.lit([]).cast("array<string>").alias("items"),
    )
    for runs in blocks(benchmark, limit):
        shared = docs.sparkSession.sparkContext.broadcast(runs)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in w.pieces(batch.column("text")):
                    own = batch.slice(texts.row, len(texts))
                    _, words, hit, items = scan(texts, shared.value)
                    places = np.flatnonzero(hit)
                    cuts = np.searchsorted(places, words.offsets)
                    places = places - np.repeat(words.offsets[:-1], np.diff(cuts))
                    hits = [places[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    hits = [np.union1d(a, b) if a else b for a, b in zip(own.column("hit_words").to_pylist(), hits, strict=True)]
                    items = [sorted({*a, *b}) for a, b in zip(own.column("items").to_pylist(), items, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [own.column("doc_id"), own.column("text"), pa.array(words.counts()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                        names=["doc_id", "text", "n_words", "hit_words", "items"],
                    )

        out = out.mapInArrow(rows, FOUND)
    return out.drop("text")


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words shared with test items, those items, and whether there are any."""
    return find_leaks(docs, benchmark).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, limit: int = BLOCK_BYTES) -> DataFrame:
    """The documents that share no run of words with a test item, with all their columns."""
    for runs in blocks(benchmark, limit):
        shared = docs.sparkSession.sparkContext.broadcast(runs)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = []
                for texts in w.pieces(batch.column("text")):
                    _, words, hit, _ = scan(texts, shared.value)
                    clean.append(w.span_totals(hit, words.offsets) == 0)
                if clean:
                    yield batch.filter(pa.array(np.concatenate(clean)))

        docs = docs.mapInArrow(rows, docs.schema)
    return docs


def cut_leaks(docs: DataFrame, benchmark: DataFrame, limit: int = BLOCK_BYTES) -> DataFrame:
    """The documents without the stretches they share with test items; other columns stay."""
    for runs in blocks(benchmark, limit):
        shared = docs.sparkSession.sparkContext.broadcast(runs)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts_out: list[str | None] = []
                for texts in w.pieces(batch.column("text")):
                    _, words, hit, _ = scan(texts, shared.value)
                    gone = np.zeros(len(texts.data) + 1, dtype=np.int64)
                    np.add.at(gone, words.starts[hit], 1)
                    np.add.at(gone, words.ends[hit], -1)
                    # Separators between two hit words of one text go with them.
                    inner = np.flatnonzero(hit[:-1] & hit[1:] & (words.texts()[:-1] == words.texts()[1:]))
                    np.add.at(gone, words.ends[inner], 1)
                    np.add.at(gone, words.starts[inner + 1], -1)
                    stays = np.cumsum(gone)[:-1] == 0
                    ends = np.concatenate([[0], np.cumsum(texts.totals(stays))])
                    left = texts.data[stays].tobytes()
                    texts_out += [left[a:b].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                at = batch.schema.get_field_index("text")
                texts_out = [new if valid else None for valid, new in zip(batch.column(at).is_valid().to_pylist(), texts_out, strict=True)]
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts_out, batch.schema.field(at).type))

        docs = docs.mapInArrow(rows, docs.schema)
    return docs
