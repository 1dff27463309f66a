"""Personal data: known forms, and identifiers found by the words that stand before them.

Addresses, card and phone numbers of known form are the seeds.  The words before them are
candidate patterns.  A graph joins each pattern with the values that follow it: a value is
trusted if trusted patterns lead to it, a pattern if trusted values follow it.  Spark scores
both sides in turn.  Patterns that stay trusted, and seldom stand before anything else, then
find identifiers of no known form.

A null text holds nothing.  Spans are in code points.  Repeated rows are each searched alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm import fragments as fr
from insightspark.llm import words as w

#: Kinds with a known form, in the order in which their spans are listed.
KINDS = ("email", "ip", "card", "phone")
FOUND = "identifier"
#: A pattern needs this many different seeds, this score, and this share of identifiers after it.
MIN_SEEDS = 5
MIN_SCORE = 0.8
MIN_SHARE = 0.5
ROUNDS = 3

_NAME_AND_SIGN = re.compile(r"[A-Za-z0-9._%+@-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CUE = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+\Z")
_WORD_WITH_DIGIT = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+")
#: What may be an identifier: a word with at least six digits, perhaps closed by a mark.
_IDENTIFIER = re.compile(r"(?=(?:[^0-9]*[0-9]){6})([A-Za-z0-9][A-Za-z0-9./-]{4,38}[A-Za-z0-9])[,.;:!?)]*")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right; each sign is tried once, so long runs of letters cost no more."""
    if "@" not in text:
        return
    for run in _NAME_AND_SIGN.finditer(text):
        start, end = run.span()
        while (sign := text.find("@", start, end)) >= 0:
            domain = _DOMAIN.match(text, sign + 1) if sign > start else None
            if domain:
                yield start, domain.end()
            start = domain.end() if domain else sign + 1


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data of known form, by kind and then by place."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _cue(text: str, start: int) -> str | None:
    """The lower-cased word before a place, if it is short enough to be a pattern."""
    found = _CUE.search(text, max(0, start - 40), start)
    return found[1].lower() if found and found.start() > max(0, start - 40) or found and start <= 40 else None


def identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Words that look like identifiers and are not part of a known span."""
    for word in _WORD_WITH_DIGIT.finditer(text):
        match = _IDENTIFIER.fullmatch(word[0])
        if match:
            start, end = word.start() + match.start(1), word.start() + match.end(1)
            if not any(a < end and start < b for _, a, b in known):
                yield start, end


def instances(docs: DataFrame) -> DataFrame:
    """Each seed and possible identifier: the word before it, a hash of its value, and whether it is a seed."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in map(str, batch.column("text").drop_null()):
                known = known_spans(text)
                spans = [(a, b, True) for _, a, b in known] + [(a, b, False) for a, b in identifiers(text, known)]
                found += [(cue, text[a:b], seed) for a, b, seed in spans if (cue := _cue(text, a))]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["cue", "value", "seed"])

    return docs.select("text").mapInArrow(rows, "cue string, value string, seed boolean").withColumn("value", F.xxhash64("value"))


def _word_uses(docs: DataFrame) -> DataFrame:
    """How often each word stands in the texts, whatever follows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (words,) in fr.blocks(batches, lambda texts, ids: (w.split_words(w.Texts(w.FOLD[texts.data], texts.offsets, texts.row)).hashes,)):
            found, uses = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses)], names=["word", "uses"])

    return docs.mapInArrow(rows, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def _with_words(cues: DataFrame) -> DataFrame:
    """Cues and their counts, with the hash by which their uses are counted."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [w.split_words(texts).hashes for texts in w.pieces(batch.column("cue"))]
            if hashes:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(hashes).view(np.int64))], names=["cue", "n", "word"])

    return cues.select("cue", "n").mapInArrow(rows, "cue string, n long, word long")


def trusted_cues(docs: DataFrame) -> list[str]:
    """Words that stand before personal data and little else."""
    edges = fr.store(instances(docs).groupBy("cue", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n")), "instances")
    often = edges.groupBy("cue").agg(F.count_if("seed").alias("seeds"), F.sum("n").alias("n")).where(F.col("seeds") >= MIN_SEEDS)
    share = F.col("n") / F.greatest("uses", "n")
    cues = fr.store(_with_words(often).join(_word_uses(docs), "word").where(share >= MIN_SHARE).select("cue"), "cues")
    graph, score = edges.join(cues, "cue"), cues.select("cue", F.lit(0.0).alias("score"))
    for _ in range(ROUNDS):
        # A seed is sure; another value is doubted only as far as all words before it are.
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-6), 1 - F.col("score")))))
        values = graph.join(score, "cue").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("trust"))
        score = fr.store(graph.join(values, "value").groupBy("cue").agg(F.avg("trust").alias("score")), "scores")
    return sorted(r["cue"] for r in score.where(F.col("score") >= MIN_SCORE).select("cue").collect())


def found_spans(text: str, cues: frozenset[str], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers after a trusted word that are not part of a known span."""
    return [(FOUND, a, b) for a, b in identifiers(text, known) if _cue(text, a) in cues] if cues else []


def find_private(docs: DataFrame) -> DataFrame:
    """Per text: the number of spans of each known kind, a digest of these, and all spans."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trusted = trusted_cues(docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = frozenset(trusted)
        for batch in batches:
            spans = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                spans.append((known, known + found_spans(text, cues, known)))
            counts = [pa.array([sum(s[0] == kind for s in known) for known, _ in spans], pa.int64()) for kind in KINDS]
            listed = [pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in part[i]) for part in spans], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, *listed], names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = docs.mapInArrow(rows, f"doc_id long, {counts}, base string, spans string")
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
