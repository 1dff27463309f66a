"""N-gram Jaccard join: links documents whose sets of five-word shingles overlap by 80 percent.

The shingles' hashes are cut into fragments, and each fragment counts which documents share
a shingle with another one.  Summed per document, these counts leave only documents that
share enough to have a partner.  Documents with equal sets become one.

The rest are joined by the global order of shingles, rarest first: two sets that overlap
enough share a shingle among their first ones.  Such a pair's overlap is counted over both
whole sets, which are cut into parts by hash so that each count compares short arrays.

A large group of near copies has a number of pairs that grows with its square.  So its
members are first compared with one leader.  After that only pairs that are not yet in one
component, and whose counts still allow a link, are compared.  No link between components
is lost.

A null or empty text has an empty set and no links.  Rows without an id take no part.  Rows
that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightspark.llm import fragments as fr
from insightspark.llm import words as w
from insightspark.llm.components import components

SHINGLE = 5
PERCENT = 80
#: Parts of the shingle order in which the overlap of a pair is counted.
PARTS = 8

_FACTS = np.dtype([("doc", "<i8"), ("size", "<i8"), ("signature", "<i8"), ("shared", "<i8")])
#: Stands for documents of one map block that share a shingle.
_SEVERAL = np.iinfo(np.int64).min


def _shingles(texts: w.Texts, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and set sizes of the texts, and the distinct shingles of each in turn."""
    lower = w.Texts(w.FOLD[texts.data], texts.offsets, texts.row)
    words = w.split_words(lower)
    at, hashes = words.windows(SHINGLE)
    owner = words.texts()[at]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    if len(short):
        whole = w.span_hashes(w.prefix_sums(words.hashes), words.offsets[short], words.offsets[short + 1])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    first = np.unique(w.mix(hashes + w.mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    first = first[np.argsort(owner[first], kind="stable")]
    return ids, np.bincount(owner[first], minlength=len(texts)), hashes[first]


def _facts(docs: DataFrame) -> DataFrame:
    """Per document: size of its set, a hash of the whole set, and how many shingles others share."""
    fragments = fr.fragment_count(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, hashes in fr.blocks(batches, _shingles):
            owner = np.repeat(np.arange(len(ids)), sizes)
            facts = np.zeros(len(ids), dtype=_FACTS)
            ends = np.cumsum(sizes)
            sums = np.append(np.uint64(0), np.cumsum(w.mix(hashes)))
            facts["doc"], facts["size"], facts["signature"] = ids, sizes, (sums[ends] - sums[ends - sizes]).view(np.int64)
            places, begins = fr.equal_runs(hashes)
            facts["shared"] = np.bincount(owner[places], minlength=len(ids))
            holders, sent = ids[owner], np.ones(len(hashes), dtype=bool)
            sent[places] = False
            sent[places[begins]] = True
            holders[places] = _SEVERAL
            holders, hashes = holders[sent], hashes[sent]
            part = fr.fragment_of(hashes, fragments)
            order = np.argsort(part, kind="stable")
            present, bounds = np.unique(part[order], return_index=True)
            bounds = np.append(bounds, len(order))
            yield fr.packed_rows(present, bounds, holders[order], bounds, hashes[order], facts)

    def count(table: pa.Table) -> pa.Table:
        settled = np.frombuffer(fr.joined(table, "settled"), dtype=_FACTS)
        holders = np.frombuffer(fr.joined(table, "runs"), dtype=np.int64)
        held = holders[fr.equal_runs(fr.unpack(fr.joined(table, "hashes")))[0]]
        ids, shared = np.unique(held[held != _SEVERAL], return_counts=True)
        found = np.zeros(len(ids), dtype=_FACTS)
        found["doc"], found["size"], found["shared"] = ids, -1, shared
        found = np.concatenate([settled, found])
        part = fr.fragment_of(w.mix(found["doc"].astype(np.uint64)), fragments)
        found = found[np.argsort(part, kind="stable")]
        present, begins = np.unique(np.sort(part), return_index=True)
        bounds = np.append(begins, len(found))
        packed = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"part": pa.array(present, pa.int32()), "facts": pa.array(packed, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        facts = np.frombuffer(fr.joined(table, "facts"), dtype=_FACTS)
        facts = facts[np.lexsort((-facts["size"], facts["doc"]))]
        begins = np.flatnonzero(np.append(True, facts["doc"][1:] != facts["doc"][:-1]))
        known = facts[begins]
        shared = np.add.reduceat(facts["shared"], begins)
        return pa.table({"doc_id": known["doc"].copy(), "n": known["size"].copy(), "signature": known["signature"].copy(), "shared": shared})

    return (
        docs.mapInArrow(deal, fr.PACKED)
        .groupBy("fragment")
        .applyInArrow(count, "part int, facts binary")
        .groupBy("part")
        .applyInArrow(total, "doc_id long, n long, signature long, shared long")
    )


def _sets(docs: DataFrame) -> DataFrame:
    """Rows of a document, its set size and one array of its distinct shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                own = batch.column("doc_id").slice(texts.row, len(texts))
                _, sizes, hashes = _shingles(texts, np.zeros(len(texts)))
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                yield pa.RecordBatch.from_arrays([own, pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))], names=["doc_id", "n", "grams"])

    return docs.mapInArrow(rows, "doc_id long, n long, grams array<long>").dropDuplicates(["doc_id"])


def _ordered_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Documents that can have a partner: their shared shingles, rarest first, and how many lead."""
    sets = fr.store(_sets(docs), "sets")
    grams = sets.select("doc_id", "n", F.explode("grams").alias("gram"))
    often = fr.store(grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1"), "frequencies")
    needed = F.ceil(F.col("n") * percent / 100)
    return (
        grams.join(often, "gram")
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams"))
        .select("doc_id", "n", F.size("grams").alias("shared"), F.transform("grams", lambda g: g["gram"]).alias("grams"))
        .where(F.col("shared") >= needed)
        .withColumn("lead", (F.col("shared") - needed + 1).cast("int"))
    )


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that link: overlaps are counted in each part of the sets, cut by hash, and summed."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.filter("grams", lambda g: F.pmod(g, F.lit(PARTS)) == part))
    cut = fr.store(sets.select("doc_id", "n", parts.alias("parts")), "parts")
    left = cut.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parts").alias("parts_a"))
    right = cut.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("parts").alias("parts_b"))
    counts = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", F.aggregate(counts, F.lit(0), lambda total, count: total + count))
        .where((100 + percent) * F.col("both") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the same documents as all links would."""
    lead = F.slice("grams", F.lit(1), F.col("lead"))
    leads = sets.select("doc_id", "n", "shared", (F.col("shared") / F.col("n")).alias("rank"), F.posexplode(lead).alias("place", "gram"))
    possible = lambda a, b, most="shared": (100 + percent) * F.least(f"{a}.{most}", f"{b}.{most}") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    leaders = leads.groupBy("gram").agg(F.max(F.struct("rank", (-F.col("doc_id")).alias("minus"), "n", "shared")).alias("top"), F.count("*").alias("size"))
    leaders = fr.store(leaders.where("size > 1").select("gram", (-F.col("top.minus")).alias("doc_id"), "top.n", "top.shared"), "leaders")
    near = (
        leads.alias("x").join(leaders.alias("y"), "gram").where((F.col("x.doc_id") != F.col("y.doc_id")) & possible("x", "y"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    )
    links = fr.store(_overlaps(near, sets, percent), "links")

    # A leader that others link to is its own label; any other document takes the least leader it links to.
    heads = links.select(F.col("b").alias("doc_id")).distinct()
    label = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("label")).join(heads, "doc_id", "left_anti")
    marked = leads.join(label, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    marked = marked.join(leaders.select("gram", F.col("doc_id").alias("leader")), "gram").withColumn("apart", F.expr("label != leader"))
    marked = fr.store(marked, "marked")
    unsettled = marked.join(marked.where("apart").select("gram").distinct(), "gram", "left_semi").join(sets.select("doc_id", lead.alias("leads")), "doc_id")
    unsettled = fr.store(unsettled.withColumn("left", F.col("shared") - F.col("place")), "unsettled")
    x, y = unsettled.where("apart").alias("x"), unsettled.alias("y")
    rest = (
        x.join(y, F.col("x.gram") == F.col("y.gram"))
        .where((F.col("x.label") != F.col("y.label")) & (~F.col("y.apart") | (F.col("x.doc_id") < F.col("y.doc_id"))))
        # The first shingle that a pair shares makes the pair; none before it can count for the overlap.
        .where(possible("x", "y", "left") & (F.array_intersect("x.leads", "y.leads")[0] == F.col("x.gram")))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    )
    return links.unionByName(_overlaps(rest, sets, percent))


def near_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: the size of its shingle set and the least id that links lead to."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    facts = fr.store(_facts(docs), "facts")
    close = facts.where(f"n > 0 and 100 * shared >= {percent} * n")
    equal = fr.store(close.groupBy("signature", "n").agg(F.min("doc_id").alias("first")), "equal")
    sets = fr.store(_ordered_sets(docs.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), percent), "ordered")
    found = components(_links(sets, percent)).select(F.col("node").alias("first"), "component")
    member = equal.join(found, "first", "left").select("signature", "n", F.coalesce("component", "first").alias("component_id"))
    member = fr.store(member, "members")
    return (
        close.join(member, ["signature", "n"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
        .unionByName(facts.where(f"not (n > 0 and 100 * shared >= {percent} * n)").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))
    )


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without all but the first of each component; rows without an id stay."""
    name = fr.free_name(docs, "_extra")
    extra = near_components(docs, percent).where("component_id != doc_id").select(F.col("doc_id").alias(name))
    return docs.join(extra, F.col("doc_id") == F.col(name), "left_anti")
