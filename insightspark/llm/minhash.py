"""MinHash near-duplicates by an inverted join over signature coordinates.

Each document's set of three-word shingles gets a signature: per coordinate, the least value of
one hash function over the set.  Two sets agree in a coordinate with the probability of their
Jaccard similarity.  Documents are posted under each pair of coordinate and value, and a pair of
documents that collides in enough coordinates is compared on its full sets.

Collisions are counted by prefix and skip merging.  A document's postings are ordered from rare to
common.  A pair that reaches the threshold must meet in one of the first postings of both, so only
these short lists are merged.  The long lists behind them are skipped: whether a pair that has met
also agrees there is looked up in the two signatures.

A large group of near copies would still make pairs with its square.  So equal sets are one
document, and the members of a list are first compared with its leader, the member that has the most
collisions in the whole corpus.  Coordinates in which signatures differ are a distance, so what a
document's distance to the leader rules out is not compared again, and neither is a pair that links
have joined already, or one whose first common shingle, from rare to common, comes too late for a
link.  No link between groups is lost.

At the least similarity that links, 85 percent, a pair misses the threshold of 36 of 64
collisions with a probability of about 10^-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.llm import words as w
from insightspark.llm.components import components
from insightspark.llm.fragments import store

SHINGLE = 3
PERCENT = 85
COORDINATES = 64
#: Coordinates in which two signatures must agree before their sets are compared.
MATCHES = 36

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the texts' shingle sets, and the distinct shingles of each in turn."""
    words = w.split_words(w.Texts(w.FOLD[texts.data], texts.offsets, texts.row))
    at, hashes = words.windows(SHINGLE)
    owner = words.texts()[at]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    if len(short):
        whole = w.span_hashes(w.prefix_sums(words.hashes), words.offsets[short], words.offsets[short + 1])
        owner, hashes = np.append(owner, short), np.append(hashes, whole)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    return np.bincount(owner[first], minlength=len(texts)), hashes[first]


def signatures(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of least hash values for each set that isn't empty; the last bits number the coordinate."""
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.empty((len(begins), COORDINATES), dtype=np.uint64)
    if len(begins):
        for k in range(COORDINATES):
            out[:, k] = np.minimum.reduceat((hashes ^ _SEEDS[0, k]) * _SEEDS[1, k], begins)
    return out // np.uint64(COORDINATES) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)


def _set_hashes(sizes: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each whole set."""
    offsets = np.append(0, np.cumsum(sizes))
    return [w.span_totals(w.mix(hashes ^ seed).view(np.int64), offsets) for seed in _SEEDS[0, :2]]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.reshape(-1).view(np.int64)))


def _signed(docs: DataFrame) -> DataFrame:
    """Per row: size of the set, two hashes of the whole set, and the signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                sizes, hashes = _shingles(texts)
                minima = _lists(signatures(sizes, hashes), np.where(sizes > 0, COORDINATES, 0))
                own = batch.column("doc_id").slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([own, pa.array(sizes), *map(pa.array, _set_hashes(sizes, hashes)), minima], names=["doc_id", "n", "set_a", "set_b", "minima"])

    return docs.mapInArrow(rows, "doc_id long, n long, set_a long, set_b long, minima array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """The distinct shingles of each row, if they are the set that the row names."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                sizes, hashes = _shingles(texts)
                own = [batch.column(c).slice(texts.row, len(texts)) for c in ("doc_id", "set_a", "set_b")]
                named = (own[1].to_numpy(), own[2].to_numpy()) == np.array(_set_hashes(sizes, hashes))
                found = pa.RecordBatch.from_arrays([own[0], pa.array(sizes), _lists(hashes, sizes)], names=["doc_id", "n", "grams"])
                yield found.filter(pa.array(named.all(axis=0)))

    return docs.mapInArrow(rows, "doc_id long, n long, grams array<long>")


def _posted(signed: DataFrame) -> DataFrame:
    """Documents that can reach the threshold: signature, collisions in all, and the postings to merge."""
    posts = signed.select("doc_id", F.explode("minima").alias("post"))
    shared = posts.groupBy("post").agg(F.count("*").alias("df")).where("df > 1")
    held = posts.join(shared, "post").groupBy("doc_id").agg(F.sum("df").alias("collisions"), F.sort_array(F.collect_list(F.struct("df", "post"))).alias("posts"))
    lead = F.transform(F.slice("posts", F.lit(1), F.size("posts") - MATCHES + 1), lambda p: p["post"])
    return held.where(F.size("posts") >= MATCHES).join(signed, "doc_id").select(*signed.columns, "collisions", lead.alias("lead"))


def _distance(a: str, b: str) -> Column:
    """Coordinates in which two signatures differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 0).otherwise(1)), F.lit(0), lambda total, differs: total + differs)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough.  The set of ``a`` travels to that of ``b``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _rare_shingles(sets: DataFrame, listed: DataFrame, percent: int) -> DataFrame:
    """Of the listed documents: how many shingles others share, and the rarest of these.

    Two sets that link have one of these rare shingles in common.  Documents that share too few
    for any link are left out.
    """
    grams = sets.join(listed.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "n", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    ordered = grams.join(shared, "gram").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams"))
    spare = F.size("grams") - F.ceil(F.col("n") * percent / 100)
    rare = F.transform(F.slice("grams", F.lit(1), (spare + 1).cast("int")), lambda g: g["gram"])
    return ordered.where(spare >= 0).select("doc_id", "n", F.size("grams").alias("shared"), rare.alias("rare"))


def _joined(posted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the same documents as all links would."""
    apart = COORDINATES - MATCHES
    listed = posted.select("doc_id", "n", "collisions", F.explode("lead").alias("post"))
    similar = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)

    leaders = listed.groupBy("post").agg(F.max(F.struct("collisions", (-F.col("doc_id")).alias("minus"))).alias("top"), F.count("*").alias("size"))
    leaders = store(leaders.where("size > 1").select("post", (-F.col("top.minus")).alias("leader")), "leaders")
    led = store(listed.join(leaders, "post").select("post", "doc_id", "leader"), "led")
    leading = posted.select(F.col("doc_id").alias("leader"), F.col("n").alias("n_leader"), F.col("minima").alias("minima_leader"))
    pairs = led.where("doc_id != leader").select("doc_id", "leader").distinct().join(posted.select("doc_id", "n", "minima"), "doc_id").join(leading, "leader")
    pairs = store(pairs.select("doc_id", "leader", similar("n", "n_leader").alias("similar"), _distance("minima", "minima_leader").alias("distance")), "distances")
    close = pairs.where(f"similar and distance <= {apart}").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    links = store(_links(close, sets, percent), "links")

    # What the leaders have joined needs no more comparisons inside.
    label = store(components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("label")), "labels")
    of_leader = label.select(F.col("doc_id").alias("leader"), F.col("label").alias("leader_label"))
    marked = led.join(label, "doc_id", "left").join(of_leader, "leader", "left").join(pairs.select("doc_id", "leader", "distance"), ["doc_id", "leader"], "left")
    marked = marked.select(
        "post", "doc_id", F.coalesce("distance", F.lit(0)).alias("distance"), F.coalesce("label", "doc_id").alias("label"),
        (F.coalesce("label", "doc_id") != F.coalesce("leader_label", "leader")).alias("outside"),
    )
    marked = store(marked, "marked")
    # A list whose members all belong to its leader's group has no pair left.
    left = store(marked.join(marked.where("outside").select("post").distinct(), "post", "left_semi"), "left")
    rest = left.join(posted.select("doc_id", "minima", "lead"), "doc_id").join(_rare_shingles(sets, left, percent), "doc_id")
    rest = store(rest, "rest")
    x, y = rest.where("outside").alias("x"), rest.alias("y")
    # Rarer shingles than the first one in common are in no overlap.
    reach = lambda side: F.col(f"{side}.shared") + 1 - F.array_position(f"{side}.rare", F.get(F.array_intersect("x.rare", "y.rare"), 0))
    met = (
        x.join(y, F.col("x.post") == F.col("y.post"))
        .where((F.col("x.label") != F.col("y.label")) & (~F.col("y.outside") | (F.col("x.doc_id") < F.col("y.doc_id"))))
        .where((F.abs(F.col("x.distance") - F.col("y.distance")) <= apart) & similar("x.n", "y.n"))
        .where((100 + percent) * F.least(reach("x"), reach("y")) >= percent * (F.col("x.n") + F.col("y.n")))
        # A pair is made by the first list in which it meets.
        .where((F.array_intersect("x.lead", "y.lead")[0] == F.col("x.post")) & (_distance("x.minima", "y.minima") <= apart))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )
    return links.unionByName(_links(met, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: size of its shingle set, the least id that links lead to, and whether it stays.

    Documents link when their sets of three-word shingles have a Jaccard similarity of ``percent``
    or more, which must not be below 85.  A-Z count as lower case.  A text with fewer words is one
    shingle; a null text or one without words has an empty set and no links.

    Rows without an id take no part.  Of rows that repeat an id the one with the largest set counts.
    Texts of any length are taken whole.  Other columns do no harm.  No rows give no rows.
    """
    if percent < PERCENT:
        raise ValueError(f"signatures find similarities of {PERCENT} percent or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = store(_signed(docs).groupBy("doc_id").agg(F.max(F.struct("n", "set_a", "set_b", "minima")).alias("own")).select("doc_id", "own.*"), "signatures")
    equal = ["n", "set_a", "set_b"]
    first = store(signed.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("first")), "distinct")
    posted = store(_posted(signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")), "posted")
    sets = store(_sets(docs.join(posted.select("doc_id", "set_a", "set_b"), "doc_id")), "sets")
    found = components(_joined(posted, sets, percent)).select(F.col("node").alias("first"), "component")
    member = store(first.join(found, "first", "left").select(*equal, F.coalesce("component", "first").alias("component")), "members")
    component = F.coalesce("component", "doc_id")
    return signed.join(member, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
