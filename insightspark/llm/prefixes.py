"""Conversation prefix trie: which beginnings rebuilt conversations share, and what that saves.

A rebuilt conversation is the head of a base conversation followed by the rest of its own turns.
Neither is copied.  Each turn is a number, and a run of turns t0, t1, ... is the element
(length, t0 + t1*B + t2*B^2 + ...) of a monoid whose product joins two runs.  The element of any
run follows from those of two prefixes, so a rebuilt prefix gets its element from a head of the
base and a stretch of the own turns by arithmetic alone, for three primes at once.

Rows with one depth and element are a node of the trie.  Every row refers to the stored turn it
ends with, and a node is accepted only if all turns that its rows refer to have one SHA-256
digest.  Depth by depth this makes equal elements equal conversations.

A node is named after its smallest member.  A conversation names a run of nodes down to its own end,
so the trie falls into chains, and sums over a subtree are sums over the chains of its members.
No step walks the trie level by level.  Long conversations are cut into ranges of turns, and large
groups of equal ones are summed before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insightspark.functions.ordering import running_sums
from insightspark.llm.fragments import store

#: Products of two numbers below these primes fit into 63 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1103515245, 1566083941, 1812433253)
SUMS = [f"sum_{i}" for i in range(len(PRIMES))]
#: Conversations whose ids fall into one block of this width are written into one text for hashing.
ID_BLOCK = 4096

_SCANNED = "conv_id long, part int, depth long, digest binary, chars long, " + ", ".join(f"{name} long" for name in SUMS)


def _power(exponent: Column, i: int) -> Column:
    """``BASES[i]`` to a power, which may be negative, modulo ``PRIMES[i]``."""
    prime = PRIMES[i]
    squares = F.array(*[F.lit(pow(BASES[i], 1 << bit, prime)).cast("long") for bit in range(31)])
    reduced = F.pmod(exponent, F.lit(prime - 1))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(30)),
        F.lit(1).cast("long"),
        lambda product, bit: F.when(F.getbit(reduced, bit) == 1, product * F.get(squares, bit) % prime).otherwise(product),
    )


class _PowerTable:
    """Powers of the bases by exponent, grown as longer conversations arrive."""

    def __init__(self) -> None:
        self.table = np.ones((len(PRIMES), 1), dtype=np.int64)

    def get(self, n: int) -> np.ndarray:
        while self.table.shape[1] < n:
            size = self.table.shape[1]
            steps = [[pow(base, size, prime)] for base, prime in zip(BASES, PRIMES, strict=True)]
            self.table = np.hstack([self.table, self.table * np.array(steps) % np.array(PRIMES)[:, None]])
        return self.table


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation in a sorted partition, and sum them up to each turn."""
    powers, primes = _PowerTable(), np.array(PRIMES)[:, None]
    last, seen, carried = None, 0, np.zeros((len(PRIMES), 1), dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        starts = np.append(0, np.flatnonzero(conv[1:] != conv[:-1]) + 1)
        lengths = np.diff(np.append(starts, len(conv)))
        at = np.arange(len(conv)) - np.repeat(starts, lengths)
        if conv[0] != last:
            seen, carried = 0, np.zeros_like(carried)
        at[: lengths[0]] += seen
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype=np.uint64).reshape(len(conv), -1)
        turns = (digests[:, : len(PRIMES)].T % primes.astype(np.uint64)).astype(np.int64)
        sums = np.cumsum(turns * powers.get(int(at.max()) + 1)[:, at] % primes, axis=1)
        before = np.hstack([np.zeros_like(carried), sums])[:, starts]
        sums -= np.repeat(before, lengths, axis=1)
        sums[:, : lengths[0]] += carried
        sums %= primes
        last, seen, carried = conv[-1], int(at[-1]) + 1, sums[:, -1:].copy()
        columns = [batch.column("conv_id"), batch.column("part"), pa.array(at + 1), batch.column("digest"), batch.column("chars"), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "depth", "digest", "chars", *SUMS])


def turn_sums(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, its digest and length, and the sums up to it.

    Turns stand in order of their number, nulls first, then of role and text.  A null role or text
    is empty.  Rows without a conversation are left out, and repeated rows are turns of their own.
    The rows are sorted by ranges, so a conversation of any length spreads over many tasks.
    """
    spark = turns.sparkSession
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    digest = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256))
    ranged = rows.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role", F.substring("text", 1, 32)
    ).sortWithinPartitions("conv_id", "turn", "role", "text")
    ranged = ranged.select("conv_id", F.spark_partition_id().alias("part"), digest.alias("digest"), F.char_length("text").cast("long").alias("chars"))
    scanned = store(ranged.mapInArrow(_scan, _SCANNED), "turns")
    # Conversations that begin in an earlier partition go on from there; each partition cuts one at most.
    cut = scanned.groupBy("conv_id", "part").agg(F.max("depth").alias("rows"), *[F.max_by(name, "depth").alias(name) for name in SUMS])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("before", F.sum("rows").over(earlier))
    for i, name in enumerate(SUMS):
        cut = cut.withColumn(f"step_{i}", _power(F.coalesce("before", F.lit(0)), i))
        cut = cut.withColumn(f"from_{i}", F.sum(F.col(f"step_{i}") * F.col(name) % PRIMES[i]).over(earlier))
    cut = cut.where("before is not null").select("conv_id", "part", "before", *[f"{kind}_{i}" for i in range(len(SUMS)) for kind in ("step", "from")])
    joined = scanned.join(cut, ["conv_id", "part"], "left")
    sums = [F.coalesce((F.col(f"from_{i}") + F.col(f"step_{i}") * F.col(name)) % PRIMES[i], F.col(name)).alias(name) for i, name in enumerate(SUMS)]
    return joined.select("conv_id", (F.col("depth") + F.coalesce("before", F.lit(0))).alias("depth"), "digest", "chars", *sums)


def rebuilt_prefixes(turns: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with the length of their head, and a row for every prefix that holds a turn.

    ``turns`` comes from ``turn_sums``.  ``heads`` names for each conversation a ``base`` and how
    many of its first turns replace as many own ones.  A row refers to the stored turn it ends
    with by ``source`` and ``place``.
    """
    wanted = heads.where("head > 0").select("conv_id", F.col("base").alias("source"), F.explode(F.sequence(F.lit(1).cast("long"), "head")).alias("place"))
    stored = turns.select(F.col("conv_id").alias("source"), F.col("depth").alias("place"), *SUMS)
    head_rows = wanted.join(stored, ["source", "place"]).select("conv_id", F.col("place").alias("depth"), "source", "place", *SUMS)
    head_rows = store(head_rows, "heads")
    tops = head_rows.groupBy("conv_id").agg(F.count("*").alias("kept"), *[F.max_by(name, "depth").alias(f"top_{i}") for i, name in enumerate(SUMS)])
    replaced = turns.join(heads.select("conv_id", F.col("head").alias("depth")), ["conv_id", "depth"])
    replaced = replaced.select("conv_id", *[F.col(name).alias(f"own_{i}") for i, name in enumerate(SUMS)])
    joint = heads.select("conv_id", "head").join(tops, "conv_id", "left").join(replaced, "conv_id", "left").fillna(0)
    joint = joint.select("*", *[_power(F.col("kept") - F.col("head"), i).alias(f"step_{i}") for i in range(len(SUMS))])
    joint = store(joint, "joints")
    sums = [
        ((F.col(f"top_{i}") + F.col(f"step_{i}") * F.pmod(F.col(name) - F.col(f"own_{i}"), F.lit(prime))) % prime).alias(name)
        for i, (name, prime) in enumerate(zip(SUMS, PRIMES, strict=True))
    ]
    own_rows = turns.join(joint, "conv_id").where("depth > head")
    own_rows = own_rows.select(
        "conv_id", (F.col("depth") - F.col("head") + F.col("kept")).alias("depth"), F.col("conv_id").alias("source"), F.col("depth").alias("place"), *sums
    )
    return joint.select("conv_id", "kept"), store(head_rows.unionByName(own_rows), "prefixes")


def _nodes(prefixes: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes below the root: members, smallest member and length of the last text, each verified."""
    key = ["depth", *SUMS]
    refs = prefixes.groupBy(*key, "source", "place").agg(F.count("*").alias("members"), F.min("conv_id").alias("name"))
    stored = turns.select(F.col("conv_id").alias("source"), F.col("depth").alias("place"), "digest", "chars")
    found = refs.join(stored, ["source", "place"]).groupBy(*key).agg(
        F.sum("members").alias("members"),
        F.min("name").alias("name"),
        F.max("chars").alias("chars"),
        (F.min("digest") == F.max("digest")).alias("equal"),
    )
    checked = F.when(F.col("equal"), F.col("name")).otherwise(F.raise_error(F.lit("different turns share a fingerprint; choose other bases")).cast("long"))
    return found.select(*key, "members", "chars", checked.alias("name"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of the ids that end there, ascending and joined by commas.

    Blocks of ids become texts first.  The texts of a node then pass through one hash in order, so
    a node with any number of ids needs no more memory than one text.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = ends.groupBy("name", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    texts = texts.repartition("name", "depth").sortWithinPartitions("name", "depth", "block")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def batch_of(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"name": name, "depth": depth, "ends_sha256": text} for name, depth, text in done],
                pa.schema([("name", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]),
            )

        for batch in batches:
            done = []
            for name, depth, text in zip(*(batch.column(c).to_pylist() for c in ("name", "depth", "ids")), strict=True):
                if node == (name, depth):
                    state.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (name, depth), hashlib.sha256(text.encode())
            yield batch_of(done)
        if node:
            yield batch_of([(*node, state.hexdigest())])

    return texts.mapInArrow(digest, "name long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``turns`` has the columns conv_id, turn, role and text; see ``turn_sums`` for nulls, ties and
    repeated rows.  ``heads`` has conv_id, base and head (0 or more) for every conversation, once.  A base
    that is missing or too short gives what it has.  Other columns do no harm.  No turns give no rows.

    A node is the pair of its smallest member and its depth.  ``saved_tokens`` sums over the nodes
    of its subtree how many characters of their last texts need not be stored again.
    """
    turns = turn_sums(turns.select("conv_id", "turn", "role", "text"))
    convs, prefixes = rebuilt_prefixes(turns, heads.select("conv_id", "base", F.col("head").cast("long").alias("head")))
    nodes = _nodes(prefixes, turns)
    nodes = store(nodes, "nodes")
    root = convs.agg(F.min("conv_id")).first()[0]
    own = F.col("name") == F.col("conv_id")
    # A node's weight stands in the row of the member that it is named after.
    weight = F.when(own, (F.col("members") - 1) * F.col("chars"))
    named = prefixes.join(nodes, ["depth", *SUMS]).select("conv_id", "depth", "name", weight.alias("weight"))
    at_root = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("name")).withColumn("weight", F.when(own, 0))
    named = store(named.unionByName(at_root), "named")
    chains = named.groupBy("conv_id").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("chain_weight"),
        F.min(F.when(own, F.col("depth"))).alias("top"),
        F.max("depth").alias("length"),
        F.max_by("name", "depth").alias("end_name"),
        F.max(F.when(~own, F.struct("depth", "name")))["name"].alias("above"),
    )
    chains = store(chains, "chains")
    tree = named.where(own).join(chains.select("conv_id", "top", "above"), "conv_id")
    tree = tree.select("name", "depth", "weight", F.when(F.col("depth") > F.col("top"), F.col("name")).otherwise(F.col("above")).alias("parent"))
    tree = store(running_sums(tree, ["name"], "depth", {"weight": "passed"}), "tree")
    children = tree.where("depth > 0").groupBy(F.col("parent").alias("name"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    children = store(children, "children")
    leaves = tree.join(children, ["name", "depth"], "left_anti").select(F.col("name").alias("conv_id"), F.lit(1).alias("leaf"))
    parts = chains.select("conv_id", "chain_weight").join(leaves, "conv_id", "left")
    below = named.select("conv_id", "name", "depth").join(parts, "conv_id").groupBy("name", "depth").agg(
        F.count("*").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum("chain_weight").alias("below")
    )
    ends = _end_digests(chains.select("conv_id", F.col("end_name").alias("name"), F.col("length").alias("depth")))
    out = tree.join(below, ["name", "depth"]).join(children, ["name", "depth"], "left").join(ends, ["name", "depth"], "left")
    return out.select(
        F.col("name").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("below") - F.col("passed")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
