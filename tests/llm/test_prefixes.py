"""Prefix trie of conversations against plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyspark.sql.functions as F
import pytest

from insightspark.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string, source int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows, heads) -> set[tuple]:
    own: dict[int, list] = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own.setdefault(conv, []).append((role or "", text or ""))
    built = {c: tuple(own.get(base, [])[:head] + own[c][head:]) for c, (base, head) in heads.items()}
    nodes: dict[tuple, list[int]] = {}
    for c in sorted(built):
        for depth in range(len(built[c]) + 1):
            nodes.setdefault(built[c][:depth], []).append(c)
    below = {node: [other for other in nodes if other[: len(node)] == node] for node in nodes}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in nodes}
    return {
        (
            members[0], len(node), nodes[node[:-1]][0] if node else None, len(members), children[node],
            sum(not children[other] for other in below[node]),
            sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in below[node] if other),
            sha(",".join(str(c) for c in members if len(built[c]) == len(node))),
        )
        for node, members in nodes.items()
    }


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    rows = []
    for conv in [*range(-3, 60), 5000, 9000]:
        turns = [(pick.choice([None, 0, 1, 1, 2, 3, 4, 7]), pick.choice(["user", "bot", None]), pick.choice(["a", "é😀", "", None])) for _ in range(pick.randint(1, 6))]
        rows += [(conv, *turn) for turn in turns]
    for conv in range(100, 140):  # copies of one conversation
        rows += [(conv, turn, "user", f"turn {turn}") for turn in range(5)]
    rows += [(200, turn, "user", "again") for turn in range(700)]  # one long conversation
    return rows + rows[:5]


def test_trie_of_rebuilt_conversations(spark, rows):
    pick = random.Random(2)
    heads = {c: (pick.choice([c, 0, 20, 100, 200, 777]), pick.choice([0, 1, 2, 3, 9])) for c in sorted({r[0] for r in rows})}
    turns = spark.createDataFrame([(*row, "clash", 1) for row in rows], TURNS).repartition(4)
    frame = spark.createDataFrame([(c, *head) for c, head in heads.items()], "conv_id long, base long, head int")
    found = [tuple(r) for r in prefixes.prefix_trie(turns, frame).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, heads)


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefixes.prefix_trie(turns, spark.createDataFrame([], "conv_id long, base long, head int")).count() == 0


def test_turns_that_only_look_equal(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c", "", 1), (2, 0, "a", "bc", "", 1)], TURNS)
    assert prefixes.turn_sums(turns).select("digest").distinct().count() == 2


def test_powers(spark):
    row = spark.range(1).select(*[prefixes._power(F.lit(e), 0).alias(str(i)) for i, e in enumerate([0, 5, -5])]).first()
    assert row[0] == 1 and row[1] == pow(prefixes.BASES[0], 5, prefixes.PRIMES[0]) and row[1] * row[2] % prefixes.PRIMES[0] == 1
