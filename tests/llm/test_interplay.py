"""Steps of filters in every order against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from insightspark.llm import interplay

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def fails(rows, i: int) -> str:
    text = rows[i][1] or ""
    own = WORD.findall(text)
    return "".join(
        name
        for name, failed in [
            ("A", len(own) < 50),
            ("B", 100 * len(set(own)) < 65 * len(own)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
            ("D", re.search("[#$%&*|]", text)),
            ("E", any((other[1] or "") == text for other in rows[:i])),
        ]
        if failed
    )


def expected(failed, good, toxic) -> dict:
    """Steps of one part: sets of failing filters, and marks, per document."""
    found, overall = {}, dict.fromkeys("ABCDE", 0)
    for order in map("".join, permutations("ABCDE")):
        left = list(failed)
        for step, name in enumerate(order, 1):
            gone = [i for i in left if name in failed[i]]
            left = [i for i in left if name not in failed[i]]
            overall[name] += len(gone)
            redundant = sum(name in failed[i] for i in failed) - len(gone)
            alone = sum(failed[i] == name for i in failed)
            found[order, step] = [len(left), len(gone), redundant, alone, len(good & set(gone)), len(toxic & set(gone))]
    return {(order, step): (*row, overall[order[step - 1]]) for (order, step), row in found.items()}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = ["".join(pick.choice("abcdeé😀") for _ in range(4)) for _ in range(400)]
    texts = ["", None, " \n\t ", "one", "#", "\x0b a\x0cb ", "word " * 20_000, "A" * 50]
    for _ in range(150):
        text = pick.choice([" ", "\n", "  "]).join(pick.choice(vocabulary[: pick.choice([20, 400])]) for _ in range(pick.choice([20, 50, 90])))
        texts.append(pick.choice([text, text, text + " $", text.upper(), " " + text]))
    texts += [pick.choice(texts) for _ in range(60)]
    return [(i, text, pick.choice(["web", "web", "web", "books", "", None])) for i, text in enumerate(texts)]


def test_all_orders_of_filters(spark, rows):
    pick = random.Random(4)
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, len(rows) + 9, 2)] + [(None, 1, 1), (2, 0, 0)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], DOCS).repartition(5)
    found = interplay.filter_interplay(docs, spark.createDataFrame(labels, LABELS)).collect()
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    for part in ("web", "books", ""):
        own = {i: fails(rows, i) for i, _, source in rows if (source or "") == part}
        steps = {(r["filter_order"], r["step"]): tuple(r)[3:] for r in found if r["part"] == part}
        assert steps == expected(own, good, toxic)
    assert len(found) == 3 * 600


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0)], LABELS)
    found = {r["part"]: r for r in interplay.filter_interplay(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert tuple(found["x"])[3:8] == (1, 2, 0, 0, 1) and found[""]["removed"] == 0


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], LABELS)
    assert interplay.filter_interplay(docs, labels).count() == 0


def test_neighbour_swaps_reach_every_order():
    order, seen = list("abcd"), {"abcd"}
    for place in interplay.neighbour_swaps(4):
        order[place : place + 2] = reversed(order[place : place + 2])
        seen.add("".join(order))
    assert len(seen) == 24


def test_equal_nodes_are_shared():
    diagram = interplay.Diagram("abc", {mask: (1,) for mask in range(8)})
    assert [len(level) for level in diagram.levels] == [1, 1, 1]
    assert diagram.weights[0] == [(8,)]
