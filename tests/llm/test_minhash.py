"""MinHash near-duplicates against all pairs in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from insightspark.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n int, post string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k : k + 3]) for k in range(max(len(own) - 2, 1))} if own else set()


def expected(texts: dict[int, str | None]) -> set[tuple]:
    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(group[i], group[j])
            changed |= group[i] != group[j]
            group[i] = group[j] = least
    return {(i, len(own), group[i], group[i] == i) for i, own in sets.items()}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdefghé") for _ in range(pick.randint(2, 6)))
    texts = ["", None, " \n ", "one", "ONE", "one two", "one two three", "x" * 5000, "same " * 3000]
    common = [word() for _ in range(40)]
    for _ in range(12):
        base = [word() for _ in range(pick.choice([30, 120, 400]))] + common
        texts.append(" ".join(base))
        for _ in range(12):  # near copies, some of them copies of copies
            copy = list(base)
            for at in pick.sample(range(len(copy)), pick.choice([0, 1, 2, len(copy) // 40, len(copy) // 20])):
                copy[at] = word()
            texts.append(pick.choice([" ", "\n"]).join(copy))
            base = pick.choice([base, copy])
    pick.shuffle(texts)
    return {3 * i - 50: text for i, text in enumerate(texts)}


def test_groups_of_near_duplicates(spark, texts):
    docs = spark.createDataFrame([*[(i, text, 1, "clash") for i, text in texts.items()], (None, "one", 1, "x")], DOCS).repartition(3)
    found = [tuple(r) for r in minhash.near_duplicates(docs).collect()]
    assert len(found) == len(texts) and set(found) == expected(texts)


def test_chains_beyond_the_leader(spark):
    """Each text links with its neighbours only, so most pairs that link have no leader in them."""
    own = [f"w{i}" for i in range(400)]
    texts = {k: " ".join(own[8 * k : 8 * k + 200]) for k in range(20)}
    found = {tuple(r) for r in minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == expected(texts) and {r[2] for r in found} == {0}


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "e f g"), (2, "A B C D")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in minhash.near_duplicates(docs).collect()) == [(1, 2, 1, True), (2, 2, 1, False)]
    assert minhash.near_duplicates(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        minhash.near_duplicates(docs, 60)


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        grams = pick.integers(0, 2**63, 230, dtype=np.uint64)
        a, b = minhash.signatures(np.array([215, 215]), np.concatenate([grams[:215], grams[15:]]))
        agree.append((a == b).sum())
    assert min(agree) >= minhash.MATCHES and abs(np.mean(agree) / minhash.COORDINATES - 200 / 230) < 0.01
