"""Text operators against plain Python on small rows; all texts, secrets and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece

from insightspark.llm import brown, leaks, near, pages, pieces, private, quality, repeats, secrets, toxicity

DOCS = "doc_id long, text string, n_words int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \n ", "one", "é😀 two three", "same " * 300, "x" * 5000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    base = words(200, 1)
    texts = [*ODD, *ODD, " ".join(base), " ".join(base), " ".join(base[:198]) + " new end"]
    texts += [" ".join(words(60, 2) + base[20:90] + words(30, 3)), " ".join(base[:150]), " ".join(base[40:89]), "\n".join([" ".join(base[:12])] * 3)]
    for seed in range(30):  # near copies of one text
        copy = list(base)
        for at in random.Random(seed).sample(range(200), seed % 8):
            copy[at] = f"other{seed}"
        texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_quality_measures(docs, nothing, rows):
    found = {r["doc_id"]: r for r in quality.quality_measures(docs, None).collect()}
    for i, text in rows:
        own = WORD.findall(text or "")
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        hit = {k + j for k, x in enumerate(windows) if len(windows) < 400 and windows.count(x) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(own) < 10 or 100 * len(hit) > 20 * len(own)
        assert tuple(found[i])[1:7] == (len(own), sum(map(len, own)), 0, len(lines) - len(set(lines)), len(hit), failed)
    assert quality.quality_measures(nothing, None).count() == 0
    assert quality.keep_good(docs, None).columns == docs.columns


def test_quality_without_labels(spark, docs):
    assert quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int")) is None


def test_near_components(docs, nothing, rows):
    sets = {}
    for i, text in rows:
        own = WORD.findall((text or "").lower())
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = sorted(tuple(r) for r in near.near_components(docs).collect())
    assert found == [(i, len(sets[i]), group[i]) for i in sorted(sets)]
    assert {r["doc_id"] for r in near.keep_one(docs).collect()} == {i for i in sets if group[i] == i}
    assert near.near_components(nothing).count() == 0


def test_removal_of_repeats(docs, nothing, rows):
    own = {i: WORD.findall(t or "") for i, t in rows}
    seen: dict[tuple[str, ...], int] = {}
    expected = []
    for i in sorted(own):
        for k in range(len(own[i]) - 49):
            seen.setdefault(tuple(own[i][k : k + 50]), i)
        gone = {k + j for k in range(len(own[i]) - 49) if seen[tuple(own[i][k : k + 50])] < i for j in range(50)}
        expected.append((i, len(own[i]), len(gone), sha(" ".join(x for k, x in enumerate(own[i]) if k not in gone))))
    assert sorted(tuple(r) for r in repeats.removal_digests(docs).collect()) == expected
    assert repeats.cut_repeats(docs).columns == docs.columns
    assert repeats.removal_digests(nothing).count() == 0


@pytest.mark.parametrize("limit", [leaks.BLOCK_BYTES, 20])
def test_leaks(spark, limit):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "Short item"), (2, "Short item"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "A! " + item.upper().replace(" ", ", ") + " z"), (2, "a short, ITEM"), (3, "ten eleven"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"]) for r in leaks.find_leaks(docs, bench, limit).collect()}
    assert found == {1: (13, list(range(1, 12)), ["1"]), 2: (3, [1, 2], ["2"]), 3: (2, [], []), 4: (0, [], [])}
    assert {r["doc_id"] for r in leaks.drop_leaks(docs, bench, limit).collect()} == {3, 4}
    assert {r["text"] for r in leaks.cut_leaks(docs, bench, limit).collect()} == {"A!  z", "a ", "ten eleven", None}


def test_secrets(spark):
    text = 'é😀 TOKEN="abcdefg" token=token: abcdefgh ' + "a" * 30
    docs = spark.createDataFrame([(1, text), (None, "secret: zzzzzz"), (3, None), (3, "AKIA" + "B" * 16)], "doc_id long, text string")
    found = {(r["doc_id"], r["spans"]) for r in secrets.secret_report(docs).collect()}
    start = text.index("a" * 30)
    assert found == {(1, f"assign:3:17,hex:{start}:{start + 30}"), (None, "assign:0:14"), (3, ""), (3, "access:0:20")}
    assert {r["text"] for r in secrets.mask_secrets(docs).collect()} >= {"[SECRET]", None}


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert {frozenset({"aki", "kia"})} == set(secrets.trigram_query("AKIA[A-Z]+")[0])


def test_encoding_equals_the_library(spark, docs, rows):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model, ours = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Pieces(path)
    pick = random.Random(1)
    texts = [t or "" for _, t in rows] + ["".join(pick.choice(" ab e\nth1=▁é") for _ in range(99)) for _ in range(300)]
    found = [
        (coded.ids[a:b].tolist(), text)
        for _, coded in ours.encode(pa.array(texts))
        for a, b, text in zip(coded.offsets[:-1], coded.offsets[1:], ours.decode(coded).to_pylist(), strict=True)
    ]
    for text, (ids, decoded) in zip(texts, found, strict=True):
        expected = model.encode(text)
        assert (ids, decoded) == (expected, model.decode(expected))
    assert {r["doc_id"]: r["ids"] for r in pieces.encode(docs, path).collect()} == {i: model.encode(t or "") for i, t in rows}


def test_encoding_of_long_words():
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model, ours = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Pieces(path)
    # Each half is the other with its letters swapped; sums modulo a power of two can't tell such words apart.
    flips = "".join("ab"[n.bit_count() % 2] for n in range(1 << 12))
    pick = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = [
        " ".join([flips[:size], flips[:size].translate({97: "b", 98: "a"})]) for size in (1024, 2048, 4096)
    ] + ["".join(pick.choices(letters, k=50_000)), "a" * 20_000, "héhé" * 500, "ing" * 1_000]
    for text in texts:
        (_, coded), = ours.encode(pa.array([text]))
        assert coded.ids.tolist() == model.encode(text)


def test_known_private_data():
    text = "mail a.b@c.de, 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 123-4567."
    assert [(k, text[a:b]) for k, a, b in private.known_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
    ]


def test_found_identifiers(spark):
    texts = [(i, f"lorem passportno {f'+1 555 {i:07d}' if i % 2 else f'X{i:07d}Q'} dolor") for i in range(100)]
    found = private.find_private(spark.createDataFrame([*texts, (100, None)], "doc_id long, text string"))
    assert found.where("spans like 'identifier%'").count() == 50


def test_rare_cues_among_many(spark):
    # Made-up addresses after 5,100 other words, each of them before more addresses than the rare cue.
    texts = [" ".join(f"word{i} a{i}.{k}@example.org" for k in range(6)) for i in range(5100)]
    texts += [f"passportno b{k}@example.org" for k in range(5)] + ["passportno X1234567Q"]
    found = private.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("doc_id = 5105").first()["spans"] == "identifier:11:20"


def test_main_text():
    page = "<nav><a>Menu</a></nav><div class='cookie notice'>We use, cookies.</div><article><h1>A &amp; B</h1><p>First,  long\nsentence.<p>Second one.</article><footer>end.</footer>"
    assert pages.main_text(page) == "A & B\nFirst, long sentence.\nSecond one."
    assert pages.main_text("") == ""


def test_main_text_keeps_named_sections():
    page = (
        "<article><h2 id='social-effects'>Effects</h2><p id=share>One super<wbr>cali, word.</p>"
        "<section class='related-work'><h2 id=related-work>Related</h2><p>Earlier work, briefly.</p></section>"
        "<section id='market-share'><p>Shares, by year.</p></section>"
        "<div class='related-posts'><p>Read this, too.</p></div><div id=comments><p>Nice, thanks.</p></div></article>"
        "<div class='acme-sidebar'><p>A side note, long enough to look like text.</p></div>"
    )
    assert pages.main_text(page) == "Effects\nOne supercali, word.\nRelated\nEarlier work, briefly.\nShares, by year."


@pytest.mark.parametrize("name", ["cookieBanner", "site-footer", "main-nav", "share_buttons", "comment-42", "ad"])
def test_side_parts_in_articles(name):
    assert pages.main_text(f"<article><p>Some text.</p><div class='{name}'><p>Other text, aside.</p></div></article>") == "Some text."


@pytest.mark.parametrize("short", [1, 5])
def test_main_text_in_sections_with_ids(short):
    long, brief = "Some words of a sentence, and more of them. " * 10, "A short section, with its own heading. " * short
    page = f"<body><div class=top><a>Home</a> <a>Shop</a></div><div class=text><div id=s1><h2>One</h2><p>{long}</div><div id=s2><h2>Two</h2><p>{brief}</div></div></body>"
    assert pages.main_text(page) == f"One\n{long.strip()}\nTwo\n{brief.strip()}"


def test_word_classes_beat_single_words(spark):
    pick = random.Random(5)
    texts = [(i, " ".join(pick.choice(["a", "b"]) + " " + pick.choice(["x", "y"]) for _ in range(30))) for i in range(60)]
    docs = spark.createDataFrame([*texts, (60, None)], "doc_id long, text string")
    found = brown.text_scores(docs, docs.where("doc_id < 40")).where("doc_id >= 40").collect()
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)
    assert {r["doc_id"]: r["n_tokens"] for r in found}[60] == 1


def test_rare_words_have_classes(spark):
    pick = random.Random(8)
    texts = [" ".join(f"l{pick.randrange(600)} r{pick.randrange(600)}" for _ in range(40)) for _ in range(600)]
    # Both kinds of rare words are seen equally often, but only those with r stand after a word with l.
    texts += [f"l{pick.randrange(600)} rare_r{i} rare_l{i} r{pick.randrange(600)}" for i in range(50) for _ in range(3)]
    fits, odd = (" ".join(f"l{i} rare_{side}{i}" for i in range(50)) for side in "rl")
    docs = spark.createDataFrame(list(enumerate([fits, odd, *texts])), "doc_id long, text string")
    found = {r["doc_id"]: r for r in brown.text_scores(docs.where("doc_id < 2"), docs.where("doc_id >= 2")).collect()}
    assert found[0]["base_score"] == pytest.approx(found[1]["base_score"])
    assert found[0]["score"] > found[1]["score"] + 10


def test_toxicity(spark):
    pick = random.Random(6)
    plain = words(500, 7)
    texts = [(i, " ".join(pick.choice(plain) for _ in range(40)) + (" you nastyword" * 3 if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert sum(found[i] == (i % 3 == 0) for i in range(240, 300)) >= 57 and 300 in found
    assert {r["score"] for r in toxicity.toxicity_scores(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_columns_with_clashing_names(spark):
    """Columns named like those that the operators add for themselves stay as they are."""
    names = ["_extra", "_doc", "_starts", "_ends", "_candidate", "_KINDS", "secret_spans"]
    run, secret = " ".join(words(60, 5)), "the password=abcdef123456 of a test"
    rows = [(1, run, *names), (2, f"{run} {run[:20]}", *names), (3, secret, *names), (4, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))

    def found(result):
        assert result.columns == docs.columns
        kept = [tuple(r) for r in result.orderBy("doc_id").collect()]
        assert all(r[2:] == tuple(names) for r in kept)
        return {r[0]: r[1] for r in kept}

    assert list(found(near.keep_one(docs))) == [1, 3, 4]
    assert found(secrets.mask_secrets(docs)) == {1: run, 2: rows[1][1], 3: "the [SECRET] of a test", 4: None}
    assert found(repeats.cut_repeats(docs))[2] == " ".join(rows[1][1].split()[60:])
    assert found(quality.keep_good(docs, None)) == {1: run, 2: rows[1][1]}
