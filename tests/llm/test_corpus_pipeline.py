"""All stages of the corpus pipeline on small tables; texts and credentials are made up for the test."""

from __future__ import annotations

import os
import random
import sys
import tempfile

import sentencepiece

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_all_stages(spark):
    pick = random.Random(1)
    text = lambda: " ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    good, leaked = [text() for _ in range(4)], text()
    secret = good[3] + " password=abcdef123456"
    texts = [None, "", "too short", good[0], good[1], good[1] + " more", "again and " * 40, leaked, secret, good[2]]
    folder = tempfile.mkdtemp(prefix="run-")
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(3, 1, 0), (6, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", " ".join(leaked.split()[5:25])), ("b2", None)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    masked = good[3] + " [SECRET]"
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert {i: r["decoded"] for i, r in found.items()} == {3: good[0], 4: good[1], 8: masked, 9: good[2]}
    assert all(r["ids"] == model.encode(r["decoded"]) for r in found.values())
