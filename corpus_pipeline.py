"""A corpus pipeline: from raw documents to token ids for training.

Each stage reads what the one before it wrote.  All but the last return the columns of
``documents``:

1. quality rules drop texts that are too short, repetitive or of low quality;
2. of each group of near duplicates the document with the smallest id stays;
3. documents that repeat benchmark items are dropped;
4. secrets are masked in the text;
5. the texts are encoded as SentencePiece ids.

A null text is dropped by the first stage.  An empty table passes all stages as an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.llm import leaks, near, pieces, quality, secrets
from insightspark.llm.fragments import store
from insightspark.llm.queries import read


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, quality.train(docs, read(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a run of words with a benchmark item."""
    return leaks.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, and count the characters of the text anew."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return pieces.encode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
