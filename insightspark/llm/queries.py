"""Jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightspark.llm import brown, interplay, leaks, minhash, near, pages, pieces, prefixes, private, quality, repeats, secrets, toxicity


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents")
    return quality.quality_measures(docs, quality.train(docs, read(spark, folder, "labels")))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that it shares with benchmark items."""
    return leaks.leak_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def sentencepiece_encoding(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as ids of a public 32k byte-pair model, and decoded again."""
    model_path = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return pieces.encoding_digests(read(spark, folder, "documents"), model_path)


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(read(spark, folder, "documents"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near.near_components(read(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one has."""
    return repeats.removal_digests(read(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(read(spark, folder, "pages"))


def toxicity_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by a checksum of the id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = read(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def language_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them, by a checksum of the id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    scores = brown.text_scores(docs, docs.where(~held_out))
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return private.find_private(read(spark, folder, "documents"))


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by their MinHash signatures, and the one of each that stays."""
    return minhash.near_duplicates(read(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of all conversations, each rebuilt on the head of the first one of its hundred.

    A checksum of the id says how many turns the head has: none to five.
    """
    turns = read(spark, folder, "conversations")
    heads = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    head = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(6))
    return prefixes.prefix_trie(turns, heads.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 100).alias("base"), head.alias("head")))


def filter_interplay(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source of documents, in each of their orders."""
    return interplay.filter_interplay(read(spark, folder, "documents"), read(spark, folder, "labels"))
