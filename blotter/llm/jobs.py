"""Jobs over a corpus folder: each takes the session and the folder of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (
    archives,
    bpe,
    class_model,
    collocations,
    contamination,
    near_duplicates,
    repeats,
    secrets,
    shards,
    sketches,
    toxicity,
)
from blotter.llm.corpus import read_table


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again.

    The vocabulary is the word-level file in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoding_digests(read_table(spark, folder, "documents"), vocabulary)


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal size."""
    return shards.shard_by_bytes(read_table(spark, folder, "documents"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and the next document."""
    return sketches.compare_with_edits(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, with models trained on those the corpus shows."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside one fold in five."""
    return toxicity.score_held_out(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document repeats, whole or edited."""
    return contamination.find_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by overlap of five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a class model of the corpus outside one fold in seven."""
    return class_model.score_held_out(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are cut."""
    return repeats.repeat_report(read_table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language, by how far their words attract each other."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page is kept in WARC archives, as read back, in the order of the merged index."""
    return archives.archive_report(read_table(spark, folder, "pages"))
