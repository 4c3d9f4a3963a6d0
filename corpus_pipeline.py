"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mask and encode.

``run(spark, folder)`` takes the tables ``documents``, ``labels`` and
``benchmark`` of a folder through every stage.  Each stage takes the session,
the documents the stage before it kept, and the folder.  A stage's result is
written before the next one starts, so a lost executor repeats one stage at
most.  All stages accept null and empty texts and extra columns, and pass an
empty table on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, contamination, near_duplicates, secrets, toxicity
from blotter.llm.corpus import read_table, stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(stored(ids.select("doc_id").distinct(), "removed-ids"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _without(docs, toxicity.score(docs, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text, one stays.  Rows without an id all stay.
    """
    groups = stored(near_duplicates.near_duplicate_groups(docs), "duplicate-groups")
    if groups.count() > groups.select("doc_id").distinct().count():
        docs = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))
    return _without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item, whole or edited."""
    return _without(docs, contamination.find_copies(docs, read_table(spark, folder, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text with a mark, and update its length."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("bigint"), F.col("n_chars")))
    return masked.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document that is left, with the text they decode to.

    The vocabulary is the word-level file in the folder ``TOKENIZER_DIR`` names.
    """
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents that pass every stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
