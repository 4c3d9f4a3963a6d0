"""Each stage removes what it should from a small corpus and keeps the rest."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    # Made up for the test: a copy, a leaked item, a credential, texts without words, a repeated row.
    copied = docs.where("doc_id = 3").first().text
    rows = [(9001, copied, "en", "x", 1), (9002, "Look here: " + item + " and more", "en", "x", 1),
            (9003, "set password = hunter2hunter2 now", "en", "x", 33), (9004, None, None, None, None), (9005, "", "", "", 0),
            (9005, "", "", "", 0)]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage")
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    assert len(clean - set(left["toxicity"])) <= 0.05 * len(clean)
    assert 9001 not in left["near duplicates"] and docs.where("doc_id = 9005").count() == 1
    assert 9002 in left["near duplicates"] and 9002 not in left["benchmark decontamination"]
    assert left["secrets"][9003].text == "set [SECRET] now" and left["secrets"][9003].n_chars == 16
    assert left["secrets"][9004].text is None
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.count() == docs.count() and encoded.where("n_tokens = 0").count() == 2


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert not docs.count()
