"""Shards are near equal, slots gapless, and copies stay together where they fit."""

from __future__ import annotations

import zlib

import pandas as pd

from blotter.llm import shards

SCHEMA = "doc_id bigint, text string, shard string"


def test_shards_of_skewed_rows(spark):
    # Made up: a third of all rows are copies of one text, and every tenth text comes twice.
    rows = [(i, "the same text again" if i % 3 == 0 else f"text {i // 2 if i % 10 == 0 else i} " * (i % 17 + 1), "x")
            for i in range(20_000)]
    rows += [(20_000, None, None), (20_001, "", "y"), (20_002, "", "z")]
    got = shards.shard_by_bytes(spark.createDataFrame(rows, SCHEMA)).toPandas()
    texts = {i: t or "" for i, t, _ in rows}
    assert sorted(got.doc_id) == sorted(texts)
    assert all(s == len(texts[i].encode()) + 1 and c == zlib.crc32(texts[i].encode())
               for i, s, c in zip(got.doc_id, got["size"], got.text_crc32))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.04 * sizes.min()
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == [*range(len(part))]
    spread = got.assign(text=got.doc_id.map(texts)).groupby("text").shard.nunique()
    assert set(spread[spread > 1].index) == {"the same text again"}


def test_few_rows(spark):
    got = shards.shard_by_bytes(spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "b" * 100_000, "")], SCHEMA))
    assert sorted(got.toPandas().doc_id) == [1, 1, 2]
    assert not got.toPandas().duplicated(["shard", "slot"]).any()
    empty = shards.shard_by_bytes(spark.createDataFrame([], SCHEMA))
    assert isinstance(empty.toPandas(), pd.DataFrame) and not empty.count()
