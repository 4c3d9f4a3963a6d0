"""Fingerprints estimate how much of a text another contains."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from blotter.llm import sketches

SCHEMA = "doc_id bigint, text string, next_id string"


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_edits_and_neighbours(spark):
    draw = random.Random(1)
    made = [" ".join(f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 60, 400, 3000]))) for _ in range(120)]
    texts = {i * 7 - 100: t for i, t in enumerate(made)}  # made-up words
    texts |= {1000: made[7], 1001: made[7], 1002: None, 1003: "", 1004: "Ünïcode ☃ wörds"}
    got = sketches.compare_with_edits(
        spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(7)).toPandas().set_index("doc_id")
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, row = texts[i] or "", got.loc[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[after] or "")[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        want = len(a & b) / min(len(a), len(b)) if a and b else float(a == b)
        if row.edited_support:
            assert abs(row.near_edited - want) <= min(1, 2 / row.edited_support ** 0.5)
        else:
            assert row.near_edited == float(a == b)
    assert got.loc[1000].fingerprint == got.loc[1001].fingerprint and got.loc[1000].near_next == 1
    assert len(got) == len(texts)


def test_excerpts_of_a_long_text(spark):
    """One fraction holds for all lengths, so a long text contains each excerpt of it."""
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(5000)]  # made-up words
    texts = [" ".join(words[k * 50:k * 50 + 5 + k]) for k in range(90)]
    pairs = spark.createDataFrame([(len(t.split()), t, " ".join(words)) for t in texts], "n int, a string, b string")
    sketched = pairs.select("n", sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"))
    got = sketched.select("n", sketches.likeness(F.col("a"), F.col("b")).alias("near"),
                          sketches.support(F.col("a"), F.col("b")).alias("support")).collect()
    assert all(r.near == (1 if r.support else 0) for r in got)
    assert all(r.support for r in got if r.n > 40)
    assert abs(sum(r.support for r in got) / sum(r.n - 4 for r in got) - 1 / sketches.KEPT_OF) < 0.05


def test_no_id(spark):
    got = sketches.compare_with_edits(spark.createDataFrame([(None, "a", ""), (3, "a b", "")], SCHEMA)).collect()
    assert [(r.doc_id, r.near_next) for r in got] == [(3, 1.0)]


def test_repeated_and_no_rows(spark):
    got = sketches.compare_with_edits(spark.createDataFrame([(1, "b c", ""), (1, "a", ""), (1, None, "")], SCHEMA)).collect()
    assert [(r.doc_id, r.n_chars, r.near_next) for r in got] == [(1, 0, 1.0)]
    assert not sketches.compare_with_edits(spark.createDataFrame([], SCHEMA)).count()
