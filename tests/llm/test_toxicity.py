"""Held-out texts with insults score high, others low."""

from __future__ import annotations

import random

from blotter.llm import toxicity

SCHEMA = "doc_id bigint, text string, toxic string"


def made_up(n):
    """Texts of random words; every fifth holds one made-up insult somewhere."""
    draw = random.Random(5)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("aeinorstl", k=draw.randrange(2, 9))) for _ in range(draw.choice([8, 80, 800]))]
        if i % 5 == 0:
            words[draw.randrange(len(words))] = draw.choice(["Zorgface", "flubwit", "GRUNKLE"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(-1, None, ""), (-2, "", ""), (-3, "é", "")], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(7, None), (None, 1)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity.score_held_out(docs, labels).collect()}
    assert len(got) == len(rows) + 3
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert 200 < len(held) < 400
    assert sum(p == y for p, y in held) >= 0.97 * len(held)
    assert got[-1].score == got[-2].score < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_held_out(docs, labels).first().score == 0.5
    assert not toxicity.score_held_out(docs.limit(0), labels).count()
