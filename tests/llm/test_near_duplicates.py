"""Components equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import near_duplicates as near


def shingles(text):
    words = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(texts):
    ids, sets = sorted(texts), {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_against_all_pairs(spark):
    draw = random.Random(6)
    prose = lambda n: [f"w{draw.randrange(2000)}" for _ in range(n)]  # made-up words
    line, texts = prose(25), {}
    for group in range(25):
        base = prose(draw.choice([3, 12, 40, 200]))
        for _ in range(draw.choice([1, 2, 5, 30])):
            words = [f"x{draw.randrange(99)}" if draw.random() < draw.choice([0, .01, .03, .05]) else w for w in base]
            if draw.random() < 0.4:
                at = draw.randrange(len(words))
                words[at:at] = line
            texts[len(texts) * 3 + 1] = draw.choice([" ", "\n"]).join(words).upper() if draw.random() < 0.1 else " ".join(words)
    texts |= {0: None, 2: "", 5: " \n", 8: "One", 11: "one "}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, label string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicate_groups(docs).collect()}
    assert got == brute(texts)


def test_tree_finds_all_possible_pairs():
    draw = np.random.Generator(np.random.PCG64(2))
    sizes = draw.integers(5, 60, 300)
    flags = np.zeros((300, near.BITS), bool)
    for i, n in enumerate(sizes):
        flags[i, draw.integers(0, 90, n)] = True
    bits = np.packbits(flags, axis=1).view(np.uint64)
    a, b = near.tree_pairs(sizes, bits, np.arange(300))
    want = set()
    for i in range(300):
        for j in range(i):
            both = (flags[i] & flags[j]).sum()
            most = min(sizes[i] - flags[i].sum(), sizes[j] - flags[j].sum()) + both
            if near._may_link(sizes[i], sizes[j], most):
                want.add((j, i))
    assert {(min(p), max(p)) for p in zip(a.tolist(), b.tolist())} == want


def test_common_shingles_are_counted_across_blocks(spark):
    """Texts so long that each is a block of its own still show which shingles they share."""
    filler = F.repeat(F.concat(F.lit("x"), F.col("id")), 300_000)  # made-up words
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c d e f g h i j k l "), filler).alias("text"))
    assert len(near._common_shingles(docs)) > 0


def test_empty_table(spark):
    assert not near.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count()
