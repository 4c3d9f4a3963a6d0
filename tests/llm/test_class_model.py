"""Counts and base scores are exact; classes predict held-out texts better than words alone."""

from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np

from blotter.llm import class_model


def tokens(text):
    return [*(text or "").lower().split(), None]


def test_scores(spark):
    draw = random.Random(8)
    nouns, verbs = ([f"{c}{i}" for i in range(60)] for c in ("n", "v"))  # made-up words of two kinds that take turns
    texts = {i: " ".join(draw.choice((nouns, verbs)[k % 2]) for k in range(draw.choice([4, 60, 300]))) for i in range(400)}
    texts |= {900: None, 901: "", 902: "never seen Words\nhere", 903: texts[5]}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in class_model.score_held_out(docs).collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(t for i, text in texts.items() if not held(i) for t in tokens(text))
    total = sum(counts.values())
    assert set(got) == set(texts)
    for i, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held(i), len(own), total)
        assert got[i].n_known == sum(t in counts for t in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    out = [r for i, r in got.items() if r.held_out and i < 400]
    assert sum(r.score - r.base_score for r in out) > 0.25 * sum(r.n_tokens for r in out)  # log10(2) at best
    assert got[903].score == got[5].score and got[900].score == got[901].score < 0


def test_rare_words_by_their_neighbours(spark):
    """Words too rare for the exchange, all with one ending, still find the class of their kind."""
    draw = random.Random(9)
    kinds = [([f"{c}{i}" for i in range(40)], [f"{c}{i}-it" for i in range(5000)]) for c in ("n", "v")]  # made-up words
    texts = [" ".join(draw.choice(kinds[k % 2][draw.random() < 0.5]) for k in range(300)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = [r for r in class_model.score_held_out(docs).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in out) > 0.25 * sum(r.n_tokens for r in out)  # log10(2) at best


def test_class_pairs_follow_from_the_exchange():
    draw = np.random.default_rng(5)
    size = 80
    pairs = np.unique(draw.integers(0, size * size, 900))
    first, second, n = pairs // size, pairs % size, draw.integers(1, 50, len(pairs))
    classes = np.arange(size) % class_model.CLASSES
    before, _, _ = class_model.exchange(classes, first, second, n)
    want = np.zeros((class_model.CLASSES, class_model.CLASSES))
    np.add.at(want, (classes[first], classes[second]), n)
    assert (class_model._class_pairs(classes, before) == want).all()


def test_exchange_settles():
    """Each round makes the class sequence likelier, until hardly a word moves."""
    draw = np.random.default_rng(4)
    size, kinds = 300, 12
    steps = draw.dirichlet(np.full(kinds, 0.2), kinds)
    kind, words = 0, []
    for _ in range(60_000):
        kind = draw.choice(kinds, p=steps[kind])
        words.append(kind + kinds * int(size / kinds * draw.random() ** 2))
    words = np.array(words)
    pairs, n = np.unique(np.roll(words, 1) * size + words, return_counts=True)

    def likelihood(classes):
        follows = np.zeros((class_model.CLASSES,) * 2)
        np.add.at(follows, (classes[np.roll(words, 1)], classes[words]), 1)
        entropy = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return entropy(follows) - 2 * entropy(follows.sum(0))

    last = likelihood(np.arange(size) % class_model.CLASSES)
    for rounds in range(1, 9):
        classes = np.arange(size) % class_model.CLASSES
        before, after, moves = class_model.exchange(classes, pairs // size, pairs % size, n, rounds)
        now = likelihood(classes)
        assert now > last if moves[-1] and len(moves) == rounds else now == last
        last = now
    assert moves[-1] < size / 20
    want = np.zeros_like(before)
    np.add.at(want, (words, classes[np.roll(words, 1)]), 1)
    assert (before == want).all() and after.sum() == len(words)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert not class_model.score_texts(docs.limit(0), docs).count()
    row = class_model.score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score <= 0
