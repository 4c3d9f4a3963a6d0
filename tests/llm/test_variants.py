"""Variants equal those found by trying every edit of every word."""

from __future__ import annotations

import collections
import random
import re

import numpy as np

from blotter.llm import variants

LETTERS = "abcéü"


def near_words(word, words):
    """Try every single edit."""
    ends = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in ends if b} | {a + c + b[k:] for a, b in ends for c in LETTERS for k in (0, 1) if k <= len(b)}
    return (edits & words.keys()) - {word}


def brute(words):
    forms = {}
    for word, n in words.items():
        best = min(near_words(word, words), key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best is not None and words[best] >= 5 * n else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, words[word], len(near_words(word, words)), words[form] if form else None))
    return rows


def made_up_words(draw, count):
    words = collections.Counter()
    while len(words) < count:
        word = "".join(draw.choices(LETTERS, k=draw.choice([5, 6, 7, 8])))
        for _ in range(draw.choice([1, 6])):
            words[word] += draw.choice([1, 5, 30, 160, 900, 5000])
            at = draw.randrange(len(word)) if len(word) > 3 else 0
            word = word[:at] + draw.choice(["" if len(word) > 3 else "a", draw.choice(LETTERS), draw.choice(LETTERS) + word[at]]) + word[at + 1:]
    return words


def test_against_every_edit(spark, monkeypatch):
    words = made_up_words(random.Random(8), 3000)
    rows = [(w, n - n // 3, 1) for w, n in words.items()] + [(w, n // 3, 2) for w, n in words.items()] + [(None, 50, 3)]
    table = spark.createDataFrame(rows, "word string, n long, extra int")
    want = brute({w: n for w, n in words.items() if n >= 5 and len(w) >= 6})
    assert sum(r[1] is not None and r[1] != r[2] for r in want) > 10
    assert {tuple(r) for r in variants.spelling_variants(table).collect()} == want
    monkeypatch.setattr(variants, "GROUP_ROWS", 20)  # large groups are dealt in blocks
    assert {tuple(r) for r in variants.spelling_variants(table).collect()} == want


def test_words_longer_than_a_tile():
    word = "é" * 5000
    words = sorted([word, word[1:], word[:9] + "x" + word[10:], "a" * 5000])
    a, b = variants.one_edit_pairs(words, np.zeros(4, np.int64), 5000, np.zeros(4, int))
    # One of the pairs has its first half in common; the others count where they share the second.
    assert {frozenset((words[i], words[j])) for i, j in zip(a, b)} == {frozenset((word, word[1:]))}


def test_words_of_documents(spark):
    texts = {1: "Straße STRASSE strasse, ÉTOILE's étoile\nétoile x×y÷zabc", 2: None, 3: "", 4: "abcdef" * 50_000, 5: "short 中文中文中文中文"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {(r.doc_id, r.word): r.n for r in variants.word_counts(docs).collect()}
    want = collections.Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 6:
                want[i, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert got == want


def test_empty_table(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
