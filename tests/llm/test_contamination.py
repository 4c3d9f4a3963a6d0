"""Planted copies of test items are found, whole and edited; other texts are not."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm import contamination

DOCS, ITEMS = "doc_id bigint, text string, item_id string", "item_id bigint, text string, doc_id string"


def test_planted_copies(spark):
    draw = random.Random(4)
    common = "the of and to in is it that was for".split()
    prose = lambda n: [draw.choice(common) if draw.random() < 0.5 else f"w{draw.randrange(30_000)}" for _ in range(n)]
    items = {i: prose(40) for i in range(30)}  # made-up words
    docs, planted = {}, {}
    for d in range(600):
        words = prose(draw.choice([5, 100, 900]))
        if d % 6 == 0:
            i = draw.randrange(30)
            copy = [w for w in items[i] if draw.random() > 0.1 * (d % 12 == 0)]
            copy = [f"x{k}" if draw.random() < 0.1 * (d % 12 == 0) else w.upper() + "," for k, w in enumerate(copy)]
            at = draw.randrange(len(words))
            planted[d] = (i, " ".join(copy))
            words[at:at] = copy
        docs[d] = "é " + " ".join(words)
    rows = [(d, t, "") for d, t in docs.items()] + [(-1, None, ""), (-2, "", "")]
    tests = [(i, " ".join(w), "") for i, w in items.items()] + [(90, None, ""), (91, "", ""), (92, "w1", ""), (0, " ".join(items[0]), "")]
    got = contamination.find_copies(spark.createDataFrame(rows, DOCS), spark.createDataFrame(tests, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(d, i) for d, (i, _) in planted.items()}
    for r in got:
        passage, copy = docs[r.doc_id][r.start:r.end], planted[r.doc_id][1]
        assert r.doc_id % 12 == 0 or (r.score == 1 and passage == copy.rstrip(","))
        assert passage.rstrip(",") in copy or len(passage) < 1.3 * len(copy)


def test_much_copied_item(spark):
    """Edited copies are found however often an item was copied, which makes its own words common."""
    draw = random.Random(7)
    item = [f"w{k}" for k in range(40)]  # made-up words
    docs, want = [], set()
    for d in range(2000):
        kept = [draw.random() > 0.25 for _ in item]
        copy = [w if keep else f"x{draw.randrange(10**9)}" for w, keep in zip(item, kept)]
        docs.append((d, " ".join(copy + [f"y{draw.randrange(10**9)}" for _ in range(10)]), ""))
        numbers = [np.array([hash(w) for w in words], np.int64) for words in (copy, item)]
        if contamination._best_end(*numbers)[0] >= 0.4 * 2 * len(item) and any(map(all, zip(kept, kept[1:], kept[2:]))):
            want.add(d)
    got = contamination.find_copies(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item), "")], ITEMS))
    assert len(want) > 1500 and {r.doc_id for r in got.collect()} == want


def test_common_words_are_no_copy(spark):
    """Clean texts share a few words with short questions; copies share most of them."""
    items = [(1, "What is the capital city of France?", ""), (2, "Name one of the noble gases.", ""), (3, "How many legs does a spider usually have?", "")]
    clean = ["He asked me what is the time", "One of the best days", "what is the capital", "how many legs does a table have"]
    copies = ["Q: what is the capital city of france", "name one of the noble gases: argon", "how many legs does a spider really have"]
    docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(clean + copies)], DOCS)
    got = {(r.doc_id, r.item_id) for r in contamination.find_copies(docs, spark.createDataFrame(items, ITEMS)).collect()}
    assert got == {(len(clean) + i, i + 1) for i in range(3)}


def test_alignment_against_brute_force():
    draw = np.random.Generator(np.random.PCG64(1))
    for _ in range(40):
        a, b = draw.integers(0, 4, 12).astype(np.uint64), draw.integers(0, 4, 9).astype(np.uint64)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert contamination._best_end(a, b)[0] == table.max()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c", "")], DOCS), spark.createDataFrame([(1, "a b c", "")], ITEMS)
    assert not contamination.find_copies(docs, items.limit(0)).count()
    assert not contamination.find_copies(docs.limit(0), items).count()
    assert contamination.find_copies(docs, items).first().score == 1
