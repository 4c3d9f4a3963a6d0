"""Suffix arrays are in order, and exactly the repeated bytes go."""

from __future__ import annotations

import hashlib
import pathlib
import random

from hypothesis import given
from hypothesis import strategies as st

from blotter import storage
from blotter.llm import repeats


@given(st.lists(st.integers(0, 2), max_size=40) | st.lists(st.integers(0, 99), max_size=40))
def test_suffix_array(text):
    assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        starts = [a for a in range(len(data) - 49) if data[a:a + 50] in seen]
        gone = {b for a in starts for b in range(a, a + 50)}
        seen.update(data[a:a + 50] for a in range(len(data) - 49))
        kept = bytes(b for a, b in enumerate(data) if a not in gone)
        out[i] = (len(data), len(gone), sum(a - 1 not in gone for a in gone), hashlib.sha256(kept).hexdigest())
    return out


def test_against_brute_force(spark):
    draw = random.Random(9)
    prose = lambda n: "".join(draw.choice("abcdé  \n") for _ in range(n))  # made-up letters
    shared = [prose(n) for n in (48, 50, 51, 70, 300)]
    texts = {}
    for i in range(300):
        parts = [prose(draw.choice([0, 3, 200])) for _ in range(4)]
        texts[i * 3 - 50] = draw.choice(shared)[draw.choice([0, 0, 1, 9]):].join(parts)
    texts |= {2000: None, 2001: "", 2002: "ab" * 200, 2003: "ab" * 300, 2004: texts[100], 2005: "x" * 49, 2006: "x" * 49,
              2007: "é" * 25, 2008: "é" * 25 + "!"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, kept string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeat_report(docs).collect()}
    assert got == brute(texts)


def test_stored_tables_are_much_smaller_than_the_texts(spark, monkeypatch):
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choice("abcdefghijklmno ") for _ in range(n))  # made-up letters
    shared = [prose(1000) for _ in range(200)]
    texts = [(i, prose(500) + shared[i // 2] + prose(500)) for i in range(400)]
    folders = []
    keep = storage.run_folder
    monkeypatch.setattr(storage, "run_folder", lambda *names: folders.append(keep(*names)) or folders[-1])
    removed = repeats.repeat_report(spark.createDataFrame(texts, "doc_id bigint, text string")).agg({"n_removed": "sum"}).first()[0]
    assert removed >= 200 * 1000
    size = sum(path.stat().st_size for folder in folders for path in pathlib.Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert size < sum(len(text) for _, text in texts) / 2


def test_empty_table(spark):
    assert not repeats.repeat_report(spark.createDataFrame([], "doc_id bigint, text string")).count()
