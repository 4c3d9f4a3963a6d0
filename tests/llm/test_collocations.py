"""Phrases equal those of a count of every run of words."""

from __future__ import annotations

import collections
import random
import re

from blotter.llm import collocations


def brute(docs, longest, least, top):
    """Count every phrase, score every cut, and rank."""
    count, total = collections.Counter(), collections.Counter()
    for lang, text in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    count[lang, tuple(words[i:i + size])] += 1
    found = {key: a for key, a in count.items() if a >= least and len(key[1]) > 1}
    inner = {(lang, words[i:j]) for (lang, words), a in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
             if j - i < len(words) and a >= count[lang, words[i:j]]}
    rows = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if (lang, words) in inner:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = count[lang, words[:k]], count[lang, words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, own in rows.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


def test_against_every_run_of_words(spark):
    draw = random.Random(4)
    common = ["la", "vía", "Über", "den", "x", "ÉTÉ", "a-b", "中文", "z z"]
    docs = []
    for i in range(300):
        words = [w for _ in range(draw.choice([0, 1, 5, 60])) for w in
                 draw.choice([[draw.choice(common)], ["new", "YORK", "times", "square"], ["in", "spite", "of"]])]
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n", "?! "]) for w in words)
        docs.append((draw.choice(["en", "en", "de", "und", None]), text))
    docs += [("en", None), ("en", ""), ("fr", " ,. "), ("en", "new york times square " * 2000), ("en", "x " * 5000)]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n long").repartition(5)
    got = {tuple(row) for row in collocations.mine_collocations(table, 5, 4, 60).collect()}
    assert got == brute(docs, 5, 4, 60)


def test_products_beyond_64_bits(spark):
    """The score stays exact when counts are those of a very large corpus."""
    a, n, left, right = 3_000_000_000_007, 90_000_000_000_001, 5_000_000_000_003, 4_000_000_000_009
    rows = spark.createDataFrame([(a, n, [left], [right])], "a long, n long, firsts array<long>, lasts array<long>")
    assert rows.select(collocations.weakest_cut().alias("cut")).first().cut.score == 1000 * a * n // (left * right)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
