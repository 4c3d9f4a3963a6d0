"""Grouping spelling variants: words that differ by a single edit.

Two words are one edit apart when their common prefix and common suffix together
reach the longer length less one.  One of the two then covers half of that
length, so only words that share such a half are compared, block against block,
as matrices of code points.
"""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus
from blotter.llm.near_duplicates import map_groups

SHORTEST = 6
LEAST = 5
#: A word's form must be this many times as frequent.
FREQUENCY = 5
#: Words with the same half that one task compares; more are dealt in blocks.
GROUP_ROWS = 5_000
#: Code points compared at once.
TILE_SIZE = 4_000_000

_LETTERS = "A-Za-zÀ-ÿ"


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``word`` and ``n``: the runs of Latin letters in each document, with A-Z in lower case.

    Runs of fewer than ``shortest`` letters are left out.  A null text has no words.
    """
    letters = re.compile(f"[{_LETTERS}]{{{shortest},}}")

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        rows, words, n = [], [], []
        for row, text in enumerate(block.column("text").cast(pa.binary()).to_pylist()):
            found = collections.Counter(letters.findall(text.lower().decode(errors="replace")))  # bytes: A-Z alone
            words += found
            n += found.values()
            rows.append(len(found))
        ids = block.column("doc_id").take(pa.array(np.repeat(np.arange(block.num_rows), rows)))
        return pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(n, pa.int64())], ["doc_id", "word", "n"])

    texts = corpus.texts(docs)
    return corpus.map_blocks(texts, run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, word string, n bigint")


def _tiles(words: DataFrame) -> DataFrame:
    """Each word once for every group of words in which it may have a neighbour.

    A group holds words of ``size`` letters, or one fewer, that begin (or, where ``side``
    is 1, end) with the same half.  A large one is dealt into blocks, and each pair
    of blocks is a group of its own.
    """
    size = F.explode(F.expr("array(char_length(word), char_length(word) + 1)")).alias("size")
    rows = words.select("word", "n", size).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    half = F.expr("if(side = 0, left(word, size div 2), right(word, size div 2))")
    rows = rows.withColumn("half", F.xxhash64("size", "side", half))
    large = rows.groupBy("half").count().where(F.col("count") > GROUP_ROWS)
    rows = rows.join(large.select("half", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("blocks")), "half", "left")
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    rows = rows.withColumn("block", own).withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
    pair = F.xxhash64("half", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select(F.when(F.col("blocks").isNull(), F.col("half")).otherwise(pair).alias("group"), "size", "side",
                       "block", (F.col("block") == F.col("other")).alias("within"), "word", "n")


def one_edit_pairs(words: list[str], group: np.ndarray, size: int, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs in a sorted ``group`` whose longer word has ``size`` letters and that are one edit apart.

    A pair that shares half of its letters at both ends counts on side 0 alone.
    """
    letters = np.array(words, f"<U{size}").view(np.uint32).reshape(-1, size)
    turned = np.array([w[::-1] for w in words], f"<U{size}").view(np.uint32).reshape(-1, size)
    whole = letters[:, -1] != 0
    ends = np.searchsorted(group, group, "right")
    step, found = max(1, math.isqrt(TILE_SIZE // size)), []
    step = min(step, 256)
    for low in range(0, len(words), step):
        rows = slice(low, low + step)
        for left in range(low, int(ends[min(low + step, len(words)) - 1]), step):
            columns = slice(left, left + step)
            # Where two words first differ; a pair with the longer length always does.
            prefix = (letters[rows, None] == letters[None, columns]).argmin(2)
            suffix = (turned[rows, None] == turned[None, columns]).argmin(2)
            near = (prefix + suffix >= size - 1) & (group[rows, None] == group[None, columns])
            near &= (whole[rows, None] | whole[None, columns]) & ((prefix >= size // 2) == (side[rows, None] == 0))
            a, b = np.nonzero(near)
            a, b = a + low, b + left
            found.append(np.stack([a[a < b], b[a < b]]))
    a, b = np.concatenate(found, 1)
    return a, b


def _neighbours(table: pa.Table) -> pa.RecordBatch | None:
    """Both directions of every pair of words one edit apart in whole groups."""
    group, sizes, side, block, within, n = (table.column(c).to_numpy() for c in ("group", "size", "side", "block", "within", "n"))
    words, out = table.column("word"), []
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        a, b = one_edit_pairs(words.take(pa.array(at)).to_pylist(), group[at], int(size), side[at])
        a, b = at[a], at[b]
        kept = within[a] | (block[a] != block[b])
        out += [(a[kept], b[kept]), (b[kept], a[kept])]
    a, b = (np.concatenate(ends) for ends in zip(*out))
    if not len(a):
        return None
    pick = lambda rows: words.take(pa.array(rows)).combine_chunks()
    return pa.RecordBatch.from_arrays([pick(a), pick(b), pa.array(n[b])], ["word", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word in ``forms`` (``word``, ``form``) leads to; every step doubles the way gone.

    Forms grow more frequent, so no way returns.
    """
    roots = corpus.stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = corpus.stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.select("word", "root")
        if not moved:
            return roots


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Each frequent word with the more frequent word that it is a variant of.

    ``words`` needs ``word`` and ``n`` (how often it occurs there); a word may have many
    rows, and null words are ignored.  Words of ``shortest`` letters that occur ``least``
    times in all are near when one inserted, deleted or replaced letter parts
    them.  A word's ``form`` is its most frequent near word (of equals, the first in
    code-point order) if that is five times as frequent, else null; ``root`` is where
    forms lead in the end.  Also returns ``n``, ``n_near`` (near words) and ``form_n``.
    """
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    counts = corpus.stored(counts.where(F.col("n") >= least), "frequent-words")
    near = map_groups(_tiles(counts), _neighbours, "word string, near string, near_n bigint")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form_n = -F.col("best.col1")
    known = corpus.stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= FREQUENCY * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("form")),
        "near-words").select("word", "n", "n_near", "form.*")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
