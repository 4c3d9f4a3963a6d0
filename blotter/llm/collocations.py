"""Mining phrases whose words stand together more often than chance explains.

Occurrences are a relation, sorted by piece of text and position.  Joining it
with itself at adjacent positions gives phrases one word longer; those are
counted in groups, and only occurrences of frequent ones are stored and extended
again.  The documents themselves are the relation of single words.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import corpus

LONGEST = 5
LEAST = 100
TOP = 2000
#: The table that screens occurrences has two to this power bits, whatever the corpus.
SCREEN_BITS = 27

_BETWEEN = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])  # these part pieces
_SEPARATORS = _BETWEEN | np.isin(np.arange(256), [*b" \t"])
_HEAD, _TAIL = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


@dataclasses.dataclass
class Occurrences:
    """Phrases of one length in a block of texts, in order.

    ``names`` are 64-bit names of the phrases.  ``places`` grow by one from word
    to word within a piece, and by more between pieces.  Those of text ``i`` lie
    from ``rows[i]`` to ``rows[i + 1]``.
    """

    names: np.ndarray
    places: np.ndarray
    rows: np.ndarray

    def where(self, kept: np.ndarray) -> Occurrences:
        at = np.flatnonzero(kept)
        return Occurrences(self.names[at], self.places[at], np.searchsorted(at, self.rows))

    def extended(self) -> tuple[Occurrences, np.ndarray, np.ndarray]:
        """Phrases one word longer, with the names of the two neighbours that each joins."""
        at = np.flatnonzero(np.diff(self.places) == 1)
        head, tail = self.names[at], self.names[at + 1]
        names = corpus.mix(head * _HEAD + tail * _TAIL)
        return Occurrences(names, self.places[at], np.searchsorted(at, self.rows)), head, tail


def _language_names(langs: pa.Array) -> np.ndarray:
    """A 64-bit name for the language of each text."""
    coded = langs.dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
             for lang in coded.dictionary.to_pylist()]
    return np.array(names, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _words(block: pa.RecordBatch) -> tuple[Occurrences, corpus.Words, np.ndarray]:
    """The single words of a block; a word has another name in each language."""
    data, offsets = corpus.text_bytes(block.column("text"))
    words = corpus.split_words(data, offsets, _SEPARATORS)
    text = np.repeat(np.arange(block.num_rows), np.diff(words.rows))
    marks = np.cumsum(_BETWEEN[data])[words.starts] if len(words.starts) else np.empty(0, np.int64)
    places = np.arange(len(text)) + marks + text
    return Occurrences(words.hashes ^ _language_names(block.column("lang"))[text], places, words.rows), words, data


def _screened(names: np.ndarray, screen: np.ndarray) -> np.ndarray:
    slot = (names >> np.uint64(64 - SCREEN_BITS)).astype(np.int64)
    return screen[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def _screen(frequent: DataFrame) -> np.ndarray:
    """A table of bits, of fixed size, that are set for every frequent phrase and few others."""
    slot = F.shiftrightunsigned("phrase", 64 - SCREEN_BITS) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << SCREEN_BITS - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _counted(names: np.ndarray) -> pa.RecordBatch:
    names, n = np.unique(names, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["phrase", "n"])


def _relation(found: Occurrences, head: np.ndarray, tail: np.ndarray) -> pa.RecordBatch:
    """One row per text; the last one also names the two parts of each distinct phrase."""
    gaps = np.diff(found.places, prepend=found.places[:1] - 2)
    lists = [pa.ListArray.from_arrays(pa.array(found.rows.astype(np.int32)), pa.array(values))
             for values in (gaps.astype(np.int32), found.names.view(np.int64))]
    _, once = np.unique(found.names, return_index=True)
    made = pa.StructArray.from_arrays([pa.array(v[once].view(np.int64)) for v in (found.names, head, tail)],
                                      ["phrase", "head", "tail"])
    ends = np.zeros(len(found.rows), np.int32)
    ends[-1] = len(once)
    return pa.RecordBatch.from_arrays([*lists, pa.ListArray.from_arrays(pa.array(ends), made)], ["gaps", "names", "made"])


def _stored_occurrences(batch: pa.RecordBatch) -> Occurrences:
    gaps, names = batch.column("gaps"), batch.column("names")
    rows = np.append(0, np.cumsum(gaps.value_lengths().to_numpy(zero_copy_only=False)))
    return Occurrences(names.flatten().to_numpy().view(np.uint64), np.cumsum(gaps.flatten().to_numpy().astype(np.int64)), rows)


def _map(source: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to blocks of texts, or to batches of stored occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    if "text" in source.columns:
        return corpus.map_blocks(source, function, schema)
    return source.mapInArrow(run, schema)


def _count_words(docs: DataFrame) -> DataFrame:
    """``phrase`` (its name), ``lang``, ``text`` and ``n`` of every distinct word."""

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        found, words, data = _words(block)
        names, first, n = np.unique(found.names, return_index=True, return_counts=True)
        low, high, row = words.starts[first], words.ends[first], np.searchsorted(words.rows, first, "right") - 1
        whole = data.tobytes()
        texts = [whole[a:b].lower() for a, b in zip(low.tolist(), high.tolist())]  # A-Z alone
        return pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), block.column("lang").take(pa.array(row)),
             pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n)], ["phrase", "lang", "text", "n"])

    counts = corpus.map_blocks(docs, run, "phrase bigint, lang string, text string, n bigint")
    return counts.groupBy("phrase", "lang", "text").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, list[DataFrame]]:
    """The words of each language in all, and the phrases of each length that occur ``least`` times.

    The tables of phrases start with single words.  They have ``phrase`` (a 64-bit
    name), ``lang``, ``text``, ``n``, ``last`` (its last word), ``firsts`` and ``lasts``
    (how often its first and its last 1, 2, ... words occur), ``head`` and ``tail``
    (the names of all but its last and all but its first word).
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = corpus.stored(_count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    nothing = F.array().cast("array<bigint>")
    known = words.where(F.col("n") >= least).select(
        "*", F.col("text").alias("last"), nothing.alias("firsts"), nothing.alias("lasts"),
        F.lit(None).cast("bigint").alias("head"), F.lit(None).cast("bigint").alias("tail"))
    tables, source = [known], docs
    word_screen = spark.sparkContext.broadcast(_screen(known))

    def neighbours(batch: pa.RecordBatch) -> tuple[Occurrences, np.ndarray, np.ndarray]:
        if "text" not in batch.schema.names:
            return _stored_occurrences(batch).extended()
        found = _words(batch)[0]
        return found.where(_screened(found.names, word_screen.value)).extended()

    for length in range(2, longest + 1):
        counts = (_map(source, lambda batch: _counted(neighbours(batch)[0].names), "phrase bigint, n bigint")
                  .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        counts = corpus.stored(counts, f"frequent-{length}")
        screen = spark.sparkContext.broadcast(_screen(counts))

        def extend(batch: pa.RecordBatch, screen=screen) -> pa.RecordBatch:
            found, head, tail = neighbours(batch)
            kept = _screened(found.names, screen.value)
            return _relation(found.where(kept), head[kept], tail[kept])

        source = corpus.stored(
            _map(source, extend, "gaps array<int>, names array<bigint>, "
                                 "made array<struct<phrase: bigint, head: bigint, tail: bigint>>"), f"occurrences-{length}")
        parts = source.select(F.explode("made").alias("made")).select("made.*").distinct()
        head = tables[-1].select(F.col("phrase").alias("head"), "lang", F.col("text").alias("start"), "firsts", F.col("n").alias("n_head"))
        tail = tables[-1].select(F.col("phrase").alias("tail"), "last", "lasts", F.col("n").alias("n_tail"))
        longer = counts.join(parts, "phrase").join(head, "head").join(tail, "tail")
        tables.append(corpus.stored(longer.select(
            "phrase", "lang", F.concat_ws(" ", "start", "last").alias("text"), "n", "last",
            F.concat("firsts", F.array("n_head")).alias("firsts"), F.concat("lasts", F.array("n_tail")).alias("lasts"),
            "head", "tail"), f"phrases-{length}"))
    return totals, tables


def weakest_cut() -> Column:
    """The cut of a phrase in two with the lowest ``score``, with its place ``k`` and the counts ``l`` and ``r``.

    Products of counts can pass 64 bits, so they are decimals of 38 digits.
    """
    left, right = "element_at(firsts, k)", "element_at(lasts, size(lasts) + 1 - k)"
    times = "1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))"
    by = f"cast({left} as decimal(18, 0)) * cast({right} as decimal(18, 0))"
    return F.expr(f"array_min(transform(sequence(1, size(firsts)), k -> "
                  f"named_struct('score', ({times}) div ({by}), 'k', k, 'l', {left}, 'r', {right})))")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  Texts are split
    at ``. , ; : ! ?`` and line breaks, and phrases of 2 to ``longest`` words that
    occur ``least`` times within such pieces are scored: cut in two parts that occur
    ``l`` and ``r`` times, a phrase that occurs ``a`` times among ``n`` words scores
    ``1000 * a * n / (l * r)``, rounded down, at its weakest cut.  A phrase that only
    occurs inside one longer phrase is left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A null language is ``und``; a null
    or empty text has no words; an empty table gives no rows.

    Phrases are told apart by 64-bit names built from the names of their parts.
    """
    totals, tables = frequent_phrases(docs, longest, least)
    found = None
    for shorter, longer in zip(tables[1:], [*tables[2:], None]):
        if longer is not None:
            inside = longer.select(F.explode(F.array("head", "tail")).alias("phrase"), "n").distinct()
            shorter = shorter.join(inside, ["phrase", "n"], "left_anti")
        own = shorter.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "firsts", "lasts")
        found = own if found is None else found.union(own)
    scored = (found.join(totals.withColumnRenamed("words", "n"), "lang").withColumn("cut", weakest_cut())
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # The first of each part of a language are ranked again, so that no task sorts them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = (scored.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
