"""Finding test items, edited copies included, in training documents.

Every run of three words of a test item seeds the search: where a document has
one and enough of the item's words around it, the two are aligned, and the local
alignment score says how much of the item the passage repeats.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: The share of an item's full score from which a passage counts as a copy.
LEAST_SCORE = 0.4
#: A copy repeats at least this many words, or the whole of a shorter item: fewer are shared by chance.
LEAST_WORDS = 6
#: Bytes of test items compared with the corpus in one pass.
PASS_BYTES = 32_000_000
SCHEMA = "doc_id bigint, item_id bigint, score double, start int, end int"


@dataclasses.dataclass
class Items:
    """Test items as word hashes, and the seeds that lead to them."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    filter: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64)


def _prepare(rows: list) -> Items | None:
    """Index every run of ``SEED_WORDS`` words of the items.

    How common a run is does not matter: a much-copied item makes its own words common.
    """
    data = pa.array([r["text"] for r in rows], pa.string())
    split = corpus.split_words(*corpus.text_bytes(data), corpus.MARKS)
    words = [split.hashes[a:b] for a, b in zip(split.rows, split.rows[1:])]
    counts = np.array([max(0, len(own) - SEED_WORDS + 1) for own in words], np.int64)
    if not counts.sum():
        return None
    seeds = np.concatenate([corpus.word_runs(own, SEED_WORDS) for own in words])
    place = np.arange(len(seeds)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.argsort(seeds, kind="stable")
    listed = np.zeros(1 << 24, bool)
    listed[_slots(seeds)] = True
    return Items([r["item_id"] for r in rows], words, seeds[order], np.repeat(np.arange(len(words)), counts)[order],
                 place[order], np.packbits(listed))


def _least_score(words: int) -> float:
    """The score from which a passage counts as a copy of an item of so many words."""
    return max(LEAST_SCORE, min(1.0, LEAST_WORDS / words))


def _best_end(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """The Smith-Waterman score of two word sequences, and where the best alignment ends in each."""
    steps = -GAP * np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        row = np.maximum(above + GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH), out=row[1:])
        above = np.maximum.accumulate(row + steps) - steps  # gaps in the item
        at = int(above.argmax())
        if above[at] > best[0]:
            best = (int(above[at]), at, i + 1)
    return best


def _align(words: np.ndarray, item: np.ndarray, starts: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Score the passages of a text where seeds put the item's start, as words from and to.

    Passages with too few of the item's words to count as a copy are left out.
    """
    starts = np.sort(starts)
    for group in np.split(starts, np.flatnonzero(np.diff(starts) > len(item)) + 1):
        low = max(0, int(group[0]) - len(item) // 2)
        passage = words[low:int(group[-1]) + len(item) + len(item) // 2 + 1]
        if np.isin(item, passage).sum() < _least_score(len(item)) * len(item):
            continue
        score, end, item_end = _best_end(passage, item)
        _, back, _ = _best_end(passage[:end][::-1], item[:item_end][::-1])
        yield score / (MATCH * len(item)), low + end - back, low + end


def _search(block: pa.RecordBatch, items: Items) -> pa.RecordBatch | None:
    data, offsets = corpus.text_bytes(block.column("text"))
    split = corpus.split_words(data, offsets, corpus.MARKS)
    runs = corpus.word_runs(split.hashes, SEED_WORDS)
    at = np.flatnonzero(np.unpackbits(items.filter).view(bool)[_slots(runs)])
    low, high = (np.searchsorted(items.seeds, runs[at], side) for side in ("left", "right"))
    hits = np.repeat(at, high - low)
    found = np.repeat(low, high - low) + np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    row = np.searchsorted(split.rows, hits, "right") - 1
    whole = hits + SEED_WORDS <= split.rows[row + 1]
    hits, found, row = hits[whole], found[whole], row[whole]
    item, start = items.seed_item[found], hits - split.rows[row] - items.seed_place[found]
    order = np.lexsort((item, row))
    out = []
    for group in np.split(order, np.flatnonzero(np.diff(row[order]) | np.diff(item[order])) + 1) if len(order) else []:
        r, i = int(row[group[0]]), int(item[group[0]])
        first = int(split.rows[r])
        score, begin, end = max(_align(split.hashes[first:int(split.rows[r + 1])], items.words[i], start[group]), default=(0.0, 0, 0))
        if score >= _least_score(len(items.words[i])):
            a, b = int(split.starts[first + begin]), int(split.ends[first + end - 1])
            before = len(data[offsets[r]:a].tobytes().decode())
            out.append((block.column("doc_id")[r].as_py(), items.ids[i], score, before, before + len(data[a:b].tobytes().decode())))
    if not out:
        return None
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "item_id", "score", "start", "end"])


def find_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document and a test item that it repeats, edits allowed.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored.  Returns the pair, the best passage's ``score``
    (1: the whole item word for word) and its ``start`` and ``end`` in
    characters.  Letter case and ASCII punctuation do not count.  Null, empty
    or very short items (under three words) and empty documents match nothing, and an
    item of up to six words only its whole text;
    repeated documents are each reported.  The test items are sent to every
    task, in as many passes as their size asks for; documents never move.
    """
    docs, spark = corpus.texts(docs), docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    found = spark.createDataFrame([], SCHEMA)
    for n in range(passes):
        part = _prepare(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect())
        if part is not None:
            shared = spark.sparkContext.broadcast(part)
            found = found.union(corpus.map_blocks(docs, lambda block, shared=shared: _search(block, shared.value), SCHEMA,
                                                  corpus.SMALL_BLOCK_BYTES))
    return found
