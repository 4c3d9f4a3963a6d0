"""Exact near-duplicate groups: documents whose word shingles overlap enough.

Two sets can only be similar if they share one of their first shingles in a
common order, rare ones first.  Documents that share one meet in a group; there
a signature tree, whose nodes hold combined bitmaps and size ranges, leaves the
pairs that may overlap enough, and those are checked on the full sets.
Documents already known to be connected are not compared again, so a large
group of copies needs about one check for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import corpus

WORDS = 5
#: Sets are linked when ``100 * shared >= PERCENT * united``.
PERCENT = 75
#: Shingles first in more documents than this, but for one in each task, come last in the order.
COMMON = 10
#: A task remembers the shingles it has met in a table with two to this power places.
SEEN_BITS = 24
#: Common shingles sent to every task at most.
MOST_COMMON = 1_000_000
BITS = 1024
LEAF = 16
#: Groups of so many sets offer all their pairs in the first round, and take no part in later ones.
SMALL = 3
#: Partners offered for each document and round; the last round offers all.
PARTNERS = (1, 16, None)


def _sets(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    split = corpus.split_words(*corpus.text_bytes(block.column("text")), corpus.SPACES)
    runs = corpus.word_runs(split.hashes, WORDS)
    for first, last in zip(split.rows.tolist(), split.rows[1:].tolist()):
        if last - first >= WORDS:
            own = np.sort(runs[first:last - WORDS + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield corpus.word_runs(split.hashes[first:last], max(1, last - first))


def _prefix_size(size: int) -> int:
    """So many first shingles of a set meet those of every set linked with it."""
    return size - -(-PERCENT * size // 100) + 1 if size else 0


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that are often among the first; which these are affects speed alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SEEN_BITS, bool)
        for block in corpus.blocks(batches, size=corpus.SMALL_BLOCK_BYTES):
            first = [s[:_prefix_size(len(s))] for s in _sets(block)]
            shingles, times = np.unique(np.concatenate([*first, np.empty(0, np.uint64)]), return_counts=True)
            slot = (shingles >> np.uint64(64 - SEEN_BITS)).astype(np.int64)
            often = seen[slot] | (times > 1)
            seen[slot] = True
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

    counts = docs.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    with corpus.small_batches(docs.sparkSession):
        top = counts.where(F.col("n") > COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    return np.sort(top.shingle.to_numpy(np.int64).view(np.uint64))


def describe(docs: DataFrame) -> DataFrame:
    """``n_shingles``, ``set_id`` (null without words), bitmap and first shingles of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        common, rows = shared.value, []
        for own in _sets(block):
            size = len(own)
            if not size:
                rows.append((0, None, None, None))
                continue
            bits = np.zeros(BITS, bool)
            bits[(own & np.uint64(BITS - 1)).astype(np.int64)] = True
            first = own[:_prefix_size(size)]
            if len(common):
                late = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
                first = np.concatenate([own[~late], own[late]])[:_prefix_size(size)]
            rows.append((size, int(corpus.mix(own * np.uint64(0xD1342543DE82EF95) + np.uint64(size)).sum().view(np.int64)),
                         np.packbits(bits).tobytes(), first.view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                          ["doc_id", "n_shingles", "set_id", "bitmap", "first"])

    return corpus.map_blocks(docs, run, "doc_id bigint, n_shingles bigint, set_id bigint, bitmap binary, first array<bigint>",
                             corpus.SMALL_BLOCK_BYTES)


def _groups(sets: DataFrame) -> DataFrame:
    """Which documents meet in which ``group`` of ``n``: those sharing a first shingle.

    Shingles shared by the same documents make one group, not many.  Shingles
    are told apart by 40 bits here; a chance match only adds a comparison.
    """
    every = Window.partitionBy("shingle")
    rows = sets.select(F.explode("first").alias("shingle"), "doc_id").withColumn("shingle", F.shiftrightunsigned("shingle", 24))
    return (rows.select("doc_id", F.count("*").over(every).alias("n"), F.bit_xor(F.xxhash64("doc_id")).over(every).alias("x"),
                        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).over(every).alias("y"))
            .where("n > 1").select(F.xxhash64("n", "x", "y").alias("group"), "n", "doc_id").distinct())


def _may_link(sizes_a: np.ndarray, sizes_b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes could be linked with at most so many shingles shared."""
    most = np.minimum(most, np.minimum(sizes_a, sizes_b))
    return 100 * most >= PERCENT * (sizes_a + sizes_b - most)


def _count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(-1, dtype=np.int64)


def _nearest(at: int, sizes: np.ndarray, bits: np.ndarray, others: np.ndarray, partners: int) -> np.ndarray:
    """The ``others`` that may be linked with a set, the most alike first."""
    shared = _count(bits[at] & bits[others])
    own, their = _count(bits[at]), _count(bits[others])
    most = np.minimum(sizes[at] - own, sizes[others] - their) + shared
    fits = np.flatnonzero(_may_link(sizes[at], sizes[others], most))
    alike = shared[fits] / np.maximum(1, own + their[fits] - shared[fits])
    return others[fits[np.argsort(-alike, kind="stable")[:partners]]]


def tree_pairs(sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of sets that may be linked and has different labels.

    The leaves of the signature tree hold sets of similar size.  A node knows
    the bitmaps of its sets combined by OR, their least and greatest size, and
    the most shingles that share a bit in any of them.  Two nodes are compared
    further only if sets of such sizes could share enough shingles.
    """
    order = np.argsort(sizes, kind="stable")
    levels = [(bits[order], sizes[order], sizes[order], sizes[order] - _count(bits[order]))]
    while len(levels[-1][0]) > 1:
        joined, low, high, hidden = levels[-1]
        cuts = np.arange(0, len(joined), LEAF)
        levels.append((np.bitwise_or.reduceat(joined, cuts), np.minimum.reduceat(low, cuts),
                       np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))
    pairs = [(np.zeros(1, np.int64), np.zeros(1, np.int64), len(levels) - 1)]
    found = [(np.empty(0, np.int64),) * 2]
    while pairs:
        a, b, level = pairs.pop()
        joined, low, high, hidden = levels[level]
        most = np.minimum(hidden[a], hidden[b]) + _count(joined[a] & joined[b])
        if level:  # two members share at most so much, and unite at least the larger of the least sizes
            most = np.minimum(most, np.minimum(high[a], high[b]))
            keep = 100 * most >= PERCENT * np.maximum(low[a], low[b])
        else:
            keep = _may_link(low[a], low[b], most)
        a, b = a[keep], b[keep]
        if not level:
            a, b = order[a], order[b]
            apart = labels[a] != labels[b]
            found.append((a[apart], b[apart]))
            continue
        for part in range(0, len(a), 4096):  # bounds the memory of a large group
            first, second = a[part:part + 4096], b[part:part + 4096]
            steps = np.arange(LEAF)
            x = np.repeat(first[:, None] * LEAF + steps, LEAF, 1).ravel()
            y = np.tile(second[:, None] * LEAF + steps, (1, LEAF)).ravel()
            real = (x < len(levels[level - 1][0])) & (y < len(levels[level - 1][0])) & ((x < y) | (level > 1) & (x == y))
            pairs.append((x[real], y[real], level - 1))
    return tuple(np.concatenate(side) for side in zip(*found))


def _candidates(ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray, labels: np.ndarray, partners: int | None):
    """Pairs of a group to check: all, or the nearest partners outside each set's component.

    Every set that may be linked with another is in a pair at the first call.
    """
    if partners is None:
        return tree_pairs(sizes, bits, labels)
    pairs = [np.empty((0, 2), np.int64)]
    values, counts = np.unique(labels, return_counts=True)
    if len(values) == len(labels):
        # Nothing is known yet: each leader takes the sets that may be like it.
        # Leaders go by id, so groups of the same copies offer the same pairs.
        left = np.argsort(ids)
        while len(left):
            leader, left = left[0], left[1:]
            like = _nearest(leader, sizes, bits, left, len(left))
            if not len(like):
                like = _nearest(leader, sizes, bits, np.delete(np.arange(len(sizes)), leader), 1)
            pairs.append(np.stack([np.full(len(like), leader), like], 1))
            left = left[~np.isin(left, like)]
    else:
        for at in np.flatnonzero(labels != values[counts.argmax()]):
            like = _nearest(at, sizes, bits, np.flatnonzero(labels != labels[at]), partners)
            pairs.append(np.stack([np.full(len(like), at), like], 1))
    return tuple(np.concatenate(pairs).T)


def map_groups(rows: DataFrame, function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of one or more whole groups at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last or held and held[-1].column("group")[-1].as_py() != group[0]:
                held.append(batch.slice(0, last))
                if (out := function(pa.Table.from_batches(held))) is not None:
                    yield out
                held = []
            held.append(batch.slice(last))
        if held and (out := function(pa.Table.from_batches(held))) is not None:
            yield out

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def _pairs(members: DataFrame, partners: int | None) -> DataFrame:
    """Distinct pairs ``a < b`` of documents to check."""

    def search(table: pa.Table) -> pa.RecordBatch | None:
        ids, sizes, labels, group, n = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "label", "group", "n"))
        bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(ids), -1)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(ids)]
        out = []
        for low, high in zip(cuts, cuts[1:]):
            a, b = _candidates(ids[low:high], sizes[low:high], bits[low:high], labels[low:high],
                               partners if n[low] > SMALL else None)
            out.append((ids[low:high][a], ids[low:high][b]))
        a, b = (np.concatenate(side) for side in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return map_groups(members, search, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least id that each id in ``links`` (``a``, ``b``) is connected with, as ``label``.

    Each step takes the least label among neighbours, then that label's own.
    """
    both = corpus.stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = corpus.stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, labels["id"] == near["a"])
                .select("id", F.least("label", "near").alias("next"), F.col("label").alias("before")))
        own = labels.select(F.col("id").alias("next"), F.col("label").alias("own"))
        new = corpus.stored(step.join(own, "next", "left").select(
            "id", F.least("next", F.coalesce("own", "next")).alias("label"), "before"), "labels")
        labels = new.select("id", "label")
        if not new.where("label != before").limit(1).count():
            return labels


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least ``doc_id`` connected) of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are separated by ASCII white space, with A-Z in lower case; fewer than five
    words are one shingle.  A text without words, null ones included, has no shingles and is
    linked with nothing.  Equal texts always share a component, and so do rows
    that repeat an id.  An empty table gives no rows.
    """
    docs = corpus.texts(docs)
    described = corpus.stored(describe(docs), "shingle-sets")
    # One document stands for all with the same set.
    equal = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = corpus.stored(described.select("doc_id", "set_id").join(equal.where("n > 1"), "set_id")
                           .where("doc_id > first_id").select("doc_id", "first_id"), "copies")
    sets = described.where("set_id is not null").join(copies, "doc_id", "left_anti")
    members = corpus.stored(_groups(sets).join(sets.select("doc_id", "n_shingles", "bitmap"), "doc_id"), "members")
    links = labels = full = None
    checked: list[DataFrame] = []
    for partners in PARTNERS:
        found = members.withColumn("label", F.col("doc_id"))
        if labels is not None:
            found = members.where(F.col("n") > SMALL).join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
                "label", F.coalesce("label", "doc_id"))
            unsettled = found.groupBy("group").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
            found = found.join(unsettled.select("group"), "group", "left_semi")
        pairs = _pairs(found, partners)
        for earlier in checked:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        pairs = corpus.stored(pairs, "pairs")
        checked.append(pairs)
        if full is None:  # the first pairs hold every document of later ones
            full = _full_sets(docs, pairs)
        linked = corpus.stored(_linked(pairs, full), "links")
        if labels is None or linked.limit(1).count():
            links = linked if links is None else links.union(linked)
            labels = components(links)
    first = F.coalesce("first_id", "doc_id")
    return (described.select("doc_id", "n_shingles").join(copies.distinct(), "doc_id", "left").withColumn("id", first)
            .join(labels, "id", "left").select("doc_id", "n_shingles", F.coalesce("label", "id").alias("component_id")))


def _linked(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The ``pairs`` that are linked.

    Bitmaps that grow with the sets first bound what two sets can share; only
    the rest are compared in full.
    """

    def enough(shared: Column) -> Column:
        return 100 * shared >= PERCENT * (F.col("n_a") + F.col("n_b") - shared)

    def folded(bits: str, other: str) -> Column:
        """``bits`` with its halves combined if ``other`` is shorter: sets that may be linked differ by one doubling."""
        half = F.size(other)
        return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half),
                                                      lambda x, y: x.bitwiseOR(y))).otherwise(F.col(bits))

    def count(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda total, x: total + F.bit_count(x))

    def most(both: Column) -> Column:
        hidden = F.least(F.col("n_a") - count(both["a"]), F.col("n_b") - count(both["b"]))
        return hidden + count(F.zip_with(both["a"], both["b"], lambda x, y: x.bitwiseAND(y)))

    brief = full.select("doc_id", "n", "bits")
    both = F.array(F.struct(folded("bits_a", "bits_b").alias("a"), folded("bits_b", "bits_a").alias("b")))
    may_link = F.exists(both, lambda pair: enough(most(pair)))
    left = corpus.stored(pairs.join(brief.toDF("a", "n_a", "bits_a"), "a").join(brief.toDF("b", "n_b", "bits_b"), "b")
                         .where(may_link).select("a", "b", "n_a", "n_b"), "close-pairs")
    wanted = corpus.stored(left.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "close-ids")
    sets = full.select("doc_id", "shingles").join(wanted, "doc_id", "left_semi")
    return (left.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(enough(F.size(F.array_intersect("set_a", "set_b")))).select("a", "b"))


def _full_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Size ``n``, all ``shingles`` and a bitmap of them, ``bits``, of the documents in ``pairs``."""
    wanted = corpus.stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")

    def bitmap(own: np.ndarray) -> np.ndarray:
        """Two to four bits for each shingle, in whole 64-bit numbers."""
        bits = np.zeros(max(64, 1 << (2 * len(own) - 1).bit_length()), bool)
        bits[(own & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        return np.packbits(bits).view(np.int64)

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = [*_sets(block)]
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()), pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n", "bits", "shingles"])

    rows = docs.join(wanted, "doc_id", "left_semi")
    return corpus.stored(corpus.map_blocks(
        rows, run, "doc_id bigint, n int, bits array<bigint>, shingles array<bigint>", corpus.SMALL_BLOCK_BYTES), "full-sets")
