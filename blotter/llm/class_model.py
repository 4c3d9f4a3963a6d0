"""A class-based language model: words follow classes, classes follow each other.

The chance of a word is that of its class after the class of the word before,
times its share of the class.  Exchange clustering finds the classes: word by
word, each moves to the class that makes the class sequence of the corpus most
likely.  The most frequent words move in one task, while the others stand by
in pools of words with the same ending.  Then each of the others goes, by its own
neighbours, to the class where it fits best.  Only words that training has never
seen keep the class of their pool.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus

CLASSES = 48
#: Words with at least this share of all tokens take part in the exchange: at most one over it.
OWN_SHARE = 1e-4
#: Counts of words with at least this share are sent to every task; others are joined.
SENT_SHARE = 1e-6
POOLS = 256
#: Rounds of the exchange at most; it ends sooner once no word moves.
ROUNDS = 20
#: Tokens that the ending of a word counts for beside its own neighbours.
ENDING_TOKENS = 1.0
#: Times that the words outside the exchange are placed, each time by the classes of the time before.
PLACINGS = 2
#: Marks a token whose word was not sent, beside its pool's class.
OPEN = 128
#: The end of a text, as a word hash.
END = 1
#: Pseudo-count of the classes' overall shares beside each class.
SMOOTHING = 50.0


@dataclasses.dataclass
class Vocabulary:
    """Counted words: ``words`` and ``counts`` hold the frequent ones in order of their hash."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray  # the unit of each frequent word, or -1 for its pool's
    sizes: np.ndarray  # tokens of each unit
    members: np.ndarray  # distinct words of each unit


@dataclasses.dataclass
class Classes:
    """The class of each frequent word (-1: not placed yet), with its count, and of each pool."""

    words: np.ndarray
    counts: np.ndarray
    settled: np.ndarray  # whether the exchange placed the word
    classes: np.ndarray
    pools: np.ndarray

    def look_up(self, words: np.ndarray, pools: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class of each token, its count or -1 where that was not sent, and whether it is settled."""
        if not len(self.words):
            return self.pools[pools], np.full(len(words), -1), np.zeros(len(words), bool)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return (np.where(known & (self.classes[place] >= 0), self.classes[place], self.pools[pools]), np.where(known, self.counts[place], -1),
                known & self.settled[place])


def _tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and pools of a block with an end after each text, and where each text ends."""
    data, offsets = corpus.text_bytes(block.column("text"))
    split = corpus.split_words(data, offsets, corpus.SPACES)
    pool = np.zeros(len(split.hashes), np.int64)
    for back in (1, 2):
        at = split.ends - back
        letter = np.where(at >= split.starts, data[np.maximum(at, 0)], 0) if len(data) else pool
        pool = pool * 31 + (letter | 32)
    ends = split.rows[1:]
    return np.insert(split.hashes, ends, END), np.insert(pool % POOLS, ends, 0), ends + np.arange(1, len(ends) + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), ``pool`` and ``n`` over all texts, ends included."""

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        words, pools, _ = _tokens(block)
        distinct, first, n = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(pools[first].astype(np.int32)), pa.array(n)],
                                          ["word", "pool", "n"])

    return (corpus.map_blocks(docs, count, "word bigint, pool int, n bigint")
            .groupBy("word").agg(F.first("pool").alias("pool"), F.sum("n").alias("n")))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent = counts.where(F.col("n") >= SENT_SHARE * tokens).toPandas()
    order = np.argsort(sent.word.to_numpy(np.int64).view(np.uint64))
    words, n = sent.word.to_numpy(np.int64).view(np.uint64)[order], sent.n.to_numpy(np.int64)[order]
    own = (n >= OWN_SHARE * tokens) | (words == END)
    units = np.where(own, POOLS + np.cumsum(own) - 1, -1)
    sizes, members = np.zeros(POOLS + own.sum()), np.zeros(POOLS + own.sum())
    rest = counts.where((F.col("n") < OWN_SHARE * tokens) & (F.col("word") != END)).groupBy("pool").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    sizes[rest.pool.to_numpy(int)], members[rest.pool.to_numpy(int)] = rest.n.to_numpy(float), rest.words.to_numpy(float)
    sizes[units[own]], members[units[own]] = n[own], 1
    return Vocabulary(tokens, distinct, words, n, units, sizes, members)


def _units(vocabulary: Vocabulary, words: np.ndarray, pools: np.ndarray) -> np.ndarray:
    """The unit of each token."""
    if not len(vocabulary.words):
        return pools
    place = np.minimum(np.searchsorted(vocabulary.words, words), len(vocabulary.words) - 1)
    unit = np.where(vocabulary.words[place] == words, vocabulary.units[place], -1)
    return np.where(unit < 0, pools, unit)


def _unit_pairs(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often unit ``a`` stands before unit ``b``, as ``n``; the last token of a block comes before its first."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.sizes)

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        words, pools, _ = _tokens(block)
        units = _units(shared.value, words, pools)
        pairs, n = np.unique(np.concatenate([units[-1:], units[:-1]]) * size + units, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs // size), pa.array(pairs % size), pa.array(n)], ["a", "b", "n"])

    return corpus.stored(corpus.map_blocks(docs, count, "a bigint, b bigint, n bigint")
                         .groupBy("a", "b").agg(F.sum("n").alias("n")), "unit-pairs")


def exchange(classes: np.ndarray, first: np.ndarray, second: np.ndarray, n: np.ndarray,
             rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Move units between ``classes``, in place, until the class sequence gets no likelier.

    Unit ``first[i]`` stands ``n[i]`` times before ``second[i]``; no pair comes
    twice.  In each round every unit, the most frequent first, goes to the class
    that suits it best as all others stand at that moment.  Returns how often
    each class stands before and after each unit, and how many units moved in
    each round.
    """
    size = len(classes)
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    table = lambda rows, columns, values, height: np.bincount(
        rows * CLASSES + columns, values, height * CLASSES).reshape(height, CLASSES)
    sizes, totals = np.bincount(second, n, size), np.bincount(classes[second], n, CLASSES)
    pairs = table(classes[first], classes[second], n, CLASSES)  # class before, class after
    alone = first == second
    own = np.bincount(first[alone], n[alone], size)
    first, second, n = first[~alone], second[~alone], n[~alone]
    before, after = table(second, classes[first], n, size), table(first, classes[second], n, size)

    def neighbours(units: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(units, kind="stable")
        return others[order], n[order], np.searchsorted(units[order], np.arange(size + 1))

    sides = (before, *neighbours(first, second)), (after, *neighbours(second, first))
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    moves: list[int] = []
    while len(moves) < rounds and (not moves or moves[-1]):
        moved = 0
        for unit in order:
            old, left, right = classes[unit], before[unit], after[unit]
            pairs[:, old] -= left
            pairs[old] -= right
            pairs[old, old] -= own[unit]
            totals[old] -= sizes[unit]
            now = entropy(pairs)
            as_next, as_last = entropy(pairs + left[:, None]) - now, entropy(pairs + right) - now
            within = entropy(pairs.diagonal() + left + right + own[unit]) - now.diagonal()
            gain = (as_next.sum(0) - as_next.diagonal() + as_last.sum(1) - as_last.diagonal() + within
                    - 2 * (entropy(totals + sizes[unit]) - entropy(totals)))
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            pairs[:, new] += left
            pairs[new] += right
            pairs[new, new] += own[unit]
            totals[new] += sizes[unit]
            if new != old:
                classes[unit] = new
                moved += 1
                for seen, near, times, cuts in sides:
                    at = slice(cuts[unit], cuts[unit + 1])
                    seen[near[at], old] -= times[at]
                    seen[near[at], new] += times[at]
        moves.append(moved)
    each = np.arange(size)
    before[each, classes] += own
    after[each, classes] += own
    return before, after, moves


def find_classes(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class stands before and after it.

    One task moves all units, as each move depends on those before it.  It holds
    the counts of unit pairs, whose number depends on the units alone: about a
    thousand words of a language reach ``OWN_SHARE``, whatever the corpus.
    """
    start = np.empty(len(vocabulary.sizes), np.int64)
    start[np.argsort(-vocabulary.sizes, kind="stable")] = np.arange(len(start)) % CLASSES

    def run(batches):
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        for batch in batches:
            for held, column in zip(columns, batch.columns):
                held.append(column.to_numpy())
        classes = start.copy()
        before, after, _ = exchange(classes, *map(np.concatenate, columns))
        lists = (pa.array(side.tolist(), pa.list_(pa.float64())) for side in (before, after))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(classes))), pa.array(classes), *lists],
                                         ["unit", "class", "before", "after"])

    rows = _unit_pairs(docs, vocabulary).coalesce(1).mapInArrow(
        run, "unit bigint, class bigint, before array<double>, after array<double>").toPandas().sort_values("unit")
    return rows["class"].to_numpy(np.int64), np.stack(rows.before), np.stack(rows.after)


def place_words(docs: DataFrame, known: Classes, fit: np.ndarray, likely: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word that the exchange did not settle.

    ``fit`` tells how well each class suits a word for each class before it, then
    for each class after it; ``likely`` how well each class suits each pool.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, fit, likely))

    def neighbours(block: pa.RecordBatch) -> pa.RecordBatch:
        words, pools, _ = _tokens(block)
        of, _, settled = shared.value[0].look_up(words, pools)
        rest = np.flatnonzero(~settled)
        rest = rest[np.argsort(words[rest], kind="stable")]
        # Every text ends with a settled token, so a next one exists.
        near = np.stack([of[rest - 1], of[rest + 1]], 1).astype(np.uint8)
        first = np.flatnonzero(np.diff(words[rest], prepend=~words[rest[:1]]))
        cuts = np.append(first, len(rest)).astype(np.int32) * 2
        near = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(near)])
        return pa.RecordBatch.from_arrays([pa.array(words[rest[first]].view(np.int64)), pa.array(pools[rest[first]].astype(np.int32)), near],
                                          ["word", "pool", "near"])

    def place(batches):
        _, fit, likely = shared.value

        def rows(word, pool, n, fits):
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array((fits + likely[pool]).argmax(1).astype(np.int32))],
                                              ["word", "n", "class"])

        last = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty((0, CLASSES))
        for batch in batches:
            if not batch.num_rows:
                continue
            near, cuts = corpus.text_bytes(batch.column("near"))
            n = np.diff(cuts) // 2
            slot = np.repeat(np.arange(len(n)) * 2 * CLASSES, 2 * n) + near
            slot[1::2] += CLASSES
            fits = np.bincount(slot, minlength=len(n) * 2 * CLASSES).reshape(-1, 2 * CLASSES) @ fit
            new = batch.column("word").to_numpy(), batch.column("pool").to_numpy(), n, fits
            word, pool, n, fits = (np.concatenate(both) for both in zip(last, new))
            first = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
            whole = word[first], pool[first], np.add.reduceat(n, first), np.add.reduceat(fits, first)
            yield rows(*(column[:-1] for column in whole))
            last = tuple(column[-1:] for column in whole)  # may go on in the next batch
        yield rows(*last)

    found = corpus.map_blocks(docs, neighbours, "word bigint, pool int, near binary")
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(place, "word bigint, n bigint, class int")


def _class_pairs(classes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, from how often each stands before each unit."""
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows.T, classes, before)
    return follows


def _pairs(docs: DataFrame, known: Classes) -> np.ndarray:
    """How often each class follows each other one, as far as words are known."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        words, pools, _ = _tokens(block)
        of, _, _ = shared.value.look_up(words, pools)
        n = np.bincount(np.concatenate([of[-1:], of[:-1]]) * CLASSES + of)
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["step", "n"])

    return _matrix(corpus.map_blocks(docs, count, "step bigint, n bigint"))


def _matrix(steps: DataFrame) -> np.ndarray:
    rows = steps.groupBy("step").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(rows.step.to_numpy(int), rows.n.to_numpy(float), CLASSES * CLASSES).reshape(CLASSES, CLASSES)


def _learn(training: DataFrame) -> tuple[Vocabulary, Classes, DataFrame, np.ndarray]:
    """The words of ``training``, their classes, the table of those placed one by one, and the room in each class."""
    vocabulary = _vocabulary(corpus.stored(count_words(training), "word-counts"))
    units, before, after = find_classes(training, vocabulary)
    settled = vocabulary.units >= 0
    known = Classes(vocabulary.words, vocabulary.counts, settled,
                    np.where(settled, units[vocabulary.units], -1), units[:POOLS])
    near = np.hstack([before, after])[:POOLS] / np.maximum(vocabulary.sizes[:POOLS, None], 1)
    members = np.zeros(CLASSES)
    for placing in range(PLACINGS):
        # At first every token has the class of its unit, and the exchange has counted those.
        follows = _pairs(training, known) if placing else _class_pairs(units, before)
        sizes = follows.sum(0)
        overall = (sizes + 1) / (sizes.sum() + CLASSES)
        fit = np.log((np.concatenate([follows, follows.T]) + SMOOTHING * np.tile(overall, 2)[:, None]) / (sizes + SMOOTHING))
        # Classes that took in many words are likelier to take in another.
        likely = ENDING_TOKENS * near @ fit + np.log(members + 1)
        placed = corpus.stored(place_words(training, known, fit, likely), "word-classes")
        sent = placed.where(F.col("n") >= SENT_SHARE * vocabulary.tokens).toPandas()
        known.classes[np.searchsorted(known.words, sent.word.to_numpy(np.int64).view(np.uint64))] = sent["class"].to_numpy(int)
        for r in placed.groupBy("class").count().collect():
            members[r["class"]] = r["count"]
    # A word's share of its class, but for its own count; each class keeps room for one unseen word.
    room = np.bincount(known.classes[settled], known.counts[settled] + 1, CLASSES) + 1
    for r in placed.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        room[r["class"]] += r["n"]
    return vocabulary, known, placed, room


def _tag(docs: DataFrame, known: Classes, placed: DataFrame) -> DataFrame:
    """Each text's ``classes``, a byte for each token, with ``n_known`` and ``own``: the log10 counts of its words."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def tag(block: pa.RecordBatch) -> pa.RecordBatch:
        words, pools, ends = _tokens(block)
        of, n, _ = shared.value.look_up(words, pools)
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        total = lambda values: np.bincount(row, values, len(ends))
        rare, cuts = np.flatnonzero(n < 0), np.append(0, ends).astype(np.int32)
        of = (of + OPEN * (n < 0)).astype(np.uint8)
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(total(n > 0).astype(np.int64)), pa.array(total(np.log10(np.maximum(n, 0) + 1))),
             pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(of)]),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, cuts).astype(np.int32)), pa.array(words[rare].view(np.int64)))],
            ["doc_id", "n_known", "own", "classes", "rare"])

    def fill(batches):
        for batch in batches:
            data, cuts = corpus.text_bytes(batch.column("classes"))
            is_open = np.flatnonzero(data >= OPEN)
            data, found = data % OPEN, batch.column("found")
            row = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
            place, of = np.divmod(found.flatten().to_numpy(), CLASSES)
            data[is_open[np.searchsorted(is_open, cuts[:-1])[row] + place] if len(row) else row] = of
            filled = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_known"), batch.column("own"), filled],
                                             ["doc_id", "n_known", "own", "classes"])

    schema = "doc_id bigint, n_known bigint, own double, classes binary"
    rows = corpus.stored(corpus.map_blocks(docs, tag, schema + ", rare array<bigint>")
                         .withColumn("row", F.monotonically_increasing_id()), "tagged")
    rare = (rows.select("row", F.posexplode("rare").alias("place", "word")).join(placed, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_own"),
                 F.collect_list(F.col("place").cast("bigint") * CLASSES + F.col("class")).alias("found")))
    return corpus.stored(rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("own") + F.coalesce("more_own", F.lit(0.0))).alias("own"), "classes", "found").mapInArrow(fill, schema), "classes")


def _steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each token's step from the class before it, as one number, and where each text ends; an end comes before each text."""
    of, cuts = corpus.text_bytes(batch.column("classes"))
    before = np.concatenate([of[-1:], of[:-1]]).astype(np.int64)
    return before * CLASSES + of, cuts[1:]


def _score(docs: DataFrame, training: DataFrame, learned: Column | None = None) -> DataFrame:
    """``score_texts``, where the rows of ``docs`` that ``learned`` picks may be the training texts."""
    vocabulary, known, placed, room = _learn(training)
    tagged = _tag(docs, known, placed)

    def count(batches):
        sums = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            sums += np.bincount(_steps(batch)[0], minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["step", "n"])

    seen = tagged.where(learned) if learned is not None else _tag(training, known, placed)
    follows = _matrix(seen.select("classes").mapInArrow(count, "step bigint, n bigint"))
    overall = (follows.sum(0) + 1) / (follows.sum() + CLASSES)
    chances = (follows + SMOOTHING * overall) / (follows.sum(1, keepdims=True) + SMOOTHING)
    shared = docs.sparkSession.sparkContext.broadcast((np.log10(chances) - np.log10(room)).ravel())

    def score(batches):
        for batch in batches:
            steps, ends = _steps(batch)
            n = np.diff(ends, prepend=0)
            path = np.bincount(np.repeat(np.arange(len(n)), n), shared.value[steps], len(n))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_known", "own")), pa.array(n), pa.array(path)],
                                             ["doc_id", "n_known", "own", "n_tokens", "path"])

    scored = tagged.mapInArrow(score, "doc_id bigint, n_known bigint, own double, n_tokens bigint, path double")
    base = F.col("own") - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.tokens + vocabulary.distinct + 1)))
    total = F.col("own") + F.col("path")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
                         base.alias("base_score"), total.alias("score"), F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text with a class model, and with single words as the base.

    Both tables need ``doc_id`` and ``text``; other columns are ignored.  Tokens
    are words between ASCII white space, with A-Z in lower case, and one end
    for each text; a null text is empty.  Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, and the log10 probability
    of the text as ``base_score`` (add-one word counts), ``score`` (classes)
    and ``perplexity`` (per token, of ``score``).  Repeated rows are scored each.
    """
    return _score(corpus.texts(docs), corpus.texts(training))


def score_held_out(docs: DataFrame) -> DataFrame:
    """Score every text with a model of all texts but one fold in seven."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    docs = corpus.texts(docs)
    scored = _score(docs, docs.where(~held_out), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
