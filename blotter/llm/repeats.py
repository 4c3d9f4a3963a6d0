"""Removing passages that already stand in an earlier document, byte by byte.

Every string of ``WINDOW`` bytes has an anchor: the run of ``GRAM`` bytes in it
with the least hash.  Equal strings have equal anchors, so strings are compared
only around anchors that several documents share.  There a suffix array puts
equal strings next to each other.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import corpus
from blotter.llm.near_duplicates import map_groups

WINDOW = 50
GRAM = 26
SIDE = WINDOW - GRAM
#: A table that screens anchors has two to this power bits, whatever the corpus.
SCREEN_BITS = 27
#: Anchors are counted by so many first bits, in parts that share the first few of them.
COUNTED_BITS = 36
PART_BITS = 10
#: Symbols sorted at once at least, unless there are fewer.
SORTED_SYMBOLS = 20_000

_BYTES = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 63, 256, np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def suffix_array(text: Sequence[int]) -> list[int]:
    """The suffixes of ``text`` in order, in linear time but for sorting groups by place.

    Suffixes are grouped by their Lyndon prefix, first by one symbol.  Groups are
    taken in descending order.  For each suffix in one, the previous suffix of
    a smaller group ends where it starts, so that one's prefix grows by the
    group's: those leave their group for a new one just above it.  When all
    groups are final, each placed suffix puts the chain of previous smaller
    suffixes before it at the head of their groups; no symbol is renamed.
    """
    size = len(text)
    if not size:
        return []
    first: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        first.setdefault(symbol, []).append(i)
    members = [first[symbol] for symbol in sorted(first)]
    count = len(members)
    names = {symbol: g for g, symbol in enumerate(sorted(first))}
    group = [names[symbol] for symbol in text]
    above, below = [*range(1, count + 1)], [*range(-1, count - 1)]
    above[-1] = -1
    smaller, done = [-1] * size, [False] * size
    order: list[tuple[int, int]] = []
    current = count - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        own.sort()
        for i in own:
            done[i] = True
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            grown.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(grown, reverse=True):
            moved, new = grown[n, old], len(members)
            members.append(moved)
            for j in moved:
                group[j] = new
            higher = above[old]
            above.append(higher)
            below.append(old)
            below[higher] = new
            above[old] = new
        if own:
            order.append((current, len(own)))
        current = below[current]

    heads, start = {}, 0
    for name, length in reversed(order):
        heads[name] = start
        start += length
    result, placed = [-1] * size, [False] * size

    def place(j: int) -> None:
        while j >= 0 and not placed[j]:
            placed[j] = True
            at = heads[group[j]]
            heads[group[j]] = at + 1
            result[at] = j
            j = smaller[j]

    place(size - 1)
    for at in range(size):
        place(result[at] - 1)
    return result


def _slide(least, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (or most) of every ``width`` successive values."""
    step = 1
    while step * 2 <= width:
        values = least(values[:-step], values[step:])
        step *= 2
    return least(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and text of every anchor of the texts."""
    none = np.empty(0, np.int64)
    if len(data) < WINDOW:
        return none.view(np.uint64), none, none
    power = lambda n: np.uint64(pow(_FACTOR, n, 1 << 64))
    grams = {1: _BYTES[data]}
    for n in (1, 2, 4, 8):
        grams[2 * n] = grams[n][:-n] * power(n) + grams[n][n:]
    run, width = grams[16], 16
    for n in (8, 2):  # 16 + 8 + 2 = GRAM
        size = len(data) - width - n + 1
        run, width = run[:size] * power(n) + grams[n][width:width + size], width + n
    run = corpus.mix(run)
    least = np.pad(_slide(np.minimum, run, SIDE + 1), SIDE)
    at = np.flatnonzero(_slide(np.maximum, least, SIDE + 1) == run)
    row = np.searchsorted(offsets, at, "right") - 1
    whole = (at + GRAM <= offsets[row + 1]) & (np.diff(offsets)[row] >= WINDOW)
    return run[at[whole]], at[whole], row[whole]


def _screen(names: DataFrame) -> np.ndarray:
    """A table of bits that are set for every ``name``, a 64-bit number, and few others."""
    slot = F.shiftrightunsigned("name", 64 - SCREEN_BITS) + 1
    rows = names.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((1 << SCREEN_BITS - 15, 4096), np.uint8)
    for row in rows.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """The first ``COUNTED_BITS`` bits, as ``name``, of every anchor in more than one document.

    Each block of texts sends its anchors in order, as steps from one to the
    next whose high bytes stand together: most are zero and compress away.
    """
    rest = COUNTED_BITS - PART_BITS

    def send(block: pa.RecordBatch) -> pa.RecordBatch:
        run, _, row = _anchors(*corpus.text_bytes(block.column("text")))
        spare = np.uint64(64 - COUNTED_BITS)
        short = np.unique(run >> spare << spare | row.astype(np.uint64)) >> spare  # once for each text
        short = short[np.append([True, True], short[2:] != short[:-2])[:len(short)]]
        cuts = np.searchsorted(short >> np.uint64(rest), np.arange((1 << PART_BITS) + 1, dtype=np.uint64))
        short = (short & np.uint64((1 << rest) - 1)).astype(np.uint32)
        parts = np.flatnonzero(np.diff(cuts))
        steps = [np.diff(short[cuts[p]:cuts[p + 1]], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for p in parts]
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array(steps, pa.binary())], ["group", "steps"])

    def count(table: pa.Table) -> pa.RecordBatch:
        names = []
        for part, steps in zip(table.column("group").to_pylist(), table.column("steps").to_pylist()):
            short = np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
            names.append(np.cumsum(short, dtype=np.uint64) | np.uint64(part << rest))
        names = np.sort(np.concatenate(names))
        names = np.unique(names[1:][names[1:] == names[:-1]]) << np.uint64(64 - COUNTED_BITS)
        return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64))], ["name"])

    return map_groups(corpus.map_blocks(docs, send, "group bigint, steps binary", corpus.SMALL_BLOCK_BYTES), count, "name bigint")


def _pieces(docs: DataFrame, screen: np.ndarray, by_place: bool = False) -> DataFrame:
    """The bytes around each anchor, all strings that it can anchor, where ``screen`` has the anchor or its place."""
    screen = docs.sparkSession.sparkContext.broadcast(screen)

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = corpus.text_bytes(block.column("text"))
        run, at, row = _anchors(data, offsets)
        low, high = np.maximum(at - SIDE, offsets[row]), np.minimum(at + WINDOW, offsets[row + 1])
        name = run
        if by_place:
            name = block.column("place").to_numpy().view(np.uint64)[row] ^ (low - offsets[row]).astype(np.uint64) << np.uint64(64 - SCREEN_BITS)
        slot = (name >> np.uint64(64 - SCREEN_BITS)).astype(np.int64)
        kept = screen.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
        run, at, row, low, high = (values[kept] for values in (run, at, row, low, high))
        text = data.tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(run.view(np.int64)), pa.array([text[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()),
             pa.array((at - low).astype(np.int32)), block.column("doc_id").take(pa.array(row)),
             pa.array((low - offsets[row]).astype(np.int32))], ["group", "piece", "before", "doc_id", "start"])

    return corpus.map_blocks(docs.withColumn("place", F.xxhash64("doc_id")), cut,
                             "group bigint, piece binary, before int, doc_id bigint, start int", corpus.SMALL_BLOCK_BYTES)


def _first_uses(pieces: list[bytes], before: list[int], anchors: list[int], first: list[int]) -> list[list[int]]:
    """For each string in each piece, the least document that has it, by a suffix array over all pieces.

    The anchor's bytes are the same in every piece of a group, so one symbol stands for them.
    """
    text, starts = [], {}
    for p, (piece, left, anchor) in enumerate(zip(pieces, before, anchors)):
        for low in range(len(piece) - WINDOW + 1):
            starts[len(text) + low] = (p, low)
        text += [*piece[:left], 256 + anchor, *piece[left + GRAM:]]
    string = "".join(map(chr, text))  # slices of it compare fast
    least = [[0] * max(0, len(piece) - WINDOW + 1) for piece in pieces]
    run, last = [], None
    for at in [*filter(starts.__contains__, suffix_array(text)), None]:
        now = None if at is None else string[at:at + SIDE + 1]
        if now != last:
            lowest = min((first[p] for p, _ in run), default=0)
            for p, low in run:
                least[p][low] = lowest
            run, last = [], now
        if at is not None:
            run.append(starts[at])
    return least


def _shared_lengths(strings: list[bytes]) -> list[int]:
    """With how many first bytes of each string another one begins too."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    most = [0] * len(strings)
    for i, j in zip(order, order[1:]):
        one, other = strings[i], strings[j]
        length = len(one) if one == other else len(os.path.commonprefix((one, other)))
        most[i], most[j] = max(most[i], length), length
    return most


def _repeated(table: pa.Table) -> pa.RecordBatch | None:
    """Spans in each document of strings around an anchor that an earlier one among those given has.

    Each piece is cut to the bytes on either side of its anchor that another one
    has too; often one piece is left, and nothing needs sorting.
    """
    group = table.column("group").to_numpy()
    doc, start, before, pieces = (table.column(c).to_pylist() for c in ("doc_id", "start", "before", "piece"))
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])).tolist()
    out, waiting, symbols = [], [], 0

    def add(rows: list[tuple[int, int]], low: int, high: int, least: int) -> None:
        out.extend((doc[i], start[i] + cut + low, start[i] + cut + high) for i, cut in rows if least < doc[i])

    def sort_waiting() -> None:
        firsts = [min(doc[i] for i, _ in rows) for *_, rows in waiting]
        names, lefts, anchors, members = zip(*waiting)
        for rows, least in zip(members, _first_uses(names, lefts, anchors, firsts)):
            low = 0
            for at in range(1, len(least) + 1):
                if at == len(least) or least[at] != least[low]:
                    add(rows, low, at - 1 + WINDOW, least[low])
                    low = at

    for anchor, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b - a == 1:
            continue
        lefts = _shared_lengths([pieces[i][:before[i]][::-1] for i in range(a, b)])
        rights = _shared_lengths([pieces[i][before[i] + GRAM:] for i in range(a, b)])
        places: dict[tuple[bytes, int], list[tuple[int, int]]] = {}
        for i, left, right in zip(range(a, b), lefts, rights):
            if left + right >= SIDE:
                piece = pieces[i][before[i] - left:before[i] + GRAM + right]
                places.setdefault((piece, left), []).append((i, before[i] - left))
        if len(places) == 1:
            (piece, _), rows = places.popitem()
            add(rows, 0, len(piece), min(doc[i] for i, _ in rows))
        for (piece, left), rows in places.items():
            waiting.append((piece, left, anchor, rows))
            symbols += len(piece)
        if symbols >= SORTED_SYMBOLS:
            sort_waiting()
            waiting, symbols = [], 0
    if waiting:
        sort_waiting()
    if not out:
        return None
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))],
                                      ["doc_id", "low", "high"])


def _repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``low`` and ``high`` of strings that also start in a document with a smaller id; they may overlap.

    A piece that an earlier document has too goes as a whole, which its hash
    tells.  Bytes are sent only for the first use of each piece whose anchor has
    other pieces in other documents.
    """
    docs = docs.where("doc_id is not null")
    whole, anchor = Window.partitionBy("group", "key"), Window.partitionBy("group")
    pieces = _pieces(docs, _screen(_shared_anchors(docs))).select(
        "group", F.xxhash64("piece", "before").alias("key"), "doc_id", F.col("start").alias("low"),
        (F.col("start") + F.octet_length("piece")).alias("high"))
    uses = (pieces.repartition("group").withColumn("first", F.min("doc_id").over(whole))
            .withColumn("differs", F.min("first").over(anchor) < F.max("first").over(anchor))
            .select("doc_id", "low", "high", (F.col("doc_id") > F.col("first")).alias("again"), "differs").where("again or differs"))
    uses = corpus.stored(uses, "uses")
    place = F.xxhash64("doc_id").bitwiseXOR(F.shiftleft(F.col("low").cast("bigint"), 64 - SCREEN_BITS))
    compared = _pieces(docs, _screen(uses.where("not again").select(place.alias("name"))), by_place=True)
    return uses.where("again").select("doc_id", "low", "high").union(map_groups(compared, _repeated, "doc_id bigint, low int, high int"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each text every string of 50 bytes that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id``, which must be unique, and ``text``; other columns
    are ignored.  Strings are judged on the texts as given, and overlapping
    ones are cut together.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept``, the other bytes, which may begin or
    end within a character.  Null and empty texts and those under 50 bytes
    stay as they are; an empty table gives no rows.
    """
    docs = corpus.texts(docs)
    keys = docs.where(F.octet_length("text") >= WINDOW).select(
        "doc_id", F.octet_length("text").alias("n"), F.sha2(F.encode("text", "UTF-8"), 256).alias("sha256"))
    first = keys.groupBy("sha256").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = corpus.stored(keys.join(first, "sha256").where("doc_id > first").select("doc_id", "n"), "copies")
    distinct = docs.join(copies, "doc_id", "left_anti")

    spans = _repeated_spans(distinct).union(copies.select("doc_id", F.lit(0), "n")).groupBy("doc_id").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, own in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
            data, kept, at, count = text.encode(), [], 0, 0
            for span in sorted(own or [], key=lambda s: s["low"]):
                if span["low"] > at or not count:
                    kept.append(data[at:span["low"]])
                    count += 1
                at = max(at, span["high"])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), count, kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                          ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return corpus.map_blocks(docs.join(spans, "doc_id", "left"), cut,
                             "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", corpus.SMALL_BLOCK_BYTES)


def repeat_report(docs: DataFrame) -> DataFrame:
    """What :func:`remove_repeats` removes from each document, and a checksum of what it keeps."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
