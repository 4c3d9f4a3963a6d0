"""Secrets in texts: known patterns, and random-looking strings by Markov models.

Two character Markov models are trained on labelled strings, one on random
strings and one on ordinary words, names and paths.  A long run of key characters is a
secret when its log-likelihood ratio favours the random model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus

#: Kinds in the order that breaks ties between spans starting together.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: The fewest characters of an assigned value.
VALUE_LENGTH = 6

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MARKS = "+/_=-"
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
ORDINARY = "[A-Za-z0-9+/_=-]{6,}"
#: Documents at most from which each kind of labelled string is taken.
SAMPLE_DOCUMENTS = 2000
#: Pseudo-counts spread over the characters that may follow each character.
SMOOTHING = 20.0
#: Mean log-likelihood ratio per character, in nats, from which a run is a secret.
LEAST_RATIO = 1.75


def _with(value: Column, function) -> Column:
    """``function`` of ``value``, which is then computed once for each row."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0,
           needs: str = "") -> Column:
    """The spans of a pattern's leftmost matches, in code points.

    The text splits into gaps and matches; their running length gives each
    match its place.  ``group`` must have at least ``least`` characters.
    """
    span = "struct<start:int,kind:int,end:int,value:string>"
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         *[F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")] * bool(group))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["hit"]), F.lit(0))
        value = pair["value" if group else "hit"]
        new = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        keep = pair["hit"].isNotNull() & (F.char_length(value) >= least)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(seen["found"], new))
                        .otherwise(seen["found"]).alias("found"))

    # Looking for single characters first spares most texts the slow pattern.
    possible = F.lit(not needs)
    for character in needs:
        possible |= F.contains(text, F.lit(character))
    none = F.array().cast(f"array<{span}>")
    return F.when(possible & text.rlike(pattern), F.aggregate(pairs, state, step, lambda s: s["found"])).otherwise(none)


def _known(text: Column) -> Column:
    """Spans of the known patterns by start, then kind."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 2, VALUE_LENGTH, ":="), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def _outside(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Labelled ``value`` samples from ``docs``: ``random`` is true for values of known secrets.

    Both come from at most ``SAMPLE_DOCUMENTS`` documents, those with the
    lowest hash of their id; every other run of key characters there is ordinary.
    So are identifiers, which prose lacks: each run is also joined with itself, as
    ``RunRun`` and as ``RUN_RUN``.
    """
    by_hash = F.xxhash64("doc_id", "text")
    docs = corpus.texts(docs)
    marked = docs.where(F.size(_known(F.col("text"))) > 0).orderBy(by_hash).limit(SAMPLE_DOCUMENTS)
    secret = marked.select(F.explode(_known(F.col("text"))).alias("span")).select("span.value", F.lit(True).alias("random"))
    rest = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))
    plain = docs.orderBy(by_hash).limit(SAMPLE_DOCUMENTS).select(F.explode(words).alias("value"))
    twice = F.array("value", F.concat(F.initcap("value"), F.initcap("value")), F.upper(F.concat_ws("_", "value", "value")))
    return secret.union(plain.select(F.explode(twice).alias("value"), F.lit(False).alias("random")))


def train(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratios of each pair of characters, from ``value`` and ``random``.

    Null values are ignored.  Without both kinds of sample there is no model.
    At most two counts for each pair of ``ALPHABET`` reach the driver.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("value") - 1),
                                 lambda i: F.substring(F.col("value"), i, F.lit(2))))
    rows = (samples.where(F.char_length("value") >= 2).select("random", pair.alias("pair"))
            .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "pair").count().collect())
    counts = {(r["random"], r["pair"]): r["count"] for r in rows}
    if len({kind for kind, _ in counts}) < 2:
        return None

    # Unseen pairs fall back on even chances in random strings, and on how common
    # the second character is in identifiers.
    common = [1 + sum(counts.get((False, a + b), 0) for a in ALPHABET) for b in ALPHABET]
    prior = {True: [1 / len(ALPHABET)] * len(ALPHABET), False: [n / sum(common) for n in common]}

    def log_chance(kind: bool, first: str) -> list[float]:
        row = [counts.get((kind, first + second), 0) for second in ALPHABET]
        return [math.log((n + SMOOTHING * p) / (sum(row) + SMOOTHING)) for n, p in zip(row, prior[kind])]

    def ordinary(first: str, second: str) -> bool:
        """Marks join ordinary words, digits make numbers, and repeated characters draw lines: none speaks for a random string."""
        return bool({first, second} & set(MARKS)) or first.isdigit() and second.isdigit() or first == second

    return [min(a - b, 0.0) if ordinary(first, second) else a - b for first in ALPHABET
            for second, a, b in zip(ALPHABET, log_chance(True, first), log_chance(False, first))]


def _mean_ratio(value: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    size, pairs = len(ALPHABET), F.char_length(value) - 1

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1))) - 1

    total = F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0),
                        lambda sum_, i: sum_ + F.get(table, place(i) * size + place(i + 1)))
    return total / pairs


def _secrets(text: Column, model: list[float] | None) -> Column:
    """Known secrets, and random-looking runs that overlap none of them, by start."""
    if model is None:
        return _known(text)
    random = F.filter(_spans(text, CANDIDATE, 3), lambda s: _mean_ratio(s["value"], model) >= LEAST_RATIO)
    return _with(F.struct(_known(text).alias("known"), random.alias("random")), lambda both: F.array_sort(
        F.concat(both["known"], _outside(both["random"], both["known"]))))


def find_secrets(docs: DataFrame, model: list[float] | None) -> DataFrame:
    """``docs`` with ``secrets``: spans of ``start``, ``kind`` (an index in ``KINDS``), ``end`` and ``value``.

    Offsets count code points, ends exclusive.  Known patterns are always
    reported; random-looking runs are added where they overlap none of them.
    A null or empty text has no spans, and an existing column ``secrets`` is
    replaced.  Rows are never moved, dropped or joined.
    """
    return docs.withColumn("secrets", _secrets(F.coalesce(F.col("text").cast("string"), F.lit("")), model))


def mask_secrets(docs: DataFrame, model: list[float] | None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping spans become one.

    Texts without secrets, null ones included, stay as they are, and so do all
    other columns.
    """
    text = F.col("text")

    def step(seen: Column, span: Column) -> Column:
        apart = span["start"] >= seen["at"]
        gap = F.substring(text, seen["at"] + 1, F.greatest(F.lit(0), span["start"] - seen["at"]))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(seen["out"], gap, F.lit(mask))).otherwise(seen["out"]).alias("out"))

    def masked(found: Column) -> Column:
        changed = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                              lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
        return F.when(F.size(found) > 0, changed).otherwise(text)

    return docs.withColumn("text", _with(_secrets(F.coalesce(text, F.lit("")), model), masked))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, positions and a checksum of the secrets in each document."""
    found = find_secrets(corpus.texts(docs), train(labelled_strings(docs)))

    def joined(spans: Column) -> Column:
        names = F.array(*(F.lit(k) for k in KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
