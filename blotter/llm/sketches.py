"""Document fingerprints that keep every shingle hash below a fixed threshold.

Whether a hash is kept depends on the hash alone, so fingerprints of texts of
any length can be merged and compared: the share of the smaller one found in
the other estimates how much of that text the other contains.  A text so short
that none of its hashes is below the threshold keeps its least one, which only
tells whether another such text is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import corpus

WORDS = 5
#: One hash in so many is kept, of texts of any length.
KEPT_OF = 4
BOUND = -(1 << 63) + (1 << 64) // KEPT_OF


def _with(value: Column, function) -> Column:
    """``function`` of ``value``, which is then computed once for each row."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _shingles(words: Column) -> Column:
    whole = F.array(F.xxhash64(F.array_join(words, " ")))
    each = F.transform(F.sequence(F.lit(0), F.size(words) - WORDS),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS))))
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).when(F.size(words) < WORDS, whole).otherwise(each)


def sketch(text: Column) -> Column:
    """The sorted distinct shingle hashes of ``text`` below ``BOUND``, or else its least one.

    Words are separated by ASCII white space and compared in lower case.  A
    text of fewer than five words is one shingle; an empty or null one has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")

    def kept(shingles: Column) -> Column:
        return _with(F.greatest(F.lit(BOUND - 1), F.array_min(shingles)),
                     lambda most: F.sort_array(F.array_distinct(F.filter(shingles, lambda h: h <= most))))

    return _with(words, lambda w: _with(_shingles(w), kept))


def fingerprint(sketched: Column) -> Column:
    """The sketch as text: its hashes, with commas between them."""
    return F.array_join(sketched.cast("array<string>"), ",")


def support(a: Column, b: Column) -> Column:
    """How many hashes an estimate of ``likeness`` rests on: those below ``BOUND`` in the smaller sketch."""
    below = lambda s: F.when(F.get(s, F.lit(0)) < BOUND, F.size(s)).otherwise(0)
    return F.least(below(a), below(b))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other text has, 0 to 1.

    Where :func:`support` is 0, this is 1 for equal sketches and 0 for others,
    which doesn't tell whether a long text contains a short one.
    """
    return F.when(support(a, b) > 0, F.size(F.array_intersect(a, b)) / support(a, b)).otherwise((a == b).cast("double"))


def _next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and the ``next_id`` in ascending order, the first after the last.

    Ids are sorted within ranges; the first id of each range follows the last
    of the range before, so no task orders all ids.
    """
    ids = corpus.stored(docs.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"))
                        .repartitionByRange("doc_id")
                        .select("doc_id", "n_chars", F.spark_partition_id().alias("range")), "ordered-ids")
    order = Window.orderBy("range")
    firsts = ids.groupBy("range").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), F.min("first").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("then"))
    following = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ids.withColumn("following", following).join(F.broadcast(firsts), "range")
            .select("doc_id", "n_chars", F.coalesce("following", "then").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare both.

    The edited copy has its last half replaced with the first as many
    characters of the next document by id.  ``docs`` needs ``doc_id`` and
    ``text`` (null: empty); other columns are ignored.  Rows that repeat an id
    count as one, with the smallest of their texts; rows without an id have no
    place in the order and are left out.  An only document follows itself; an
    empty table gives no rows.  ``edited_support`` and ``next_support`` count
    the hashes that the two estimates rest on.
    """
    docs = corpus.texts(docs).where("doc_id is not null")
    ids = corpus.stored(_next_ids(docs), "next-ids")
    if ids.count() > ids.select("doc_id").distinct().count():
        docs = corpus.stored(docs.groupBy("doc_id").agg(F.min("text").alias("text")), "one-per-id")
        ids = corpus.stored(_next_ids(docs), "next-ids")
    half = F.floor(F.col("n_chars") / 2)
    # Both joins take the texts by doc_id, so that Spark shuffles them once.
    pieces = (docs.join(ids.withColumnRenamed("doc_id", "before"), F.col("doc_id") == F.col("next_id"))
              .select("before", "n_chars", F.substring("text", F.lit(1), half.cast("int")).alias("piece"),
                      sketch(F.col("text")).alias("next_sketch")))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.col("piece"))
    sketched = docs.join(pieces, F.col("doc_id") == F.col("before")).select(
        "doc_id", "n_chars", "next_sketch",
        _with(edited, lambda e: F.struct(F.sha2(F.encode(e, "UTF-8"), 256).alias("sha256"),
                                         sketch(e).alias("sketch"))).alias("edited"),
        sketch(F.col("text")).alias("sketch"))
    return sketched.select(
        "doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited.sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited.sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        support(F.col("sketch"), F.col("edited.sketch")).alias("edited_support"),
        support(F.col("sketch"), F.col("next_sketch")).alias("next_support"))
