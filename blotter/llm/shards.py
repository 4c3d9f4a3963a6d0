"""Splitting a corpus into shards of near equal size with sampled splitters.

Rows are ordered by a hash of their text, then of their id.  A sample drawn
with chances in proportion to size gives splitters at even quantiles; rows are
partitioned into the ranges between them, and overfull ranges are sampled again
and subdivided.  Running sums within each range, added to the sums of the
ranges before it, place every row exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import corpus

#: Sampled rows per range: its size is then within about a fifth of the mean.
DRAWS = 32
#: Rows in a range at most, on average.
RANGE_ROWS = 2_000_000
#: Texts whose copies together hold a smaller share of a shard than this stay in one shard.
WHOLE_SHARE = 0.01
LEAST = -(1 << 63)


def _sample_cuts(rows: DataFrame, total: int, step: float, seed: int) -> DataFrame:
    """Splitters about every ``step`` bytes of ``rows``, which hold ``total`` bytes.

    A splitter falls before the first copy of a text unless the copies fill
    more than a range; then it falls between them.
    """
    per_draw = max(1.0, step / DRAWS)
    chance = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 53) - 1) / F.lit(float(1 << 53))
    drawn = (rows.where(chance < F.col("size") / F.lit(per_draw))
             .withColumn("weight", F.greatest(F.col("size").cast("double"), F.lit(per_draw))))
    order = Window.orderBy("text_key", "row_key")
    reached = F.floor(F.sum("weight").over(order) / step)
    copies = F.sum("weight").over(Window.partitionBy("text_key"))
    return (drawn.select("text_key", "row_key", copies.alias("copies"), reached.alias("reached"))
            .withColumn("last", F.lag("reached", 1, 0).over(order))
            .where("reached > last")
            .select("text_key", F.when(F.col("copies") > step, F.col("row_key"))
                    .otherwise(F.lit(LEAST)).alias("row_key"))
            .distinct())


def _cell(text_key: Column) -> Column:
    return F.shiftright(text_key, 52)


def _in_ranges(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` with the number of the range each falls in.

    Ranges meet rows in an equality join on the leading bits of the text hash.
    The broadcast side holds one row per range and per cell: a number set by
    the number of ranges, never by the rows of a range.
    """
    spark = rows.sparkSession
    order = Window.orderBy("low_text", "low_row")
    first = spark.range(1).select(F.lit(LEAST).alias("low_text"), F.lit(LEAST).alias("low_row"))
    ranges = (cuts.toDF("low_text", "low_row").unionByName(first).distinct()
              .select("low_text", "low_row", F.row_number().over(order).alias("range"),
                      F.lead("low_text").over(order).alias("high_text"),
                      F.lead("low_row").over(order).alias("high_row")))
    last = F.coalesce(_cell(F.col("high_text")), F.lit(2047).cast("bigint"))
    ranges = ranges.withColumn("cell", F.explode(F.sequence(_cell(F.col("low_text")), last)))
    key = F.struct("text_key", "row_key")
    return (rows.withColumn("cell", _cell(F.col("text_key")))
            .join(F.broadcast(ranges), "cell")
            .where((key >= F.struct("low_text", "low_row"))
                   & (F.col("high_text").isNull() | (key < F.struct("high_text", "high_row"))))
            .select(*rows.columns, "range"))


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every row of ``docs`` a shard and a gapless slot within it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A row's
    size is the UTF-8 bytes of its text (none for null) plus one.  Shards
    differ by about one row or 2% of a shard, whichever is larger.  Copies of a text share a shard
    unless they hold over 1% of one; larger groups may be split.  Repeated
    rows get slots of their own.  Returns ``doc_id``, ``size``, ``text_crc32``,
    ``law`` (``bytes``), ``shard``, ``slot`` and ``grown_shard`` (null: adding
    a shard moves every boundary).  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = corpus.stored(docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.xxhash64("doc_id").alias("row_key")), "sized-rows")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    step = max(1.0, total / max(16 * shards, count // RANGE_ROWS))

    cuts = corpus.stored(_sample_cuts(rows, total, step, 1), "splitters")
    crowded = (_in_ranges(rows, cuts).groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
               .where((F.col("bytes") > 2 * step) & (F.col("n") > 1)))
    again = _in_ranges(rows, cuts).join(F.broadcast(crowded), "range", "left_semi")
    cuts = corpus.stored(cuts.union(_sample_cuts(again, total, step / 2, 2)).distinct(), "splitters")

    placed = _in_ranges(rows, cuts)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
               .select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before")))
    order = Window.partitionBy("range").orderBy("text_key", "row_key", "doc_id")
    copies = Window.partitionBy("range", "text_key")
    start = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    whole = F.sum("size").over(copies) <= WHOLE_SHARE * total / shards
    placed = (placed.join(F.broadcast(offsets), "range")
              .withColumn("start", start)
              .withColumn("place", F.col("rows_before") + F.row_number().over(order) - 1)
              .withColumn("start", F.when(whole, F.min("start").over(copies)).otherwise(F.col("start")))
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("start") * shards / max(total, 1)))
                          .cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
