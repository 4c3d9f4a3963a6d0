"""Numbering rows in time order without one task that holds them all.

Rows are dealt into ranges of time, ties split by their place in the input, so
a moment shared by very many rows spreads over several ranges.  Once the
ranges are stored, a row's position is its place in its range after the sizes
of the ranges before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_ranges(frame: DataFrame, column: str = "date") -> DataFrame:
    """``frame`` in ranges of ``column`` (nulls last), with ``_tie`` and ``_range``; store before numbering."""
    return (frame.withColumn("_tie", F.monotonically_increasing_id())
            .repartitionByRange(F.col(column).asc_nulls_last(), F.col("_tie"))
            .withColumn("_range", F.spark_partition_id()))


def number_in_time_order(ranges: DataFrame, column: str = "date") -> DataFrame:
    """Add ``position`` from 1, earliest first, to the stored rows of :func:`time_ranges`."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: as many as there are partitions.
    starts = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(column).asc_nulls_last(), "_tie"))
    kept = [c for c in ranges.columns if c not in ("_tie", "_range")]
    return (ranges.withColumn("_place", within).join(F.broadcast(starts), "_range")
            .select((F.col("_start") + F.col("_place")).cast("bigint").alias("position"), *kept))
