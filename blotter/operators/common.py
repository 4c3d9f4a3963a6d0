"""Small building blocks shared by several operators."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one group handed to a single task when a counted group is expanded
# back into rows; a hot group is spread over many tasks in chunks this size.
EXPAND_CHUNK = 1 << 16


def expand_counts(frame: DataFrame, copies: Column | str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row into ``copies`` identical rows (0 or less gives none).

    A group holding a third of all rows would otherwise be written out by one
    task; the copies are first cut into chunks, the chunks are spread over the
    cluster by a shuffle of the small chunk rows, and only then expanded.
    """
    c = F.col(copies) if isinstance(copies, str) else copies
    cols = frame.columns
    chunks = (frame.withColumn("_copies", c)
              .where(F.col("_copies") > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("int"))))
              .withColumn("_n", F.least(F.lit(chunk).cast("long"), F.col("_copies") - F.col("_chunk") * chunk)))
    spread = chunks.repartition("_chunk", *cols)
    return (spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
            .select(*cols))


#: A table of at most this many bytes, as measured, is broadcast to every executor.
BROADCAST_BYTES = 256_000_000


def size_in_bytes(frame: DataFrame) -> int:
    """About how many bytes the rows of ``frame`` take in memory.

    The sizes are summed on the cluster, which runs the plan of ``frame``; only use
    this on stored tables and frames derived from small aggregates.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in frame.schema.fields if f.dataType.typeName() == "string"]
    row = functools.reduce(operator.add, texts, F.lit(16 + 16 * len(frame.columns)))
    return frame.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def is_small(frame: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """True when the rows of ``frame`` take at most ``limit`` bytes; see :func:`size_in_bytes`."""
    return size_in_bytes(frame) <= limit


def broadcast_if_small(frame: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``frame`` for broadcast when it :func:`is_small`; otherwise Spark shuffles."""
    return F.broadcast(frame) if is_small(frame, limit) else frame
