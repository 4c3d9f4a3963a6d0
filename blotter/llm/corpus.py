"""Reading corpus tables and running vectorised functions over their texts."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import storage

#: Texts handed to a function at once hold about this many bytes (or one longer text).
BLOCK_BYTES = 4_000_000
#: The same for functions that hold many numbers for each byte.
SMALL_BLOCK_BYTES = 1_000_000
#: Rows sent to a Python task at once take about this many bytes; both ends hold them in memory.
BATCH_BYTES = 8_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python tasks in batches of about ``BATCH_BYTES``."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = storage.run_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` alone; a null text reads as empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row, and the offset of each text in them."""
    if pa.types.is_large_string(column.type):
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    else:
        offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    start, stop = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8, stop - start, start), offsets.astype(np.int64) - start


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
#: ASCII white space, as a table by byte.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character that is neither letter nor digit.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclasses.dataclass
class Words:
    """The words of a block of texts, in order: 64-bit hashes and byte ranges.

    The words of text ``i`` are those from ``rows[i]`` to ``rows[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit sums evenly, in place."""
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Hash every word of the texts, with A-Z in lower case; ``separators`` is a table by byte."""
    inside = ~separators[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a byte goes on with the word before it
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, rows)
    place = np.arange(starts[0], len(data), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    place &= 1023
    values = _PLACES[place]
    values *= (_LOWER[data[starts[0]:]] + np.uint64(1)) * inside[starts[0]:]
    return Words(mix(np.add.reduceat(values, starts - starts[0])), starts, ends, rows)


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` successive words."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = hashes[:count] * _PLACES[0]
    for k in range(1, length):
        total += hashes[k:k + count] * _PLACES[k]
    return mix(total)


def blocks(batches: Iterator[pa.RecordBatch], text_col: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text_col))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def map_blocks(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``function`` to blocks of texts of about ``size`` bytes; it may return None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=size):
            out = function(block)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
