"""The tables a job reads, given the folder that holds the extract.

The raw extract is cleaned once and stored as Parquet, partitioned by calendar
year, below the session's checkpoint folder.  Every analysis, in this session or
a later one, then reads the stored table: cleaning (a full-row de-duplication)
is paid once, year filters prune whole partitions, and the lineage of later jobs
starts at a stored table instead of at the raw extract.  When the extract's files
change, the tables are made anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.operators.cleaning import (
    CLEAN_COLUMNS,
    clean_from_triage,
    raw_month,
    rejected_from_triage,
    repeated_hashes,
    triage,
    triage_by_hash,
    type_raw,
)
from blotter.operators.common import BROADCAST_BYTES, size_in_bytes
from blotter.operators.grid import cell_week_counts, grid_points
from blotter.sources.incidents import read_table
from blotter.storage import durable_tables, unsorted_partitions

REPORTS = "crime_reports"
UPDATES = "crime_report_updates"
SELECTIONS = "dashboard_selections"

CLEAN_SCHEMA = T.StructType([
    T.StructField("dates", T.TimestampNTZType()),
    T.StructField("category", T.StringType()),
    T.StructField("descript", T.StringType()),
    T.StructField("dayofweek", T.StringType()),
    T.StructField("pddistrict", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("week_start", T.DateType()),
])

TRIAGE_SCHEMA = ("dates string, category string, descript string, dayofweek string, pddistrict string, resolution string, "
                 "address string, x double, y double, copies bigint, reason string, raw_month string")
REJECTED_SCHEMA = TRIAGE_SCHEMA.replace(" copies bigint,", "").removesuffix(", raw_month string")

#: Reading the extract so many times costs less than shuffling all its rows.
MOST_PASSES = 8

#: Of the stored tables, which are written once and read often.
COMPRESSION = "zstd"

#: Stored tables with a folder for each month; they never change, so their files are listed once.
_listed: dict[tuple[str, str], DataFrame] = {}


def table_path(folder: str, name: str) -> str:
    """Where the Parquet table ``name`` of ``folder`` lies."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw incident extract, all text, with the export's headers."""
    return read_table(spark, folder, REPORTS)


def raw_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The later delivery files: delivery_file, received_at and the nine raw columns."""
    return read_table(spark, folder, UPDATES)


def selections(spark: SparkSession, folder: str) -> DataFrame:
    """Saved dashboard filter and parameter sets."""
    return read_table(spark, folder, SELECTIONS)


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Store a clean incident table as Parquet partitioned by calendar year."""
    clean.write.mode("errorifexists").partitionBy("year").parquet(path, compression=COMPRESSION)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean table back with its columns in their usual order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def stored_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the stored tables of the extract lie: incidents, triage (counted rows), rejected."""
    root = durable_tables(spark, "incidents", [table_path(folder, REPORTS)], lambda path: _build(spark, folder, path))
    return {name: f"{root}/{name}" for name in ("incidents", "triage", "rejected")}


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean incident table for the extract in ``folder``.

    The first call cleans the extract and writes the table (and its quarantine
    beside it); later ones read what was written.
    """
    return read_clean_table(spark, stored_paths(spark, folder)["incidents"])


def triaged(spark: SparkSession, folder: str) -> DataFrame:
    """The stored distinct typed rows of the extract with copies and rejection reason, by raw month."""
    path = stored_paths(spark, folder)["triage"]
    key = (spark.sparkContext.applicationId, path)
    if key not in _listed:
        _listed[key] = spark.read.schema(TRIAGE_SCHEMA).parquet(path)
    return _listed[key]


def rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows stored beside the clean table, with their reasons."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(stored_paths(spark, folder)["rejected"])


def cell_counts_path(spark: SparkSession, folder: str) -> str:
    """Where :func:`cell_counts` keeps the grid counts."""
    return durable_tables(
        spark, "cells", [table_path(folder, REPORTS)],
        lambda path: cell_week_counts(grid_points(raw_reports(spark, folder))).write.parquet(f"{path}/cells")) + "/cells"


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw-row counts per grid cell and week of the uncleaned extract.

    The grid job's only pass over the raw extract; the risk panel, its top
    cells and totals are windows and filters over this table.
    """
    return spark.read.parquet(cell_counts_path(spark, folder))


def _build(spark: SparkSession, folder: str, path: str) -> None:
    typed = type_raw(raw_reports(spark, folder))
    repeated_hashes(typed).write.parquet(f"{path}/repeated")
    repeated = spark.read.schema("row_hash bigint").parquet(f"{path}/repeated")
    by_month = lambda counted: counted.withColumn("raw_month", raw_month())
    # Spark sizes the tasks that write shuffled rows: a busy month is split, quiet ones go together.
    passes = size_in_bytes(repeated) // BROADCAST_BYTES + 1
    if passes <= MOST_PASSES:
        single, copied = map(by_month, triage_by_hash(typed, repeated, passes))
        counted = single.unionByName(copied.hint("rebalance", "raw_month"))
    else:
        counted = by_month(triage(typed)).hint("rebalance", "raw_month")
    with unsorted_partitions(spark):
        counted.write.partitionBy("raw_month").parquet(f"{path}/triage", compression=COMPRESSION)
        stored = spark.read.schema(TRIAGE_SCHEMA).parquet(f"{path}/triage")
        write_clean_table(clean_from_triage(stored), f"{path}/incidents")
    rejected_from_triage(stored).write.parquet(f"{path}/rejected", compression=COMPRESSION)
