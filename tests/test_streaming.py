"""The delivery stream: per-file batches, stop and resume, replays and re-sent files."""

from __future__ import annotations

import datetime
import re
import statistics

from pyspark.sql import functions as F
from blotter.plans import jobs

from .helpers import canonical


def land(updates, files, landing):
    """Write each named delivery file as its own Parquet file, in arrival order."""
    for name in files:
        updates.where(F.col("delivery_file") == name).coalesce(1).write.mode("append").parquet(landing)


def test_updates_stored_as_a_folder(spark, small_dir, scratch_dir):
    """A table of many part files is merged like a single file."""
    for table in ("crime_reports", "crime_report_updates"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    got, want = (jobs.ingest_report_deliveries(spark, d).toPandas() for d in (scratch_dir, small_dir))
    assert canonical(got) == canonical(want)
