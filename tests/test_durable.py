"""Stored tables outlive a session and follow their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.plans import tables

from .helpers import canonical


def test_tables_are_kept_until_the_input_changes(spark, small_dir, scratch_dir):
    rows = tables.raw_reports(spark, small_dir)
    path = tables.table_path(scratch_dir, tables.REPORTS)
    rows.where("X is not null").write.parquet(path)
    first = tables.stored_paths(spark, scratch_dir)
    want = canonical(tables.clean_incidents(spark, scratch_dir).toPandas())
    # Nothing in this process remembers the tables: another session finds the same ones.
    assert tables.stored_paths(spark.newSession(), scratch_dir) == first
    assert canonical(tables.clean_incidents(spark.newSession(), scratch_dir).toPandas()) == want
    rows.where("X is not null").limit(5).withColumn("Address", F.lit("1 Test Row")).write.mode("append").parquet(path)
    assert tables.stored_paths(spark, scratch_dir) != first
    assert tables.clean_incidents(spark, scratch_dir).where("address = '1 Test Row'").count() > 0
