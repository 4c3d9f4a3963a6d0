"""Streaks of weeks, late deliveries, category mixes and time order on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import  timeline, weekly
from blotter.plans import jobs, tables


def test_streaks_of_each_district(spark):
    scores = {"A": [2.5, 2.1, 0.3, 2.2, None], "B": [2.0, -3.0, 2.4]}
    rows = [(d, dt.date(2021, 1, 4) + dt.timedelta(weeks=3 * i), 10, z) for d, zs in scores.items() for i, z in enumerate(zs)]
    report = spark.createDataFrame(rows, "pddistrict string, week_start date, crime_count long, z_score double")
    got = weekly.high_streaks(report).orderBy("pddistrict", "week_start").collect()
    assert [(r.pddistrict, r.z_score, r.streak_length, r.persists) for r in got] == [
        ("A", 2.5, 2, True), ("A", 2.1, 2, True), ("A", 2.2, 1, False), ("B", 2.4, 1, False)]


def test_time_order_with_one_crowded_moment(spark, scratch_dir):
    crowded = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit("2021-01-01 05:00:00"))
                                       .when(F.col("id") % 50 == 1, None)
                                       .otherwise(F.concat(F.lit("2021-01-0"), (F.col("id") % 9 + 1).cast("string"), F.lit(" 00:00:00")))
                                       .cast("timestamp_ntz").alias("date"), "id")
    timeline.time_ranges(crowded).write.parquet(scratch_dir + "/ranges")
    got = timeline.number_in_time_order(spark.read.parquet(scratch_dir + "/ranges")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 3001))
    dates = [r.date or dt.datetime.max for r in got]
    assert dates == sorted(dates) and {r.id for r in got} == set(range(3000))


def test_late_rows_are_those_the_audit_counts(spark, small_dir):
    late = jobs.delivery_late_rows(spark, small_dir).cache()
    counted = {r.delivery_file: r.late_rows for r in jobs.delivery_audit(spark, small_dir).collect() if r.late_rows}
    assert counted and {r.delivery_file: r["count"] for r in late.groupBy("delivery_file").count().collect()} == counted
    rows = late.toPandas()
    assert (rows.days_late == (rows.received_at - rows.dates).dt.days).all() and rows.days_late.min() >= 14


def test_filtered_export(spark, small_dir, scratch_dir):
    year = tables.clean_incidents(spark, small_dir).first().year
    got = jobs.export_incidents_csv(spark, small_dir, years=[year], target=scratch_dir + "/export")
    assert got.count() == tables.clean_incidents(spark, small_dir).where(F.col("year") == year).count() > 0
