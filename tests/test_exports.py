"""CSV downloads read back equal to the tables they were written from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from blotter.plans import jobs, tables
from blotter.sources.incidents import  read_incident_csv

from .helpers import canonical


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incident_export_round_trip(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such copy of the tables")
    back = jobs.export_incidents_csv(spark, folder)
    clean = tables.clean_incidents(spark, folder).select(
        F.date_format("dates", "yyyy-MM-dd HH:mm:ss").alias("dates"),
        "category", "descript", "dayofweek", "pddistrict", "resolution", "address", "x", "y",
        "year", "month", "hour", F.date_format("week_start", "yyyy-MM-dd").alias("week_start"))
    assert back.schema.simpleString() == clean.schema.simpleString()
    assert canonical(back.toPandas(), 17) == canonical(clean.toPandas(), 17)


def test_weekly_export_is_one_sorted_file(spark, small_dir):
    back = jobs.export_weekly_csv(spark, small_dir)
    weeks = [r.week_start for r in back.collect()]
    assert weeks == sorted(weeks)
    assert back.inputFiles() and len(back.inputFiles()) == 1
