"""Forecasts, zone reviews, repairs, arrest rates, and the rows of every saved selection."""

from __future__ import annotations

import collections
import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import districts, forecast, repairs
from blotter.plans import tables


def kept(selection, row):
    """Whether a saved selection keeps an incident."""
    pairs = ((selection.years, row.year), (selection.categories, row.category), (selection.districts, row.pddistrict))
    return all(not values or value in values for values, value in pairs)


def test_forecast_uses_earlier_weeks_alone(spark):
    draw = random.Random(5)
    monday = lambda n: datetime.date(2020, 1, 6) + datetime.timedelta(weeks=n)
    level = {"NORTH": lambda n: 20, "": lambda n: 5 + n % 2, "SOUTH": lambda n: n, "LATE": lambda n: 3 if n > 60 else 0}
    weeks = [n for n in range(90) if n % 7]
    rows = [(name, monday(n)) for n in weeks for name, of in level.items() for _ in range(of(n) + draw.randrange(3))]
    run = lambda rows: {(r.pddistrict, r.week_start): r for r in forecast.district_week_forecast(
        spark.createDataFrame(rows, "pddistrict string, week_start date")).collect()}
    got, counts = run(rows), collections.Counter(rows)
    listed = [monday(n) for n in weeks][-52:] + [monday(90)]
    assert got.keys() == {(name, week) for name in level for week in listed}
    assert all(r.predicted >= 0 and r.crime_count == (None if r.week_start == monday(90) else counts[r.pddistrict, r.week_start])
               for r in got.values())
    # Weeks from the 80th on are changed: forecasts up to that week stay as they are.
    changed = run([r for r in rows if r[1] < monday(80)] + [("SOUTH", monday(n)) for n in weeks if n >= 80 for _ in range(40)])
    assert all(changed[key].predicted == r.predicted for key, r in got.items() if key[1] <= monday(80) and key in changed)


def test_forecast_beats_the_week_before(spark, data_dir):
    clean = tables.clean_incidents(spark, os.path.join(data_dir, "sf0.001"))
    rows = forecast.district_week_forecast(clean).where("crime_count is not null").collect()
    weekly = {(r.pddistrict, r.week_start): r["count"] for r in clean.groupBy("pddistrict", "week_start").count().collect()}
    observed = sorted({week for _, week in weekly})
    before = dict(zip(observed[1:], observed))
    own = sum(abs(r.predicted - r.crime_count) for r in rows)
    assert own <= sum(abs(weekly.get((r.pddistrict, before[r.week_start]), 0) - r.crime_count) for r in rows)


def test_repairs_from_the_same_address(spark):
    # Made up for the test.
    clean = [("A", -122.4, 37.7, "NORTH"), ("A", -122.4, 37.7, ""), ("A", -122.5, 37.7, "SOUTH"), ("A", -122.5, 37.7, "NORTH"),
             ("A", -122.3, 37.8, ""), ("B", -122.45, 37.7, ""), (None, -122.45, 37.7, "WEST")]
    good = "2020-02-01 10:00:00"
    broken = [("A", None, 37.7, None, good, "missing_district"), ("A", -122.4, 90.0, " south ", good, "outside_box"),
              ("A", -122.45, 37.75, None, good, "missing_district"), ("B", -122.45, 37.7, None, good, "missing_district"),
              ("B", None, None, "EAST", good, "outside_box"), ("C", None, None, "EAST", good, "outside_box"),
              (None, None, None, "EAST", good, "outside_box"), ("A", None, None, "EAST", "2020-02-30 10:00:00", "outside_box"),
              ("A", -122.4, 37.7, "NORTH", good, "duplicate")]
    more = [F.lit("x").alias(c) for c in ("category", "descript", "dayofweek", "resolution")]
    rejected = spark.createDataFrame(broken, "address string, x double, y double, pddistrict string, dates string, reason string").select("*", *more)
    known = spark.createDataFrame(clean, "address string, x double, y double, pddistrict string")
    got = {(r.address, r.x, r.y, r.pddistrict, r.place_repaired, r.district_repaired) for r in repairs.repaired_reports(rejected, known).collect()}
    assert got == {("A", -122.5, 37.7, "NORTH", True, True), ("A", -122.5, 37.7, "SOUTH", True, False),
                   ("A", -122.45, 37.75, "NORTH", False, True), ("B", -122.45, 37.7, "EAST", True, False)}


def test_arrests_against_the_mix_of_categories(spark):
    rows = [("N", "THEFT", "ARREST, BOOKED")] * 3 + [("N", "THEFT", "NONE")] + [("S", "THEFT", None)] * 4 + [("S", "FRAUD", "ARRESTED")] * 2
    rows += [("E", "NOISE", "NONE"), ("N", None, "ARREST")]
    got = {r.pddistrict: tuple(r)[1:] for r in districts.district_arrest_rates(
        spark.createDataFrame(rows, "pddistrict string, category string, resolution string")).collect()}
    assert got == {"N": (4, 3, 75.0, 1.5, 2.0), "S": (6, 2, 2 / 6 * 100, 3.5, 2 / 3.5), "E": (1, 0, 0.0, 0.0, None)}
