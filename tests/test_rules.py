"""Hand-made cases for the rules the operators must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.calendar import iso_week_label, parse_timestamp, week_start
from blotter.functions.numeric import round_half_even
from blotter.functions.text import strip_unicode, title_word, to_number
from blotter.operators import breakdowns, cleaning, districts, weekly
from blotter.sources.incidents import RAW_HEADERS, read_incident_csv, write_incident_csv

MONDAY = dt.date(2021, 1, 4)


def weeks(spark, counts, gaps=None):
    """A weekly count table: one row per count, a week apart unless gaps say otherwise."""
    day, rows = MONDAY, []
    for i, n in enumerate(counts):
        rows.append((day, n))
        day = day + dt.timedelta(weeks=(gaps[i] if gaps and i < len(gaps) else 1))
    return spark.createDataFrame(rows, "week_start date, crime_count long")


def test_spike_change_and_rolling_mean(spark):
    out = weekly.weekly_anomalies(weeks(spark, [10, 10, 10, 10, 10, 40])).orderBy("week_start").collect()
    assert [round(r.z_score, 6) for r in out] == [-0.447214] * 5 + [2.236068]
    assert [r.spike_type for r in out] == ["NORMAL"] * 5 + ["HIGH"]
    assert out[-1].pct_change == 300.0
    assert [r.rolling_mean for r in out] == [None, None, 10.0, 10.0, 17.5, None]
    assert out[0].prev_week is None and out[0].pct_change is None


def test_threshold_is_strict(spark):
    out = weekly.weekly_anomalies(weeks(spark, [10, 10, 10, 10, 20])).orderBy("week_start").collect()
    assert out[-1].z_score == pytest.approx(2.0)
    assert out[-1].spike_type == "NORMAL" and not out[-1].is_spike


@pytest.mark.parametrize("counts", [[7, 7, 7], [5]])
def test_no_variance_gives_null_z(spark, counts):
    out = weekly.weekly_anomalies(weeks(spark, counts)).collect()
    assert all(r.z_score is None and r.is_spike is False and r.spike_type == "NORMAL" for r in out)


def test_gap_uses_previous_observed_week(spark):
    out = weekly.weekly_anomalies(weeks(spark, [4, 6], gaps=[5])).orderBy("week_start").collect()
    assert len(out) == 2 and out[1].prev_week == 4 and out[1].pct_change == 50.0


def test_rank_ties(spark):
    totals = [("A", 9), ("B", 7), ("C", 7), ("D", 7), ("E", 3), ("F", 3)]
    stats = spark.createDataFrame([(d, t, 1, 37.7, -122.4) for d, t in totals],
                                  "pddistrict string, total long, types long, lat double, lon double")
    ranked = {r.pddistrict: r.rank for r in districts.district_ranking(stats).collect()}
    assert ranked == {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6}
    clean = spark.createDataFrame(
        [(d, "X", 37.7, -122.4) for d, t in totals for _ in range(t)],
        "pddistrict string, category string, y double, x double")
    average = {r.pddistrict: r.rank_avg for r in districts.district_rank_average(clean).collect()}
    assert average == {"A": 1, "B": 3, "C": 3, "D": 3, "E": 5, "F": 5}


def test_rounding_half_to_even_after_scaling(spark):
    df = spark.createDataFrame([(0.545,), (0.575,), (-0.001,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.55, 0.57, 0.0]
    assert str(got[2]) == "0.0"


def test_week_start_and_iso_label(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3, 12),), (dt.datetime(2024, 12, 30, 1),)],
                               "t timestamp_ntz")
    out = df.select(week_start(F.col("t")).alias("w")).select("w", iso_week_label(F.col("w")).alias("l")).collect()
    assert [(r.w, r.l) for r in out] == [(dt.date(2020, 12, 28), "W53-2020"), (dt.date(2024, 12, 30), "W01-2025")]


def test_strict_timestamps(spark):
    values = ["2016-02-30 10:00:00", "2014-11-05 24:00:00", "14/07/2016 10:30", "2016-7-4 10:30:00",
              " 2016-07-04 10:30:00", "2016-07-04 10:30:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got[:5] == [None] * 5 and got[5] == dt.datetime(2016, 7, 4, 10, 30)


def test_unicode_strip_and_title(spark):
    # Padding with a tab, a no-break space and an em space, as the export writes it.
    df = spark.createDataFrame([("\t kestrel  ",), ("WEDNESDAY",), (" \t ",)], "s string")
    out = df.select(F.upper(strip_unicode(F.col("s"))).alias("u"),
                    title_word(strip_unicode(F.col("s"))).alias("t")).collect()
    assert [r.u for r in out] == ["KESTREL", "WEDNESDAY", ""]
    assert out[1].t == "Wednesday"


def test_pivot_null_and_zero(spark):
    clean = spark.createDataFrame([("Monday", 0, "A"), ("Monday", 1, None), ("Tue", 2, "A")],
                                  "dayofweek string, hour int, category string")
    out = breakdowns.day_hour_matrix(clean).orderBy("day_index").collect()
    assert len(out) == 7
    assert out[0].h00 == 1 and out[0].h01 == 0 and out[0].h02 is None
    assert all(getattr(r, f"h{h:02d}") is None for r in out[1:] for h in range(24))


def test_dirty_csv_round_trip(spark, scratch_dir):
    # Made-up rows: one valid row and nine variations of it.
    good = ["2016-07-04 10:30:00", "THEFT/LARCENY", "GRAND THEFT", "Monday", "KESTREL", "NONE",
            '100 Block of "OAK", ST', "-122.4", "37.7"]

    def vary(**kw):
        row = dict(zip(RAW_HEADERS, good))
        row.update(kw)
        return tuple(row[h] for h in RAW_HEADERS)

    rows = [vary(), vary(), vary(Category="\ttheft/larceny "), vary(Dates=None), vary(PdDistrict="NA"),
            vary(Category=None), vary(X="-123.0", Y="37.9"), vary(Y="90", Dates="not recorded"),
            vary(X=None), vary(PdDistrict=" \t ")]
    raw = spark.createDataFrame(rows, ", ".join(f"{h} string" for h in RAW_HEADERS))
    folder = f"{scratch_dir}/csv"
    write_incident_csv(raw, folder)
    typed = read_incident_csv(spark, folder)
    assert typed.count() == 10
    audit = cleaning.cleaning_audit(raw).collect()[0]
    assert (audit.raw_rows, audit.duplicates_removed, audit.clean_rows) == (10, 1, 5)
    clean = cleaning.clean_incidents(raw)
    assert sorted(r.pddistrict for r in clean.collect()) == ["", "KESTREL", "KESTREL", "KESTREL", "KESTREL"]
    rejected = cleaning.rejected_reports(raw)
    assert rejected.count() + clean.count() == 10
    addresses = {r.address for r in typed.collect()}
    assert addresses == {'100 Block of "OAK", ST'}


def test_spike_table_orders(spark):
    counts = weeks(spark, [20] * 10 + [0, 40])
    report = weekly.weekly_anomalies(counts)
    by_size = weekly.weekly_spike_table(report).orderBy("position").collect()
    by_time = weekly.weekly_spike_table(report, "time", 1).collect()
    assert [r.spike_type for r in by_size] == ["LOW", "HIGH"]
    assert len(by_time) == 1 and by_time[0].week_start == MONDAY + dt.timedelta(weeks=10)


def test_large_counts_have_z_scores(spark):
    weeks = spark.sql("SELECT date'2024-01-01' + 7 * CAST(id AS INT) AS week_start, "
                      "CAST(IF(id = 9, 200000000000, 100000000000) AS BIGINT) AS crime_count FROM range(10)")
    scores = [r.z_score for r in weekly.weekly_anomalies(weeks).orderBy("week_start").collect()]
    assert abs(scores[-1] - 3.0) < 1e-12 and all(abs(z + 1 / 3) < 1e-12 for z in scores[:-1])


def test_trailing_line_breaks_are_no_numbers_or_times(spark):
    frame = spark.createDataFrame([("37.7\n", "2024-01-01 10:00:00\n"), ("37.7", "2024-01-01 10:00:00")], "n string, t string")
    got = frame.select(to_number(F.col("n")).isNull(), parse_timestamp(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
