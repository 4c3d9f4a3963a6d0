"""Hot keys: a row repeated many times is counted once and expanded in chunks."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.operators.common import expand_counts
from blotter.sources.incidents import RAW_HEADERS

from .helpers import canonical


def test_expand_counts_in_small_chunks(spark):
    frame = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    out = expand_counts(frame, "n", chunk=3)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 10, "b": 1, "d": 7}
    assert out.columns == ["k", "n"]


def test_hot_row_is_quarantined_once_per_extra_copy(spark):
    # Made-up extract: one row repeated 500 times (a hot address) and two others.
    hot = ("2016-07-04 10:30:00", "THEFT/LARCENY", "GRAND THEFT", "Monday", "KESTREL", "NONE",
           "800 Block of CALDERA ST", "-122.4", "37.7")
    other = hot[:6] + ("1 Block of ELM ST",) + hot[7:]
    bad = hot[:6] + ("2 Block of ELM ST", "-120.5", "90")
    rows = [hot] * 500 + [other, bad, bad]
    raw = spark.createDataFrame(rows, ", ".join(f"{h} string" for h in RAW_HEADERS)).repartition(7)
    clean = cleaning.clean_incidents(raw)
    rejected = cleaning.rejected_reports(raw)
    assert clean.count() == 2
    reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons == {"duplicate": 500, "outside_box": 1}
    audit = cleaning.cleaning_audit(raw).collect()[0]
    assert (audit.raw_rows, audit.duplicates_removed, audit.outside_box_removed, audit.clean_rows) == (503, 500, 1, 2)
    assert rejected.where(F.col("reason") == "duplicate").select("address").distinct().count() == 2


def test_rows_without_copies_are_not_shuffled(spark):
    # Made-up rows: nulls in different places have equal hashes, and 0.0 equals -0.0.
    columns = "dates string, category string, descript string, dayofweek string, pddistrict string, resolution string, address string, x double, y double"
    row = lambda category, descript, x: ("2016-07-04 10:30:00", category, descript, None, "KESTREL", None, "1 ELM ST", x, 37.7)
    rows = [row("a", None, -122.4), row(None, "a", -122.4), row("b", "b", 0.0), row("b", "b", -0.0), *[row("c", "c", -122.4)] * 3]
    rows += [row("d", str(n), -122.4) for n in range(20)]
    typed = spark.createDataFrame(rows, columns).repartition(3)
    repeated = spark.createDataFrame(cleaning.repeated_hashes(typed).collect(), "row_hash bigint")
    single, copied = cleaning.triage_by_hash(typed, repeated)
    assert single.count() == 20 and sorted(r.copies for r in copied.collect()) == [1, 1, 2, 3]
    assert canonical(single.unionByName(copied).toPandas()) == canonical(cleaning.triage(typed).toPandas())
    shuffles = single._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert not shuffles


def test_many_repeated_hashes_are_sent_in_parts(spark):
    # Made-up rows, a third of them with copies.
    typed = spark.range(90).selectExpr("'2016-07-04 10:30:00' dates", "string(id div 3 * 3 + if(id % 9 < 3, 0, id % 3)) category",
                                       *[f"string(null) {c}" for c in cleaning.TEXT_COLUMNS[2:]], "-122.4D x", "37.7D y")
    repeated = spark.createDataFrame(cleaning.repeated_hashes(typed).collect(), "row_hash bigint")
    single, copied = cleaning.triage_by_hash(typed, repeated, passes=3)
    assert single.count() == 60 and [r.copies for r in copied.collect()] == [3] * 10
    assert canonical(single.unionByName(copied).toPandas()) == canonical(cleaning.triage(typed).toPandas())
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
