"""Cleaning the raw incident extract.

The steps run in a fixed order, because the order is visible in the result:

1. rows equal in all nine raw columns (x and y compared as numbers) count once;
2. rows with no date or no district are dropped;
3. category, district and resolution are trimmed of Unicode white space and
   upper-cased; the weekday is trimmed and title-cased;
4. rows outside the city's bounding box (edges included) are dropped;
5. the date is parsed strictly; rows that are not a valid time are dropped.

Duplicates are counted with one aggregation over the nine columns, which
Spark combines map-side, so a row repeated millions of times costs no more
than a row seen once.  On a large extract only rows whose hash occurs more than
once go through it, so that the others are not shuffled.  Everything else (quarantine, audit, duplicate list)
derives from that one counted table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import parse_timestamp, week_start
from blotter.functions.text import normalize_header, null_tokens, strip_unicode, title_word, to_number
from blotter.operators.common import expand_counts

TEXT_COLUMNS = ("dates", "category", "descript", "dayofweek", "pddistrict", "resolution", "address")
RAW_COLUMNS = TEXT_COLUMNS + ("x", "y")
LABEL_COLUMNS = ("category", "pddistrict", "resolution")
CLEAN_COLUMNS = RAW_COLUMNS + ("year", "month", "hour", "week_start")

# The city's bounding box; points on the edges are kept.
BOX_X = (-123.0, -122.3)
BOX_Y = (37.6, 37.9)

# Reasons a raw row is quarantined, in the order the checks run.
REASONS = ("duplicate", "missing_date", "missing_district", "outside_box", "bad_date")


def normalize_columns(frame: DataFrame) -> DataFrame:
    """Trim and lower-case the headers; inner spaces become '_'."""
    return frame.toDF(*[normalize_header(c) for c in frame.columns])


def type_raw(frame: DataFrame) -> DataFrame:
    """The nine raw columns, typed: text with missing tokens as null, x and y as doubles.

    Works on the export's own headers (``Dates`` ... ``Y``) or on normalised
    ones; other columns are dropped.
    """
    named = normalize_columns(frame)
    return named.select(
        *[null_tokens(F.col(c)).alias(c) for c in TEXT_COLUMNS],
        to_number(null_tokens(F.col("x"))).alias("x"),
        to_number(null_tokens(F.col("y"))).alias("y"),
    )


def copy_groups(typed: DataFrame) -> DataFrame:
    """One row per distinct raw row with ``copies``, the number of times it occurs."""
    return typed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_hash() -> Column:
    """A hash of 44 bits over the nine typed raw columns: equal rows have equal hashes (0.0 and -0.0 are equal)."""
    return F.shiftrightunsigned(F.xxhash64(*TEXT_COLUMNS, F.col("x") + F.lit(0.0), F.col("y") + F.lit(0.0)), 20)


def repeated_hashes(typed: DataFrame) -> DataFrame:
    """The ``row_hash`` values that several typed raw rows have; only those rows can be copies."""
    hashes = typed.select(row_hash().alias("row_hash")).groupBy("row_hash").agg(F.count(F.lit(1)).alias("n"))
    return hashes.where(F.col("n") > 1).select("row_hash")


def in_box(x: Column, y: Column, box_x=BOX_X, box_y=BOX_Y) -> Column:
    """True inside the box, edges included; null coordinates fail."""
    return F.coalesce(x.between(*box_x) & y.between(*box_y), F.lit(False))


def rejection(box_x=BOX_X, box_y=BOX_Y) -> Column:
    """The first check a typed raw row fails, or null when it passes them all."""
    return (F.when(F.col("dates").isNull(), "missing_date")
            .when(F.col("pddistrict").isNull(), "missing_district")
            .when(~in_box(F.col("x"), F.col("y"), box_x, box_y), "outside_box")
            .when(parse_timestamp(F.col("dates")).isNull(), "bad_date"))


def normalize_labels(frame: DataFrame, columns: Iterable[str] = LABEL_COLUMNS) -> DataFrame:
    """Trim Unicode white space and upper-case the label columns; title-case the weekday."""
    out = frame
    for c in columns:
        out = out.withColumn(c, F.upper(strip_unicode(F.col(c))))
    return out.withColumn("dayofweek", title_word(strip_unicode(F.col("dayofweek"))))


def with_calendar(frame: DataFrame) -> DataFrame:
    """Parse ``dates`` and add calendar year, month, hour and the week's Monday."""
    ts = parse_timestamp(F.col("dates"))
    return (frame.withColumn("dates", ts)
            .withColumn("year", F.year("dates"))
            .withColumn("month", F.month("dates"))
            .withColumn("hour", F.hour("dates"))
            .withColumn("week_start", week_start(F.col("dates"))))


def raw_month() -> Column:
    """The month that the raw text of ``dates`` begins with, or 'none'; stored row values are kept by it."""
    month = F.regexp_extract("dates", "^([12][0-9]{3}-(0[1-9]|1[0-2]))-", 1)
    return F.when(month != "", month).otherwise(F.lit("none"))


def triage(typed: DataFrame, box_x=BOX_X, box_y=BOX_Y) -> DataFrame:
    """Counted distinct raw rows with ``reason``: why the kept copy fails, or null."""
    return copy_groups(typed).withColumn("reason", rejection(box_x, box_y))


def triage_by_hash(typed: DataFrame, repeated: DataFrame, passes: int = 1) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`triage` in two parts: those without a copy, which stay where they are, and the others.

    ``repeated`` is the stored result of :func:`repeated_hashes`.  It is broadcast, in as
    many parts as there are ``passes`` over the rows; each part must be small enough.
    """
    hashed = typed.withColumn("row_hash", row_hash())

    def part(kind: str) -> DataFrame:
        share = lambda frame, n: frame.where(F.pmod("row_hash", F.lit(passes)) == n) if passes > 1 else frame
        found = [share(hashed, n).join(F.broadcast(share(repeated, n)), "row_hash", kind).select(*RAW_COLUMNS)
                 for n in range(passes)]
        return functools.reduce(DataFrame.unionByName, found)

    single = part("left_anti").select("*", F.lit(1).cast("bigint").alias("copies"), rejection().alias("reason"))
    return single, triage(part("left_semi"))


def clean_from_triage(triaged: DataFrame) -> DataFrame:
    """The clean incident table from a triaged table: one row per passing group."""
    kept = triaged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    return with_calendar(normalize_labels(kept)).select(*CLEAN_COLUMNS)


def clean_incidents(raw: DataFrame, box_x=BOX_X, box_y=BOX_Y) -> DataFrame:
    """Clean a raw extract (text columns) into the incident table every analysis reads.

    Columns: dates timestamp_ntz, category, descript, dayofweek, pddistrict,
    resolution, address, x, y, year, month, hour, week_start.  One row per
    surviving distinct raw row; rows equal only after label clean-up stay
    separate.
    """
    typed = type_raw(raw)
    kept = (typed.dropDuplicates(list(RAW_COLUMNS))
            .where(rejection(box_x, box_y).isNull()))
    return with_calendar(normalize_labels(kept)).select(*CLEAN_COLUMNS)


def rejected_from_triage(triaged: DataFrame) -> DataFrame:
    """Every removed raw row with its reason.

    The kept copy of a failing group carries the check it failed; every copy
    beyond the first carries 'duplicate'.  Hot groups are expanded in chunks.
    """
    failed = (triaged.where(F.col("reason").isNotNull())
              .select(*RAW_COLUMNS, "reason"))
    repeats = expand_counts(
        triaged.where(F.col("copies") > 1).select(*RAW_COLUMNS, "copies"),
        F.col("copies") - 1,
    ).select(*RAW_COLUMNS, F.lit("duplicate").alias("reason"))
    return failed.unionByName(repeats)


def rejected_reports(raw: DataFrame, box_x=BOX_X, box_y=BOX_Y) -> DataFrame:
    """Quarantine: one row per raw row that cleaning removes, with the reason.

    Rows here plus rows of the clean table equal the raw rows.
    """
    return rejected_from_triage(triage(type_raw(raw), box_x, box_y))


def audit_from_triage(triaged: DataFrame) -> DataFrame:
    """One row of counts: raw rows, removals per step, clean rows."""
    reason = F.col("reason")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return triaged.agg(
        total(F.col("copies")).alias("raw_rows"),
        total(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(reason.isin("missing_date", "missing_district")).alias("missing_removed"),
        F.count_if(reason == "outside_box").alias("outside_box_removed"),
        F.count_if(reason == "bad_date").alias("bad_date_removed"),
        F.count_if(reason.isNull()).alias("clean_rows"),
    )


def cleaning_audit(raw: DataFrame, box_x=BOX_X, box_y=BOX_Y) -> DataFrame:
    """Raw rows, duplicates removed, rows dropped at each check, and clean rows."""
    return audit_from_triage(triage(type_raw(raw), box_x, box_y))


def duplicate_reports(raw: DataFrame) -> DataFrame:
    """Each group of two or more equal raw rows, with ``copies``.

    Equality is on the typed raw values (null tokens read as null, x and y as
    numbers); nulls equal nulls and no case or padding is normalised.
    """
    return copy_groups(type_raw(raw)).where(F.col("copies") >= 2)


def filter_incidents(clean: DataFrame, years=(), categories=(), districts=()) -> DataFrame:
    """Keep rows whose year, category and district are in the given lists.

    An empty list means no restriction; matching is exact on cleaned values,
    and a null value fails a non-empty list.
    """
    out = clean
    if years:
        out = out.where(F.col("year").isin(*[int(v) for v in years]))
    if categories:
        out = out.where(F.col("category").isin(*list(categories)))
    if districts:
        out = out.where(F.col("pddistrict").isin(*list(districts)))
    return out
