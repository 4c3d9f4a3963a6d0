"""Recovering rejected incidents from others at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cleaning import CLEAN_COLUMNS, RAW_COLUMNS, in_box, normalize_labels, rejection, with_calendar


def known_addresses(clean: DataFrame) -> DataFrame:
    """``place`` (x and y) and ``district`` that most clean rows of each address have.

    Of equally frequent ones, the lowest counts.  Rows are counted per address,
    place and district before any address comes together in one task.
    """
    known = clean.where("address is not null")
    places = known.groupBy("address", "x", "y").agg(F.count("*").alias("n"))
    districts = known.where("pddistrict != ''").groupBy("address", "pddistrict").agg(F.count("*").alias("n"))
    place = F.min(F.struct(-F.col("n"), "x", "y"))
    district = F.min(F.struct(-F.col("n"), "pddistrict"))
    return (places.groupBy("address").agg(place.alias("place"))
            .join(districts.groupBy("address").agg(district.alias("district")), "address", "left")
            .select("address", F.struct("place.x", "place.y").alias("place"), F.col("district.pddistrict").alias("district")))


def repaired_reports(rejected: DataFrame, clean: DataFrame) -> DataFrame:
    """Rejected rows that pass every check once their place or district is taken from their address.

    ``rejected`` is the quarantine with its ``reason``.  A place that is missing or
    outside the box is replaced as a whole, and a missing district is filled in;
    ``place_repaired`` and ``district_repaired`` say which.  Rows without a known
    address or with an invalid date stay rejected.
    """
    broken = rejected.where(F.col("reason").isin("missing_district", "outside_box")).drop("reason")
    # The rejected rows are few against the table, so only their addresses are summed up.
    wanted = broken.select("address").distinct()
    rows = broken.join(known_addresses(clean.join(wanted, "address", "left_semi")), "address")
    moved, placed = ~in_box(F.col("x"), F.col("y")), F.col("pddistrict").isNull() & F.col("district").isNotNull()
    rows = rows.withColumns({
        "place_repaired": moved, "district_repaired": placed,
        "x": F.when(moved, F.col("place.x")).otherwise(F.col("x")), "y": F.when(moved, F.col("place.y")).otherwise(F.col("y")),
        "pddistrict": F.coalesce("pddistrict", "district")})
    repaired = rows.where(rejection().isNull()).select(*RAW_COLUMNS, "place_repaired", "district_repaired")
    return with_calendar(normalize_labels(repaired)).select(*CLEAN_COLUMNS, "place_repaired", "district_repaired")
