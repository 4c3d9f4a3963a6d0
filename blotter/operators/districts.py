"""District ranking and the values a district map draws.

One map-side combined aggregation gives per-district totals; ranks, shares,
z-scores and scaling are windows over that aggregate, which has one row per
district (per year, or per selection, when ``by`` is given).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import EXACT, exact_zscore, round_half_even

REPORT_COLUMNS = ("pddistrict", "total", "types", "lat", "lon", "rank", "pct", "z_score",
                  "is_hotspot", "radius", "ratio", "colour", "tier")


def district_stats(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per district: rows with a category, distinct categories, mean y and x of all rows."""
    return clean.groupBy(*by, "pddistrict").agg(
        F.count("category").alias("total"),
        F.countDistinct("category").alias("types"),
        F.avg("y").alias("lat"),
        F.avg("x").alias("lon"),
    )


def _whole(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy()


def _by_total(by: Sequence[str]) -> Window:
    order = (F.col("total").desc(), F.col("pddistrict").asc())
    return Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)


def district_ranking(stats: DataFrame, by: Sequence[str] = (), hotspot_z: float = 0.5,
                     radius: tuple[float, float] = (8.0, 40.0),
                     tiers: tuple[int, int] = (3, 7)) -> DataFrame:
    """Rank, share, z-score, hotspot flag, marker radius, colour ratio and tier.

    rank: 1..n by descending total, ties by name.  pct: share of all totals,
    to 2 places half to even.  is_hotspot: population z-score above
    ``hotspot_z``.  radius: min-max scaled total between the two radii.
    ratio: 1 for rank 1 down to 0 for the last; colour ``#RRGG40`` from it.
    tier: 1 up to the first cut, 2 up to the second, else 3.
    """
    whole = _whole(by)
    total = F.col("total")
    lo, hi = radius
    spread = F.greatest(F.max(total).over(whole) - F.min(total).over(whole), F.lit(1))
    n = F.count(F.lit(1)).over(whole)
    ratio = 1.0 - (F.col("rank") - 1) / F.greatest(n - 1, F.lit(1))
    out = (stats
           .withColumn("rank", F.row_number().over(_by_total(by)))
           .withColumn("pct", round_half_even(F.try_divide(total, F.sum(total).over(whole)) * 100.0, 2))
           .withColumn("z_score", exact_zscore(total, n, F.sum(total.cast(EXACT)).over(whole),
                                               F.sum(total.cast(EXACT) * total.cast(EXACT)).over(whole)))
           .withColumn("is_hotspot", F.coalesce(F.col("z_score") > hotspot_z, F.lit(False)))
           .withColumn("radius", lo + (total - F.min(total).over(whole)) / spread * (hi - lo))
           .withColumn("ratio", ratio)
           .withColumn("colour", F.format_string(
               "#%02x%02x40",
               F.floor(255 * F.col("ratio")).cast("int"),
               F.floor(255 * (1 - F.col("ratio"))).cast("int")))
           .withColumn("tier", F.when(F.col("rank") <= tiers[0], 1)
                       .when(F.col("rank") <= tiers[1], 2).otherwise(3)))
    return out.select(*by, *REPORT_COLUMNS)


def district_ranking_report(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The district ranking and map table of a clean incident table."""
    return district_ranking(district_stats(clean, by), by)


def district_rank_average(clean: DataFrame) -> DataFrame:
    """Rank districts with tied totals sharing their average position, truncated."""
    stats = district_stats(clean)
    first = F.rank().over(Window.orderBy(F.col("total").desc()))
    peers = F.count(F.lit(1)).over(Window.partitionBy("total"))
    return stats.select("pddistrict", "total",
                        F.floor(first + (peers - 1) / 2).cast("int").alias("rank_avg"))


def top_districts(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading districts with total, share and variety."""
    return report.where(F.col("rank") <= n).select("pddistrict", "rank", "total", "pct", "types")


def yearly_district_reports(clean: DataFrame) -> DataFrame:
    """Rank districts within each calendar year by total, with share and variety."""
    stats = district_stats(clean, ["year"])
    whole = Window.partitionBy("year")
    total = F.col("total")
    return stats.select(
        "year", "pddistrict", "total", "types",
        F.row_number().over(_by_total(["year"])).alias("rank"),
        round_half_even(F.try_divide(total, F.sum(total).over(whole)) * 100.0, 2).alias("pct"),
    )


def district_arrest_rates(clean: DataFrame) -> DataFrame:
    """How often incidents lead to an arrest in each district, against what its categories let expect.

    ``expected_arrests`` applies the whole city's arrest rate of each category to the
    district's incidents; ``ratio`` is null where none are expected.  Rows without a
    category are left out.
    """
    arrest = F.coalesce(F.startswith("resolution", F.lit("ARREST")), F.lit(False))
    counts = (clean.where("category is not null").groupBy("pddistrict", "category")
              .agg(F.count("*").alias("incidents"), F.count_if(arrest).alias("arrests")))
    city = Window.partitionBy("category")
    expected = F.col("incidents") * F.sum("arrests").over(city) / F.sum("incidents").over(city)
    return (counts.withColumn("expected", expected).groupBy("pddistrict")
            .agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"), F.sum("expected").alias("expected_arrests"))
            .select("pddistrict", "incidents", "arrests", (F.col("arrests") / F.col("incidents") * 100).alias("arrest_rate"),
                    "expected_arrests", F.try_divide("arrests", "expected_arrests").alias("ratio")))
