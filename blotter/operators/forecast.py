"""Forecasting each district's incidents one week ahead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.weekly import weekly_counts

#: Observed weeks that each candidate forecast averages; the first repeats the week before.
SPANS = (1, 2, 3, 4, 6, 8, 13, 26, 52)
#: Observed weeks over which candidates are judged, and that are reported.
CHECKED_WEEKS = 52


def _every_week(counts: DataFrame) -> DataFrame:
    """The count of every district in every observed week (0 without rows), and the week to come without a count."""
    observed = F.collect_set("week_start").over(Window.partitionBy())
    own = F.map_from_entries(F.collect_list(F.struct("week_start", "crime_count")))
    series = (counts.withColumn("weeks", observed).groupBy("pddistrict")
              .agg(F.first("weeks").alias("weeks"), own.alias("own"))
              .withColumn("coming", F.date_add(F.array_max("weeks"), 7)))
    count = F.coalesce(F.try_element_at("own", F.col("week_start")), F.lit(0))
    return (series.withColumn("week_start", F.explode(F.concat("weeks", F.array("coming"))))
            .select("pddistrict", "week_start", F.when(F.col("week_start") < F.col("coming"), count).alias("crime_count")))


def district_week_forecast(clean: DataFrame, spans: Sequence[int] = SPANS, checked: int = CHECKED_WEEKS) -> DataFrame:
    """Per district, the coming week's expected count and what was expected for the last ``checked`` weeks.

    Each week is forecast from earlier ones alone.  Candidates are the means of
    the last ``spans`` observed weeks; the one with the least mean absolute error over
    the ``checked`` weeks before is taken, so a district that changes quickly and one
    that is steady each get the span that suits it.  Weeks are those with any
    row of ``clean``; all work is on one row per district and week.
    """
    order = Window.partitionBy("pddistrict").orderBy("week_start")
    rows = _every_week(weekly_counts(clean, ["pddistrict"]))
    for span in spans:
        rows = rows.withColumn(f"mean_{span}", F.avg("crime_count").over(order.rowsBetween(-span, -1)))
    past = order.rowsBetween(-checked, -1)
    judged = [F.struct(F.coalesce(F.avg(F.abs(F.col(f"mean_{span}") - F.col("crime_count"))).over(past), F.lit(0.0)).alias("error"),
                       F.lit(span).alias("span"), F.col(f"mean_{span}").alias("mean")) for span in spans]
    return (rows.withColumn("best", F.array_min(F.array(*judged)))
            .withColumn("from_last", F.row_number().over(Window.partitionBy("pddistrict").orderBy(F.desc("week_start"))))
            .where((F.col("from_last") <= checked + 1) & F.col("best.mean").isNotNull())
            .select("pddistrict", "week_start", "crime_count", F.col("best.mean").alias("predicted")))
