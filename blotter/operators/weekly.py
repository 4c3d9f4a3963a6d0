"""Weekly anomaly detection.

Incidents are counted per week (the Monday of a Monday-to-Sunday week).  Each
observed week is compared with the previous *observed* week, whatever the
gap, and scored against the whole series with a population z-score.

The counts are a map-side combined aggregation; the windows then run on the
aggregate, which has one row per week (per series when ``by`` is given), so
they never touch incident rows.  With ``by`` the windows are partitioned by
the series key and every series is scored independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import iso_week_label
from blotter.functions.numeric import EXACT, exact_zscore, round_half_even

REPORT_COLUMNS = ("week_start", "crime_count", "prev_week", "delta", "pct_change",
                  "z_score", "is_spike", "spike_type", "rolling_mean")
DEFAULT_THRESHOLD = 2.0


def weekly_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per observed week (per series key); weeks without rows are absent."""
    return clean.groupBy(*by, "week_start").agg(F.count(F.lit(1)).alias("crime_count"))


def classify(z: Column, threshold: float | Column = DEFAULT_THRESHOLD) -> tuple[Column, Column]:
    """``is_spike`` (|z| > t, false for null) and ``spike_type`` (HIGH, LOW, NORMAL)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    is_spike = F.coalesce(F.abs(z) > t, F.lit(False))
    kind = F.when(z > t, "HIGH").when(z < -t, "LOW").otherwise("NORMAL")
    return is_spike, kind


def weekly_anomalies(counts: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD,
                     by: Sequence[str] = ()) -> DataFrame:
    """Add change, z-score, spike flags and a centred rolling mean to weekly counts.

    ``counts`` has ``week_start`` and ``crime_count`` (plus the ``by`` keys).
    ``threshold`` may be a number or a column (one threshold per series).
    """
    order = Window.partitionBy(*by).orderBy("week_start") if by else Window.orderBy("week_start")
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    frame = order.rowsBetween(-2, 1)
    n = F.col("crime_count")
    prev = F.lag(n).over(order)
    z = exact_zscore(n, F.count(F.lit(1)).over(whole),
                     F.sum(n.cast(EXACT)).over(whole),
                     F.sum(n.cast(EXACT) * n.cast(EXACT)).over(whole))
    out = (counts
           .withColumn("prev_week", prev)
           .withColumn("delta", n - F.col("prev_week"))
           .withColumn("pct_change", round_half_even(F.try_divide(F.col("delta"), F.col("prev_week")) * 100.0, 2))
           .withColumn("z_score", z)
           .withColumn("rolling_mean", F.when(F.count(n).over(frame) == 4, F.avg(n).over(frame))))
    is_spike, kind = classify(F.col("z_score"), threshold)
    out = out.withColumn("is_spike", is_spike).withColumn("spike_type", kind)
    return out.select(*by, *REPORT_COLUMNS)


def weekly_anomaly_report(clean: DataFrame, threshold: float | Column = DEFAULT_THRESHOLD,
                          by: Sequence[str] = ()) -> DataFrame:
    """The weekly anomaly table of a clean incident table (rows with a null category count)."""
    return weekly_anomalies(weekly_counts(clean, by), threshold, by)


def weekly_spike_table(report: DataFrame, order: str = "magnitude", n: int | None = None) -> DataFrame:
    """Anomalous weeks numbered from 1.

    ``order="magnitude"`` puts the most extreme |z| first (ties by week), as
    the dashboard lists them; ``order="time"`` lists them by week, as the
    batch report does with its first ``n``.
    """
    spikes = report.where("is_spike")
    if order == "magnitude":
        ranking = Window.orderBy(F.abs(F.col("z_score")).desc(), F.col("week_start").asc())
    elif order == "time":
        ranking = Window.orderBy(F.col("week_start").asc())
    else:
        raise ValueError("order must be 'magnitude' or 'time'")
    table = spikes.select(
        F.row_number().over(ranking).alias("position"),
        "week_start", "crime_count", "prev_week", "pct_change", "z_score", "spike_type",
    )
    return table if n is None else table.where(F.col("position") <= n)


def sort_by_time(frame: DataFrame, column: str = "week_start") -> DataFrame:
    """Chronological order, for output only (weeks, or incidents by ``dates``)."""
    return frame.orderBy(F.col(column).asc_nulls_first())


def worst_spike_week(report: DataFrame) -> DataFrame:
    """The HIGH week with the largest percentage rise (not the largest z); may be empty."""
    return (report.where((F.col("spike_type") == "HIGH") & F.col("pct_change").isNotNull())
            .orderBy(F.col("pct_change").desc(), F.col("week_start").asc())
            .limit(1)
            .select("week_start", "crime_count", "prev_week", "pct_change", "z_score"))


def spikes_by_direction(report: DataFrame, direction: str = "HIGH") -> DataFrame:
    """The HIGH or the LOW weeks of a weekly anomaly table."""
    if direction not in ("HIGH", "LOW"):
        raise ValueError("direction must be HIGH or LOW")
    return report.where(F.col("spike_type") == direction)


def high_streaks(report: DataFrame, threshold: float = DEFAULT_THRESHOLD, by: Sequence[str] = ("pddistrict",)) -> DataFrame:
    """The weeks above the threshold of each series, with the length of their streak.

    A streak is a run of such weeks among the observed weeks of its series; a
    calendar gap does not end it.  It persists from two weeks on.
    """
    above = F.coalesce(F.col("z_score") > threshold, F.lit(False))
    ended = F.count_if(~above).over(Window.partitionBy(*by).orderBy("week_start"))
    length = F.count(F.lit(1)).over(Window.partitionBy(*by, "_ended"))
    return (report.withColumn("_ended", ended).where(above)
            .withColumn("streak_length", length)
            .select(*by, "week_start", "crime_count", "z_score", "streak_length",
                    (F.col("streak_length") >= 2).alias("persists")))


def weekly_summary(report: DataFrame) -> DataFrame:
    """One row: weeks, mean and max count, anomalous, HIGH and LOW weeks."""
    kind = F.col("spike_type")
    return report.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("crime_count").alias("mean_count"),
        F.max("crime_count").alias("max_count"),
        F.count_if("is_spike").alias("anomalous_weeks"),
        F.count_if(kind == "HIGH").alias("high_weeks"),
        F.count_if(kind == "LOW").alias("low_weeks"),
    )


def weekly_change_direction(report: DataFrame) -> DataFrame:
    """Each week's change (0 for the first) and whether it rose."""
    change = F.coalesce(F.col("pct_change"), F.lit(0.0))
    return report.select("week_start", "crime_count", change.alias("change"),
                         (change > 0).alias("rising"))


def iso_week_labels(clean: DataFrame) -> DataFrame:
    """Each observed week with its ISO label (``W53-2020``) and row count."""
    return (weekly_counts(clean)
            .select("week_start", iso_week_label(F.col("week_start")).alias("week_label"), "crime_count"))
