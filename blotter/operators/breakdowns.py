"""What happens and when: category, weekday, hour and year breakdowns.

Each breakdown is one pass over the clean table with a map-side combined
aggregation; where several small results are needed together (filter
domains, peak values) the rows are tagged and aggregated in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import strip_unicode

# The seven weekday names in display order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
HOURS = tuple(range(24))
PREVIEW_COLUMNS = ("dates", "category", "pddistrict", "dayofweek", "hour", "resolution", "address")


def weekday_dimension(spark: SparkSession) -> DataFrame:
    """Seven rows: day_index 1..7 and the English weekday name."""
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)],
                                 "day_index int, dayofweek string")


def filter_domains(clean: DataFrame) -> DataFrame:
    """Sorted distinct years, categories and districts, one row per value."""
    tagged = clean.select(F.explode(F.array(
        F.struct(F.lit("year").alias("domain"), F.col("year").cast("string").alias("value"),
                 F.col("year").alias("number")),
        F.struct(F.lit("category").alias("domain"), F.col("category").alias("value"),
                 F.lit(None).cast("int").alias("number")),
        F.struct(F.lit("district").alias("domain"), F.col("pddistrict").alias("value"),
                 F.lit(None).cast("int").alias("number")),
    )).alias("d")).select("d.*").where(F.col("value").isNotNull())
    values = tagged.select("domain", "value", "number").distinct()
    order = Window.partitionBy("domain").orderBy(F.col("number").asc(), F.col("value").asc())
    return values.select("domain", "value", F.row_number().over(order).alias("position"))


def dataset_profile(clean: DataFrame) -> DataFrame:
    """One row: rows, first and last time, distinct years and districts."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("dates").alias("first_time"),
        F.max("dates").alias("last_time"),
        F.countDistinct("year").alias("years"),
        F.countDistinct("pddistrict").alias("districts"),
    )


def category_counts(clean: DataFrame) -> DataFrame:
    """Rows per category, the null category included as its own row."""
    return clean.groupBy("category").agg(F.count(F.lit(1)).alias("crime_count"))


def top_categories(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null categories (ties by name), numbered."""
    counts = category_counts(clean).where(F.col("category").isNotNull())
    order = Window.orderBy(F.col("crime_count").desc(), F.col("category").asc())
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= n)
            .select("position", "category", "crime_count"))


def category_shares(clean: DataFrame, n: int = 5) -> DataFrame:
    """Top categories with their percentage of all rows (null category included)."""
    counts = category_counts(clean).withColumn("_all", F.sum("crime_count").over(Window.partitionBy()))
    named = counts.where(F.col("category").isNotNull())
    order = Window.orderBy(F.col("crime_count").desc(), F.col("category").asc())
    share = F.col("crime_count") / F.col("_all") * 100.0
    return (named.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= n)
            .select("position", "category", "crime_count", share.alias("share"),
                    F.floor(share).cast("int").alias("share_int")))


def weekday_counts(clean: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday, counting rows whose weekday is exactly that name."""
    spark = clean.sparkSession
    counts = (clean.where(F.col("dayofweek").isin(*WEEKDAYS))
              .groupBy("dayofweek").agg(F.count(F.lit(1)).alias("crime_count")))
    # counts has at most seven rows, one per weekday name kept above.
    return (weekday_dimension(spark).join(F.broadcast(counts), "dayofweek", "left")
            .select("day_index", "dayofweek",
                    F.coalesce(F.col("crime_count"), F.lit(0)).cast("bigint").alias("crime_count")))


def day_hour_matrix(clean: DataFrame) -> DataFrame:
    """Seven rows by 24 hour columns h00..h23 of rows with a category.

    A cell is null when no row falls in it and 0 when only rows with a null
    category do.
    """
    spark = clean.sparkSession
    pivot = (clean.where(F.col("dayofweek").isin(*WEEKDAYS))
             .groupBy("dayofweek").pivot("hour", list(HOURS)).agg(F.count("category")))
    hours = [F.col(f"`{h}`").alias(f"h{h:02d}") for h in HOURS]
    pivot = pivot.select("dayofweek", *hours)
    # pivot has at most seven rows, one per weekday name kept above.
    return (weekday_dimension(spark).join(F.broadcast(pivot), "dayofweek", "left")
            .select("day_index", "dayofweek", *[f"h{h:02d}" for h in HOURS]))


def year_category_counts(clean: DataFrame) -> DataFrame:
    """Rows per (year, category) pair that occurs, null categories left out."""
    return (clean.where(F.col("category").isNotNull())
            .groupBy("year", "category").agg(F.count(F.lit(1)).alias("crime_count")))


def yearly_top_trend(clean: DataFrame, n: int = 5) -> DataFrame:
    """Yearly counts of the ``n`` categories that lead over all years."""
    leaders = F.broadcast(top_categories(clean, n).select("category"))  # at most n rows
    return year_category_counts(clean).join(leaders, "category", "left_semi").select(
        "year", "category", "crime_count")


def peak_values(clean: DataFrame, by=()) -> DataFrame:
    """The most frequent hour, weekday spelling and category, with their counts.

    Ties go to the lowest hour and the lowest name by code point.  With
    ``by``, one row per group.
    """
    by = list(by)
    tagged = clean.select(*by, F.explode(F.array(
        F.struct(F.lit("hour").alias("kind"), F.col("hour").cast("string").alias("value"),
                 F.col("hour").alias("number")),
        F.struct(F.lit("day").alias("kind"), F.col("dayofweek").alias("value"),
                 F.lit(None).cast("int").alias("number")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value"),
                 F.lit(None).cast("int").alias("number")),
    )).alias("t")).select(*by, "t.*").where(F.col("value").isNotNull())
    counts = tagged.groupBy(*by, "kind", "value", "number").agg(F.count(F.lit(1)).alias("rows"))
    return peaks_from_counts(counts, by)


def peaks_from_counts(counts: DataFrame, by=()) -> DataFrame:
    """Pick the peaks from tagged counts (kind, value, number, rows) per group."""
    by = list(by)
    order = Window.partitionBy(*by, "kind").orderBy(F.col("rows").desc(), F.col("number").asc(),
                                                     F.col("value").asc())
    best = counts.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
    kind = F.col("kind")
    return best.groupBy(*by).agg(
        F.max(F.when(kind == "hour", F.col("number"))).alias("peak_hour"),
        F.max(F.when(kind == "hour", F.col("rows"))).alias("peak_hour_count"),
        F.max(F.when(kind == "day", F.col("value"))).alias("peak_day"),
        F.max(F.when(kind == "day", F.col("rows"))).alias("peak_day_count"),
        F.max(F.when(kind == "category", F.col("value"))).alias("top_category"),
        F.max(F.when(kind == "category", F.col("rows"))).alias("top_category_count"),
    )


def headline(label) -> F.Column:
    """The text before the first '/', trimmed of white space at both ends."""
    return strip_unicode(F.split_part(label, F.lit("/"), F.lit(1)))


def short_labels(clean: DataFrame) -> DataFrame:
    """Per category: a headline word and 22- and 20-character legend labels."""
    cats = clean.where(F.col("category").isNotNull()).select("category").distinct()
    c = F.col("category")
    return cats.select("category", headline(c).alias("headline"),
                       F.substring(c, 1, 22).alias("legend_22"),
                       F.substring(c, 1, 20).alias("legend_20"))


def incident_preview(clean: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` rows by time and the other shown columns, nulls first."""
    return (clean.select(*PREVIEW_COLUMNS)
            .orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_COLUMNS])
            .limit(n))
