"""Reading raw incident extracts.

The records system exports every column as text with mixed-case headers.
Extracts arrive either as Parquet tables or as folders of headed CSV files;
both are read as text and typed by :func:`blotter.operators.cleaning.type_raw`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.operators.cleaning import type_raw

# The nine columns of the export, with the records system's own header names.
RAW_HEADERS = ("Dates", "Category", "Descript", "DayOfWeek", "PdDistrict",
               "Resolution", "Address", "X", "Y")

# CSV dialect of the export: quoted fields with doubled quotes, UTF-8, and
# values kept exactly as written (no trimming of padding).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: A CSV file with line breaks inside fields is read by one task, so none gets longer than this.
ROWS_PER_FILE = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_incident_csv(raw: DataFrame, folder: str) -> None:
    """Write raw extract rows as headed CSV files, as the records system does.

    Fields with a comma, quote, tab or line break are quoted with quotes
    doubled; null is written as an empty field; padding is kept.
    """
    (raw.write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(folder))


def read_incident_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every headed CSV file of ``folder`` into the nine typed raw columns.

    Headers are normalised (trimmed, lower case, inner spaces to '_'); all
    values are read as text, missing-value tokens become null, and x and y
    become doubles (non-numbers are null).  One row per data line.
    """
    header = (spark.read.options(**CSV_OPTIONS).csv(folder).columns)
    schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    text = spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
    return type_raw(text)
