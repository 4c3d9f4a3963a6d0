"""Calendar expressions over naive wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted timestamp layout: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into timestamp_ntz.

    Anything else, or an impossible time such as Feb 30 or hour 24, gives
    null instead of an error, and no time zone is involved.
    """
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))


def week_start(ts: Column) -> Column:
    """The Monday that starts the Monday-to-Sunday week of a timestamp or date."""
    return F.trunc(F.to_date(ts), "week")


def iso_week_label(day: Column) -> Column:
    """'W<ISO week, two digits>-<ISO week-numbering year>', e.g. W53-2020."""
    return F.format_string(
        "W%02d-%d", F.weekofyear(day), F.extract(F.lit("YEAROFWEEK"), day)
    )
