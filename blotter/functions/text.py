"""Text expressions: missing-value tokens, Unicode trimming, label casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the records system writes for "no value"; they read as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "null", "n/a")

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def normalize_header(name: str) -> str:
    """Header clean-up: trim, lower-case, and turn each inner space into '_'."""
    return name.strip().lower().replace(" ", "_")


def null_tokens(col: Column) -> Column:
    """Null for an empty field or an exact missing-value token, else the value."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space (tabs, no-break and em spaces too) at both ends."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def title_word(col: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(col.substr(1, 1)), F.lower(col.substr(F.lit(2), F.length(col))))


def to_number(col: Column) -> Column:
    """Parse decimal text as a double; anything else (tokens, words) gives null."""
    return F.when(col.rlike(DECIMAL_NUMBER), col.cast("double"))
