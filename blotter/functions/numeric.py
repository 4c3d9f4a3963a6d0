"""Numeric expressions that must agree bit for bit across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def round_half_even(col: Column, places: int = 2) -> Column:
    """Scale by 10^places, round half to even, scale back; -0.0 becomes 0.0.

    This is how NumPy rounds, and it differs from both ``round`` (half up)
    and ``bround`` (decimal half-even on the unscaled value).
    """
    scale = float(10**places)
    return F.rint(col * scale) / scale + F.lit(0.0)


def exact_zscore(value: Column, n: Column, total: Column, squares: Column) -> Column:
    """Population z-score from a count and exact sums.

    ``n`` is the number of values, ``total`` their sum and ``squares`` the sum
    of their squares, both as decimal(38,0).  The score
    ``(n*v - total) / sqrt(n*squares - total^2)`` equals
    ``(v - mean) / stddev_pop`` but has no rounding until the final division.
    Null when the deviation is 0.
    """
    v = value.cast(EXACT)
    count = n.cast(EXACT)
    numerator = (count * v - total).cast("double")
    spread = (count * squares - total * total).cast("double")
    return F.when(spread > 0, numerator / F.sqrt(spread))
