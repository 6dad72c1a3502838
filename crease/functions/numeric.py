"""Numeric helpers used by every ratio in the reports.

Division is always ``try_divide`` so that a zero or NULL denominator gives
NULL instead of an ANSI-mode error, and ratios are rounded to two places
with halves rounded up. Spark's ``round`` on a double rounds the shortest
decimal text of the value (23/40 = 0.575 gives 0.58), which is the rule the
reports follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double arithmetic; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round2(value: Column) -> Column:
    """Round a double to two places, halves up on its shortest decimal form."""
    return F.round(value, 2)


def percentage(part: Column, whole: Column) -> Column:
    """``round2(part / whole * 100)``, keeping the order of the floating-point steps."""
    return round2(ratio(part, whole) * F.lit(100.0))


def exact_ratio2(numerator: Column, denominator: Column, scale_by: int = 1) -> Column:
    """``numerator * scale_by / denominator`` computed exactly in decimal, rounded half up to 2 places.

    Used where a ratio must not pass through binary floating point before
    rounding (career cards). Returns a double; NULL when the denominator is 0
    or NULL.
    """
    num = (numerator.cast("decimal(18,0)") * F.lit(scale_by).cast("decimal(5,0)")).cast("decimal(20,0)")
    den = F.nullif(denominator.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    return F.round(F.try_divide(num, den), 2).cast("double")
