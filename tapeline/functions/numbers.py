"""Numeric helpers for metric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator * 100`` in double, rounded to ``scale`` places.

    Spark rounds a double on its shortest decimal form, half away from zero,
    so 1.005 gives 1.01. A null input or a zero denominator gives null rather
    than an error or an infinity.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.round(ratio * 100, scale)
