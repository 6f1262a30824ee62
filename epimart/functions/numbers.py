"""Numeric helpers shared by the mart and the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when


def round_hundredths(value: Column) -> Column:
    """Round to two decimals as NumPy does: multiply by 100, round half to even, divide by 100.

    Spark's ``round`` and ``bround`` operate on decimal digits instead, so their results differ for
    values such as 0.125 and 1.015.
    """
    return rint(value * 100) / 100


def ratio(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return ``numerator * per / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator * float(per) / denominator)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
