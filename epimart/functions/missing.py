"""Helpers for handling missing values: null, NaN and empty strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, nullif
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from epimart.functions.names import column


def is_float(field: StructField) -> bool:
    """Check whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, FloatType | DoubleType)


def is_text(field: StructField) -> bool:
    """Check whether the column has a string type."""
    return isinstance(field.dataType, StringType)


def nullify_nan(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def null_if_missing(field: StructField) -> Column:
    """Return the column with NaN replaced by null. Empty strings are preserved."""
    value = column(field.name)
    return nullify_nan(value) if is_float(field) else value


def null_if_missing_or_empty(field: StructField) -> Column:
    """Return the column with NaN and empty strings replaced by null."""
    value = null_if_missing(field)
    return nullif(value, lit("")) if is_text(field) else value
