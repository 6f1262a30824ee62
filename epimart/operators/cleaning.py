"""Operators for handling missing values."""

from pyspark.sql import DataFrame

from epimart.functions.missing import is_float, null_if_missing

ZERO_TEXT = "0"
"""String fill value used by ``fill_missing``, and therefore the key for reports with no country."""


def fill_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill null or NaN numbers with 0 and null or empty strings with '0', in all or given columns.

    Whitespace-only strings are left unchanged. Filled zeros are included in downstream means.
    """
    return (
        df.replace("", ZERO_TEXT, columns).fillna(ZERO_TEXT, columns).fillna(0, columns)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {f.name: null_if_missing(f) for f in df.schema if is_float(f)}
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing any null or NaN. Empty strings do not count as missing."""
    return df.dropna(how="any")
