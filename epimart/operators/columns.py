"""Operators that select, rename, reorder and round columns without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epimart.functions.missing import is_float
from epimart.functions.names import column, quoted
from epimart.functions.numbers import round_hundredths


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any is missing."""
    return df.selectExpr(*map(quoted, columns))


def rename_key(df: DataFrame, key: str, new_name: str) -> DataFrame:
    """Rename the key column and move it to the front."""
    other_cols = [name for name in df.columns if name != key]
    return project(df, [key, *other_cols]).toDF(new_name, *other_cols)


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    unique_names = list(dict.fromkeys(names))
    indexed = df.toDF(*(f"c{position}" for position in range(len(names))))
    return project(indexed, [f"c{names.index(name)}" for name in unique_names]).toDF(
        *unique_names
    )


def move_floats_last(df: DataFrame) -> DataFrame:
    """Move floating-point columns to the end, preserving the order within each group."""
    return project(df, [field.name for field in sorted(df.schema, key=is_float)])


def round_floats(df: DataFrame) -> DataFrame:
    """Round every floating-point column to two decimal places."""
    float_cols = [field.name for field in df.schema if is_float(field)]
    return df.withColumns({name: round_hundredths(column(name)) for name in float_cols})
