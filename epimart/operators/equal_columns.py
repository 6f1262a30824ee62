"""Detect duplicate columns, which have equal values in every row.

Numbers are compared by value across types, null and NaN are treated as equal, and a number
never equals a string.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, xxhash64
from pyspark.sql.types import IntegralType, NumericType, StructField

from epimart.functions.missing import is_float, null_if_missing
from epimart.functions.names import column
from epimart.operators.columns import project
from epimart.runtime import create_small_df


class DeduplicationResult(NamedTuple):
    """The deduplicated DataFrame and a report of which column, if any, each column duplicates."""

    rows: DataFrame
    report: DataFrame


def find_equal_columns(df: DataFrame) -> dict[str, str]:
    """Map each duplicate column to the first column with the same values.

    The first pass groups columns by fingerprint. The second reads only columns that share a
    fingerprint and compares them exactly. Neither pass shuffles the input rows.
    """
    same_as: dict[str, str] = {}
    groups = _group_by_fingerprint(df)
    while pairs := [(group[0], other) for group in groups for other in group[1:]]:
        mismatches = df.agg(*(count_if(~_values_equal(a, b)) for a, b in pairs)).first()
        same_as |= {
            b.name: a.name
            for (a, b), n in zip(pairs, mismatches, strict=True)
            if n == 0
        }
        groups = [
            [field for field in group[1:] if field.name not in same_as]
            for group in groups
        ]
    return same_as


def dedupe_column_values(df: DataFrame) -> DeduplicationResult:
    """Deduplicate columns by value, keeping the first occurrence."""
    same_as = find_equal_columns(df)
    report_rows = [
        (name, column_no, same_as.get(name), name not in same_as)
        for column_no, name in enumerate(df.columns, 1)
    ]
    schema = "column_name string, column_no int, same_as string, kept boolean"
    return DeduplicationResult(
        rows=project(df, [name for name in df.columns if name not in same_as]),
        report=create_small_df(df.sparkSession, report_rows, schema),
    )


def _group_by_fingerprint(df: DataFrame) -> list[list[StructField]]:
    """Group columns by a fingerprint of their values.

    Each value is hashed with its row to distinguish the same values in a different order. Hashes
    are summed so that duplicate rows don't cancel out. Summing as doubles avoids overflow, and
    equal columns are summed in the same order, so their rounding errors are identical.
    """
    hashed = df.withColumn("_row", xxhash64(*map(column, df.columns)))
    hashes = (
        xxhash64("_row", _comparable_value(field)).cast("double") for field in df.schema
    )
    fingerprints = hashed.agg(*map(F.sum, hashes))
    groups = defaultdict(list)
    for field, fingerprint in zip(df.schema, fingerprints.first(), strict=True):
        groups[fingerprint].append(field)
    return list(groups.values())


def _comparable_value(field: StructField) -> Column:
    value = null_if_missing(field)
    return value.cast("double") if isinstance(field.dataType, NumericType) else value


def _values_equal(a: StructField, b: StructField) -> Column:
    a, b = sorted((a, b), key=is_float)
    left = null_if_missing(a)
    right = null_if_missing(b)
    if isinstance(a.dataType, IntegralType) and is_float(b):
        # Distinct large integers can round to the same double, so also compare as bigint.
        return left.eqNullSafe(right) & left.eqNullSafe(right.try_cast("bigint"))
    both_numeric = isinstance(a.dataType, NumericType) and isinstance(
        b.dataType, NumericType
    )
    if both_numeric or a.dataType == b.dataType:
        return left.eqNullSafe(right)
    return left.isNull() & right.isNull()
