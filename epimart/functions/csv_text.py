"""Column expressions for parsing CSV lines and fields.

Fields are converted as arrays rather than with one expression per column. This keeps the generated
code for a 59-column record small enough for the JVM to compile. Typical records take a fast path
with a single regex match; only the rest are validated field by field.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

# Missing-value markers written by spreadsheets and statistics packages. An empty field is
# always treated as missing, regardless of the configured markers.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Short enough to fit every supported numeric type, so no range check is needed.
_PLAIN_NUMBER = r"-?[0-9]{1,18}+(?:\.[0-9]*+)?+"
# Casting a string to this type rounds half away from zero and preserves full bigint precision.
_EXACT_INTEGER_TYPE = "decimal(19,0)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, keeping trailing empty fields."""
    raw = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & _full_match(field, _QUOTED_FIELD)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def nullify_marker(field: Column, markers: Sequence[str]) -> Column:
    """Replace the field with null if it is empty or exactly matches a missing-value marker."""
    return when(~field.isin("", *markers), field)


def nullify_markers(fields: Column, markers: Sequence[str]) -> Column:
    """Replace array elements that are empty or exactly match a missing-value marker with null."""
    return transform(fields, lambda field: nullify_marker(field, markers))


def infer_field_kind(field: Column, markers: Sequence[str]) -> Column:
    """Classify a field as 'missing', 'integer' (64-bit), 'decimal' (any other number) or 'text'."""
    is_integer = _full_match(field, _INTEGER) & field.try_cast("bigint").isNotNull()
    return (
        when(field.isNull() | field.isin("", *markers), "missing")
        .when(is_integer, "integer")
        .when(_full_match(field, _NUMBER), "decimal")
        .otherwise("text")
    )


def is_plain_record(line: Column, schema: StructType) -> Column:
    """Check that the field count matches the schema and all numeric fields are plain or empty."""
    text = f'(?:{_QUOTED_FIELD}|[^",]*+)'
    number = f"(?:{_PLAIN_NUMBER})?+"
    return _full_match(
        line, ",".join(text if f.dataType == StringType() else number for f in schema)
    )


def parse_number(field: Column, number_type: DataType) -> Column:
    """Parse the field as a bigint or double, returning null if non-numeric or out of range.

    When parsing as a bigint, fractional values are rounded half away from zero.
    """
    as_double = field.try_cast("double")
    if number_type == DoubleType():
        parsed = when(F.abs(as_double) < float("inf"), as_double)
    else:
        # The double filters out extreme exponents, which a decimal would expand digit by digit.
        as_bigint = field.try_cast(_EXACT_INTEGER_TYPE).try_cast("bigint")
        parsed = when(F.abs(as_double) < 0.25, 0).when(
            F.abs(as_double) < 1e19, as_bigint
        )
    return when(_full_match(field, _NUMBER), parsed)


def read_numbers(fields: Column, names: Sequence[str], number_type: DataType) -> Column:
    """Apply ``parse_number`` to an array of named fields. An unparseable value fails the job."""

    def parse_or_raise(field: Column, name: Column) -> Column:
        message = format_string(
            "cannot read '%s' as a number in column %s", field, name
        )
        error = when(field.isNotNull(), raise_error(message))
        return coalesce(parse_number(field, number_type), error)

    field_pattern = f"(?:{_PLAIN_NUMBER})?+"
    all_plain = _full_match(
        array_join(fields, ",", ""), ",".join([field_pattern] * len(names))
    )
    values = (
        fields
        if number_type == DoubleType()
        else fields.cast(f"array<{_EXACT_INTEGER_TYPE}>")
    )
    return when(
        all_plain, values.cast(f"array<{number_type.simpleString()}>")
    ).otherwise(zip_with(fields, lit(list(names)), parse_or_raise))


def has_invalid_number(fields: Column, type_names: Column) -> Column:
    """Check whether any non-null field fails to parse as its declared 'bigint' or 'double' type."""

    def is_invalid(field: Column, type_name: Column) -> Column:
        parse_failed = when(
            type_name == "bigint", parse_number(field, LongType()).isNull()
        ).when(type_name == "double", parse_number(field, DoubleType()).isNull())
        return field.isNotNull() & parse_failed

    return array_contains(zip_with(fields, type_names, is_invalid), True).eqNullSafe(
        True
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
