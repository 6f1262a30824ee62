"""Column expressions for serializing, parsing and validating JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    left,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from epimart.functions.missing import null_if_missing

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_document(schema: StructType) -> Column:
    """Serialize the row as a flat JSON object, writing null and NaN values as explicit nulls."""
    row = struct(*(null_if_missing(field).alias(field.name) for field in schema))
    return to_json(row, {"ignoreNullFields": "false"})


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON, without the extensions that Spark accepts by default."""
    return from_json(text, schema, _STANDARD_JSON)


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object with no trailing content."""
    # Spark ignores trailing content, so wrap the text in an array followed by a sentinel element.
    # The sentinel contains the text's own hash, which prevents the text from spoofing it.
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(',{"marker":"'), sentinel, lit('"}]'))
    is_sentinel = transform(
        parse_json(wrapped, "array<struct<marker: string>>"),
        lambda element: when(element.isNotNull(), element.marker.eqNullSafe(sentinel)),
    )
    return is_sentinel.eqNullSafe(lit([False, True]))


def field_kinds(text: Column) -> Column:
    """Map each top-level field of a JSON object to 'null', 'number', 'text' or 'other'.

    Values are read as raw JSON, so nested content cannot fail the parse. String values are first
    replaced with empty strings to distinguish them from other types.
    """
    string_body = r'(?:[^"\\]++|\\.)*+'
    masked_json = regexp_replace(
        text, rf'"(?:({string_body})(?="\s*+:)|{string_body})"', '"$1"'
    )

    def classify_value(_: Column, value: Column) -> Column:
        is_other = left(value, lit(1)).isin("{", "[", "t", "f")
        null_or_text = when(value.isNull(), "null").when(value == "", "text")
        return null_or_text.when(is_other, "other").otherwise("number")

    return transform_values(
        parse_json(masked_json, "map<string, string>"), classify_value
    )


def json_kind(value: Column) -> Column:
    """Classify a JSON value stored as a variant as 'null', 'number', 'text' or 'other'."""
    kind_by_type = {
        "VOID": "null",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "text",
    }
    lookup = map_from_arrays(lit(list(kind_by_type)), lit(list(kind_by_type.values())))
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return coalesce(try_element_at(lookup, type_name), lit("other"))
