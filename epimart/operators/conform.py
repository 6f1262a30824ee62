"""Schema enforcement. Invalid values raise an error instead of silently becoming null."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from epimart.functions.csv_text import (
    MISSING_MARKERS,
    read_numbers,
    nullify_marker,
    nullify_markers,
)
from epimart.functions.names import sql_string_literal, quoted
from epimart.operators.columns import project

# Maps each supported numeric type to the temporary array column holding its parsed values.
_NUMERIC_ARRAY_COLUMNS = {LongType(): "_bigints", DoubleType(): "_doubles"}
# For strings of these characters, a cast is equivalent to ``read_numbers``, unless the string is
# long enough to overflow a double to infinity.
_CASTABLE_CHARACTERS = {LongType(): "-0123456789", DoubleType(): "-0123456789."}
_MAX_CASTABLE_LENGTH = 300


def conform_schema(
    rows: DataFrame, schema: StructType, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Match columns to the schema by position and convert them to its types.

    A column count mismatch fails immediately. Values are parsed as in ``parse_fields``, with a
    direct cast as the fast path when all of a row's values of a numeric type are safe to cast.
    """
    if len(rows.columns) != len(schema):
        raise ValueError(
            f"expected {len(schema)} columns but found {len(rows.columns)}"
        )
    _check_types(schema)
    aliases = {name: f"_{position}" for position, name in enumerate(schema.names)}
    raw = rows.toDF(*aliases.values()).selectExpr(
        *(f"string({c}) AS {c}" for c in aliases.values())
    )
    string_cols = [
        aliases[field.name] for field in schema if field.dataType == StringType()
    ]
    exprs = dict(aliases)
    converted = {c: nullify_marker(col(c), markers) for c in string_cols}
    for numeric_type, array_col in _NUMERIC_ARRAY_COLUMNS.items():
        if names := [field.name for field in schema if field.dataType == numeric_type]:
            numeric_cols = [aliases[name] for name in names]
            fields = nullify_markers(array(*numeric_cols), markers)
            is_castable = _all_castable(
                numeric_cols, _CASTABLE_CHARACTERS[numeric_type], markers
            )
            converted[array_col] = when(
                ~is_castable, read_numbers(fields, names, numeric_type)
            )
            for position, name in enumerate(names):
                cast_expr = _cast_or_fail(
                    aliases[name], name, numeric_type.simpleString()
                )
                exprs[name] = (
                    f"if({array_col} IS NULL, {cast_expr}, get({array_col}, {position}))"
                )
    return raw.withColumns(converted).selectExpr(*_alias_expressions(exprs))


def parse_fields(
    rows: DataFrame, schema: StructType, markers: Sequence[str]
) -> DataFrame:
    """Replace the ``fields`` string array with the schema's string, bigint and double columns.

    Missing-value markers become null, and fractions in bigint columns round half away from zero.
    An invalid or out-of-range number fails the job.
    """
    _check_types(schema)
    exprs = {
        name: f"get(fields, {position})" for position, name in enumerate(schema.names)
    }
    converted = {}
    for numeric_type, array_col in _NUMERIC_ARRAY_COLUMNS.items():
        if names := [field.name for field in schema if field.dataType == numeric_type]:
            fields = F.expr(f"array({', '.join(exprs[name] for name in names)})")
            converted[array_col] = read_numbers(fields, names, numeric_type)
            exprs |= {
                name: f"get({array_col}, {position})"
                for position, name in enumerate(names)
            }
    passthrough_cols = [quoted(name) for name in rows.columns if name != "fields"]
    return (
        rows.withColumn("fields", nullify_markers(col("fields"), markers))
        .withColumns(converted)
        .selectExpr(*passthrough_cols, *_alias_expressions(exprs))
    )


def cast_by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to the schema by name and cast them to its types.

    A value that cannot be cast fails the job, even when ANSI mode is disabled.
    """
    source_types = {
        field.name: field.dataType for field in project(rows, schema.names).schema
    }
    cast_groups = defaultdict(list)
    for field in schema:
        if source_types[field.name] != field.dataType:
            cast_groups[source_types[field.name], field.dataType].append(field.name)

    # Batch columns that need the same cast into one array to keep the query plan small.
    exprs = {name: quoted(name) for name in schema.names}
    converted = {}
    for group_index, ((_, dtype), names) in enumerate(cast_groups.items()):
        array_col = f"_cast_{group_index}"
        values = array(*map(quoted, names))
        converted[array_col] = zip_with(
            values, lit(names), _checked_cast(dtype.simpleString())
        )
        exprs |= {
            name: f"get({array_col}, {position})" for position, name in enumerate(names)
        }
    return rows.withColumns(converted).selectExpr(*_alias_expressions(exprs))


def _check_types(schema: StructType) -> None:
    if unsupported := [
        f.simpleString()
        for f in schema
        if f.dataType not in (StringType(), *_NUMERIC_ARRAY_COLUMNS)
    ]:
        raise ValueError(
            f"columns must be string, bigint or double, unlike {unsupported}"
        )


def _all_castable(
    columns: Sequence[str], allowed_chars: str, markers: Sequence[str]
) -> Column:
    """Check that all values are short enough, use only ``allowed_chars`` and cannot be markers."""
    if any(marker and set(marker) <= set(allowed_chars) for marker in markers):
        return lit(False)
    max_length = F.expr(
        f"greatest(0, {', '.join(f'octet_length({c})' for c in columns)})"
    )
    has_only_allowed_chars = concat_ws("", *columns).rlike(rf"\A[{allowed_chars}]*\z")
    return (max_length <= _MAX_CASTABLE_LENGTH) & has_only_allowed_chars


def _cast_or_fail(expr: str, name: str, type_name: str) -> str:
    prefix = sql_string_literal("cannot read '")
    suffix = sql_string_literal(f"' as a number in column {name}")
    error_expr = (
        f"if({expr} != '', raise_error(concat({prefix}, {expr}, {suffix})), NULL)"
    )
    return f"coalesce(try_cast({expr} AS {type_name}), {error_expr})"


def _checked_cast(type_name: str) -> Callable[[Column, Column], Column]:
    def cast(value: Column, name: Column) -> Column:
        message = format_string(
            f"%s does not fit column %s of type {type_name}", value, name
        )
        error_expr = when(value.isNotNull(), raise_error(message))
        return coalesce(value.try_cast(type_name), error_expr)

    return cast


def _alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
