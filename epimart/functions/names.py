"""Helpers for building country join keys and referencing columns by exact name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, collate, trim, upper, when


def country_key(name: Column) -> Column:
    """Uppercase a name by Unicode rules, keeping spaces and accents. Aliases are not resolved."""
    # With the default collation, ``upper`` depends on the JVM locale (e.g. Turkish yields different
    # keys). UNICODE is locale-independent; UTF8_BINARY then restores bytewise comparison.
    return collate(upper(collate(name, "UNICODE")), "UTF8_BINARY")


def trimmed_key(text: Column) -> Column:
    """Trim and uppercase a name or code, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", country_key(trimmed))


def quoted(name: str) -> str:
    """Quote an identifier so that dots and spaces are not parsed as SQL syntax."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))
