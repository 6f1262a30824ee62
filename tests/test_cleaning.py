"""Tests for column functions and the operators that select, rename and cast columns."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epimart.functions.aggregates import top_by
from epimart.functions.dates import parse_iso_date, week_start
from epimart.functions.hashing import row_fingerprint
from epimart.functions.names import country_key
from epimart.operators import columns
from epimart.operators.cleaning import drop_incomplete_rows, fill_missing
from epimart.operators.conform import cast_by_name, conform_schema
from epimart.operators.profile import MissingCellCounter, RowCounter
from epimart.runtime import create_small_df
from tests.builders import values
from tests.comparison import assert_same_rows

NAN = float("nan")
TARGET = StructType().add("name", "string").add("n", "long").add("x", "double")


@pytest.fixture
def gappy(spark):
    rows = [
        (None, None, None),
        ("", 2**62 + 1, NAN),
        (" ", 0, 1.5),
        ("NA", -1, 0.0),
        ("", 3, 2.0),
    ]
    return create_small_df(spark, rows, "text string, whole bigint, real double")


def test_fill_missing_replaces_only_entire_values_and_is_idempotent(gappy):
    filled_df = fill_missing(gappy)
    expected = [
        ("0", 0, 0.0),
        ("0", 2**62 + 1, 0.0),
        (" ", 0, 1.5),
        ("NA", -1, 0.0),
        ("0", 3, 2.0),
    ]
    assert_same_rows(filled_df.collect(), expected)
    assert_same_rows(fill_missing(filled_df).collect(), expected)


def test_drop_incomplete_rows_keeps_empty_strings_and_zeros(gappy):
    assert sorted(values(drop_incomplete_rows(gappy).select("whole"))) == [-1, 0, 3]


def test_counters_collect_metrics_during_write(gappy):
    missing_counter = MissingCellCounter(gappy)
    row_counter = RowCounter(missing_counter.rows)
    row_counter.rows.write.format("noop").mode("overwrite").save()
    assert row_counter.result() == 5
    assert missing_counter.result() == {"text": 1, "whole": 1, "real": 2}


def test_country_key_uses_full_case_mapping_and_preserves_whitespace(spark):
    names_df = create_small_df(
        spark, [("Curaçao",), ("Straße",), ("peru ",), (None,)], "name string"
    )
    assert values(names_df.select(country_key(col("name")))) == [
        "CURAÇAO",
        "STRASSE",
        "PERU ",
        None,
    ]


def test_country_key_is_unaffected_by_turkish_locale(spark):
    locale_class = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr"))
    try:
        assert values(spark.range(1).select(country_key(lit("Réunion")))) == ["RÉUNION"]
    finally:
        locale_class.setDefault(original_locale)


def test_parse_iso_date_requires_valid_date_in_exact_format(spark):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2021-2-3",
        "2021-02-03\n",
        "2021-02-03T00",
        "2021",
        None,
    ]
    df = create_small_df(spark, [(text,) for text in date_strings], "text string")
    assert values(df.select(parse_iso_date(col("text")))) == [
        date(2020, 2, 29),
        *[None] * 6,
    ]


def test_week_starts_on_monday_across_year_boundary(spark):
    dates_df = create_small_df(
        spark, [(date(2021, 1, 3),), (date(2021, 1, 4),)], "day date"
    )
    assert values(dates_df.select(week_start(col("day")))) == [
        date(2020, 12, 28),
        date(2021, 1, 4),
    ]


def test_top_by_skips_nulls_and_breaks_ties_by_value(spark):
    scores = [("c", 2), ("b", 2), ("a", 1), (None, 9), ("0", None)]
    df = create_small_df(spark, scores, "v string, n int")
    assert values(df.agg(top_by(col("v"), col("n")))) == ["b"]


def test_row_fingerprint_distinguishes_nulls_and_their_positions(spark):
    rows = [(1.0, None), (None, 1.0), (NAN, 1.0), (NAN, 1.0), (None, None)]
    df = create_small_df(spark, rows, "a double, b double")
    assert df.select(row_fingerprint(["a", "b"])).distinct().count() == 4


def test_round_floats_rounds_half_to_even_in_binary(spark):
    inputs = [0.125, 0.375, 2.675, 1.015, 0.545, 1.005, None, NAN]
    df = create_small_df(spark, [(value, 7) for value in inputs], "`a.b` double, n int")
    *rounded, last = values(columns.round_floats(df).select("`a.b`"))
    assert rounded == [0.12, 0.38, 2.68, 1.01, 0.55, 1.0, None]
    assert math.isnan(last)


def test_move_floats_last_preserves_relative_order(spark):
    df = create_small_df(spark, [], "z double, y string, x float, w decimal(5,2)")
    assert columns.move_floats_last(df).columns == ["y", "w", "z", "x"]


def test_dedupe_column_names_keeps_first_occurrence(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a, 4 AS c0")
    assert columns.dedupe_column_names(df).first().asDict() == {"a": 1, "b": 2, "c0": 4}


def test_project_fails_on_missing_column(gappy):
    with pytest.raises(AnalysisException):
        columns.project(gappy, ["text", "absent"])


def test_conform_schema_resolves_columns_by_position_and_preserves_precision(spark):
    rows = [
        ("a", "12.0", 1),
        ("NA", "-2.5", None),
        (" ", "9223372036854775807", 3),
        ("", "", 4),
    ]
    df = create_small_df(spark, rows, "x string, name string, n int")
    expected = [
        ("a", 12, 1.0),
        (None, -3, None),
        (" ", 2**63 - 1, 3.0),
        (None, None, 4.0),
    ]
    assert_same_rows(conform_schema(df, TARGET).collect(), expected)


@pytest.mark.parametrize(
    "field", ["abc", "1,204", "9223372036854775808", "1e999999999", " 1"]
)
def test_conform_schema_fails_on_invalid_number(spark, field):
    df = create_small_df(spark, [("a", field, "1")], "p string, q string, r string")
    with pytest.raises(SparkRuntimeException, match="as a number in column n"):
        conform_schema(df, TARGET).collect()


def test_conform_schema_fails_on_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="expected 3 columns but found 1"):
        conform_schema(spark.range(1), TARGET)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_by_name_fails_on_overflow_regardless_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    target_schema = StructType.fromDDL("name string, x decimal(4,2)")

    def cast_to_target(value):
        df = create_small_df(spark, [(value, "a")], "x double, name string")
        return cast_by_name(df, target_schema)

    assert tuple(cast_to_target(1.5).first()) == ("a", Decimal("1.50"))
    assert tuple(cast_to_target(None).first()) == ("a", None)
    for value in (100.0, NAN, float("inf")):
        with pytest.raises(SparkRuntimeException, match="does not fit column x"):
            cast_to_target(value).collect()
