"""Tests for duplicate column detection."""

from epimart.operators.equal_columns import dedupe_column_values, find_equal_columns
from epimart.runtime import create_small_df

NAN = float("nan")


def table(spark, **columns):
    schema = ", ".join(f"{name} {dtype}" for name, (dtype, _) in columns.items())
    return create_small_df(
        spark, zip(*(values for _, values in columns.values()), strict=True), schema
    )


def test_numeric_columns_compare_by_value_and_never_match_strings(spark):
    df = table(
        spark,
        whole=("bigint", [1, 2, None, 0]),
        real=("double", [1.0, 2.0, NAN, -0.0]),
        swapped=("bigint", [2, 1, None, 0]),
        text=("string", ["1", "2", None, "0"]),
        text_again=("string", ["1", "2", None, "0"]),
        with_empty=("string", ["1", "2", "", "0"]),
        narrow=("int", [1, 2, None, 0]),
    )
    assert find_equal_columns(df) == {
        "real": "whole",
        "narrow": "whole",
        "text_again": "text",
    }
    assert dedupe_column_values(df).rows.columns == [
        "whole",
        "swapped",
        "text",
        "with_empty",
    ]


def test_all_missing_columns_are_equal_regardless_of_type(spark):
    df = table(spark, text=("string", [None, None]), real=("double", [NAN, None]))
    expected = [("text", 1, None, True), ("real", 2, "text", False)]
    assert dedupe_column_values(df).report.collect() == expected


def test_large_integers_compare_without_precision_loss(spark):
    df = table(
        spark,
        odd=("bigint", [2**53 + 1]),
        even=("bigint", [2**53]),
        real=("double", [2.0**53]),
        odd_again=("bigint", [2**53 + 1]),
    )
    assert find_equal_columns(df) == {"real": "even", "odd_again": "odd"}


def test_duplicate_rows_do_not_affect_column_equality(spark):
    df = table(spark, a=("int", [1, 1]), b=("int", [2, 2]), c=("int", [2, 2]))
    assert find_equal_columns(df) == {"c": "b"}


def test_duplicate_rows_need_only_two_aggregation_passes(spark, monkeypatch):
    df = spark.range(50).selectExpr("id", *(f"id + {n} AS plus_{n}" for n in range(12)))
    agg_calls, original_agg = [], type(df).agg
    monkeypatch.setattr(
        type(df), "agg", lambda *args: agg_calls.append(1) or original_agg(*args)
    )
    assert find_equal_columns(df.union(df)) == {"plus_0": "id"}
    assert len(agg_calls) == 2
