"""Tests for parsing CSV files and raw delivery lines. Malformed records are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error, spark_partition_id
from pyspark.sql.types import StructType

from epimart.datasets import CASES, VACCINATIONS
from epimart.functions.csv_text import split_fields
from epimart.operators import conform
from epimart.runtime import create_small_df
from epimart.sources.csv_files import read_csv, read_lines
from epimart.sources.deliveries import Delivery
from tests.builders import LINES_SCHEMA, make_csv_line, make_file_lines, values
from tests.comparison import assert_same_rows

SCHEMA = StructType().add("name", "string").add("n", "long").add("x", "double")


def write(directory, text):
    path = directory / "reports.csv"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé'), min_size=2, max_size=6), min_size=1, max_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_small_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert values(lines_df.select(split_fields(col("line")))) == records


def test_split_fields_handles_very_long_quoted_field(spark):
    lines_df = create_small_df(
        spark, [('a,"' + 'x,""' * 50_000 + '",',)], "line string"
    )
    assert values(lines_df.select(split_fields(col("line")))) == [
        ["a", 'x,"' * 50_000, ""]
    ]


def test_read_csv_resolves_columns_by_position_ignoring_header(spark, tmp_path):
    lines = ["﻿X,Name,N", '"a ""b"", c",17.0,NaN', "NA,2.5,1e-2", '" é\nx",,', ""]
    path = write(tmp_path, "\r\n".join(lines))
    expected = [('a "b", c', 17, None), (None, 3, 0.01), (" é\nx", None, None)]
    assert_same_rows(read_csv(spark, path, SCHEMA, multiline=True).collect(), expected)


def test_plain_numbers_skip_per_field_parsing(spark, tmp_path, monkeypatch):
    def fail_if_evaluated(fields, names, number_type):
        return raise_error("examined").cast(f"array<{number_type.simpleString()}>")

    monkeypatch.setattr(conform, "read_numbers", fail_if_evaluated)
    path = write(tmp_path, f"a,b,c\nNA,-007,.5\nPeru,{2**63 - 1},-3.\n,,\n")
    expected = [(None, -7, 0.5), ("Peru", 2**63 - 1, -3.0), (None, None, None)]
    assert read_csv(spark, path, SCHEMA).collect() == expected


@pytest.mark.parametrize(
    "numbers",
    [
        "-,1",
        "1-2,1",
        f"{2**63},1",
        " 1,1",
        "1,.",
        "1,1.2.3",
        "1,1d",
        "1,Inf",
        "1," + "9" * 309,
    ],
    ids=lambda numbers: numbers[:22],
)
def test_read_csv_fails_on_invalid_number(spark, tmp_path, numbers):
    with pytest.raises(Exception, match="cannot read '.+' as a number in column [nx]"):
        read_csv(spark, write(tmp_path, f"a,b,c\nPeru,{numbers}\n"), SCHEMA).collect()


def test_null_markers_can_be_overridden(spark, tmp_path):
    path = write(tmp_path, "a,b,c\nNA,-999,?\n")
    assert read_csv(spark, path, SCHEMA, markers=["-999", "?"]).collect() == [
        ("NA", None, None)
    ]


def test_types_are_inferred_without_schema(spark, tmp_path):
    df = read_csv(
        spark, write(tmp_path, "iso.code,n,x,unused\nAB,1,1,NA\n12,NA,2.5,\n")
    )
    assert (
        df.schema.simpleString()
        == "struct<iso.code:string,n:bigint,x:double,unused:double>"
    )
    assert df.collect() == [("AB", 1, 1.0, None), ("12", None, 2.5, None)]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["a,1", "a,1,2,3"])
def test_read_csv_fails_on_field_count_mismatch(spark, tmp_path, record, multiline):
    path = write(tmp_path, f"a,b,c\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, path, SCHEMA, multiline=multiline).select("name").collect()


@pytest.mark.parametrize(("name", "is_split"), [('a "b"', True), ("two\nlines", False)])
def test_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, configure, name, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    records = [(name, i, 0.5) for i in range(200)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([SCHEMA.names, *records])
    df = read_csv(
        spark, write(tmp_path, buffer.getvalue()), SCHEMA, multiline=not is_split
    )
    assert_same_rows(df.collect(), records)
    assert (df.select(spark_partition_id()).distinct().count() > 1) == is_split


def test_file_with_unmatched_quote_is_splittable_without_extra_scan(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    path = write(tmp_path, "a,b,c\n" + "plain,1,2\n" * 200 + '5" x,1,2\n')
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", path)
    df = read_csv(spark, path, SCHEMA)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(path)
    assert df.select(spark_partition_id()).distinct().count() > 1
    assert set(values(df.select("name"))) == {"plain", '5" x'}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 301)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    numbered_rows = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, i, line)
        for name in ("a.csv", "b.csv")
        for i, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        [(row.file_name[-5:], row.line_no, row.line) for row in numbered_rows], expected
    )


def make_delivery(spark, dataset, records, **options):
    lines_df = create_small_df(
        spark, make_file_lines("f.csv", dataset, records), LINES_SCHEMA
    )
    return Delivery(lines_df, **options)


def test_integer_fields_are_rounded_without_precision_loss(spark):
    expected = {
        "0.5": 1,
        "-0.5": -1,
        "2.4999999999999999999999": 2,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 50 + "7": 7,
        "0e99": 0,
        "1e-999999999": 0,
    }
    records = [
        make_csv_line(CASES, country_name=field, dailyconfirmed=field)
        for field in expected
    ]
    valid_df = make_delivery(spark, CASES, records).sound_records(CASES)
    assert dict(valid_df.select("country_name", "dailyconfirmed").collect()) == expected


def test_invalid_records_include_file_line_number_and_reason(spark):
    valid_line = make_csv_line(CASES, country_name="Peru")
    overflow_line = make_csv_line(CASES, dailyconfirmed="9223372036854775807.5")
    delivery = make_delivery(spark, CASES, [valid_line, "", overflow_line, "a,b"])
    assert_same_rows(
        delivery.unsound_records().collect(),
        [
            ("f.csv", 4, "cases", "bad_number", overflow_line),
            ("f.csv", 5, "cases", "wrong_width", "a,b"),
        ],
    )
    assert delivery.validation_report().collect() == [
        ("f.csv", "cases", 1, 3, 1, 1, 1, 4)
    ]
    assert delivery.sound_records(CASES).where("dailyconfirmed IS NULL").count() == 1


def test_delivery_without_null_markers_preserves_na_country_code(spark):
    delivery = make_delivery(spark, VACCINATIONS, ["Namibia,NA,"], markers=[])
    record = delivery.text_records(VACCINATIONS).first()
    assert (record.n_fields, record.iso_code, record.date, record.vaccines) == (
        3,
        "NA",
        None,
        None,
    )
