"""Builders for small test inputs. Columns omitted from a row default to null."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, DATASETS, Dataset
from epimart.runtime import create_small_df

LINES_SCHEMA = "file_name string, line_no bigint, dataset string, line string"
_UPDATE_COLUMNS = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    "withdrawn": "boolean",
}


def rows(columns: str, *row_values: Sequence) -> list[dict]:
    """Build a dict from each sequence of values, keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in row_values]


def _make_df(
    spark: SparkSession, types: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    rows = list(rows)
    assert all(row.keys() <= types.keys() for row in rows)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return create_small_df(
        spark, [[row.get(name) for name in types] for row in rows], schema
    )


def _get_column_types(dataset: Dataset) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in dataset.schema}


def make_dataset_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping]
) -> DataFrame:
    return _make_df(spark, _get_column_types(dataset), rows)


def make_reports(
    spark: SparkSession, **rows: Iterable[Mapping]
) -> dict[str, DataFrame]:
    return {d.name: make_dataset_df(spark, d, rows.get(d.name, [])) for d in DATASETS}


def make_updates_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return _make_df(
        spark,
        _UPDATE_COLUMNS | _get_column_types(CASES),
        ({"withdrawn": False, **r} for r in rows),
    )


def make_csv_line(dataset: Dataset, **fields: object) -> str:
    assert fields.keys() <= set(dataset.schema.names)
    return ",".join(str(fields.get(name, "")) for name in dataset.schema.names)


def make_file_lines(
    file_name: str, dataset: Dataset, records: Sequence[str]
) -> list[tuple]:
    """Build the ``LINES_SCHEMA`` rows for an input file: a header followed by the records."""
    return [
        (file_name, i, dataset.name, line)
        for i, line in enumerate(["header", *records], 1)
    ]


def values(df: DataFrame) -> list:
    """Collect a single-column DataFrame into a list of values."""
    return [value for (value,) in df.collect()]
