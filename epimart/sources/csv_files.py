"""Read and write UTF-8 CSV files with a header row."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    posexplode,
    row_number,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from epimart.functions.csv_text import MISSING_MARKERS, infer_field_kind
from epimart.functions.names import column, quoted
from epimart.operators.conform import conform_schema
from epimart.sources.compression import compression_options

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_text(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read all CSV fields as strings, failing on records with the wrong field count.

    Columns are named from ``column_names`` or the header. Large files are split across tasks. Set
    ``multiline`` if quoted fields span lines; each file is then read by a single task.
    """
    reader = spark.read.options(
        **_DIALECT, mode="FAILFAST", multiLine=multiline, **options
    )
    if column_names is not None:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
    return reader.csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first file's raw header, including duplicate and blank column names."""
    line = spark.read.text(path).where(trim("value") != "").first()
    return next(csv.reader([line.value])) if line else [""]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position and converting missing-value markers to null.

    Without a schema, column names come from the header and an extra pass infers the types.
    """
    # Disable column pruning, or queries on a subset of columns would miss wrong field counts.
    column_names = schema.names if schema else None
    raw_df = read_csv_text(spark, path, column_names, multiline, columnPruning="false")
    return conform_schema(raw_df, schema or _infer_schema(raw_df, markers), markers)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write CSV files in the dialect that ``read_csv_text`` expects."""
    df.write.mode(mode).options(**_DIALECT, **compression_options(compression)).csv(
        path
    )


def infer_field_types(
    records: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Infer the narrowest type for each field position and count the values of each kind.

    ``records`` must have a string array column named ``fields``. Other columns are grouping keys.
    """
    group_columns = [name for name in records.columns if name != "fields"]
    kinds = records.select(
        *group_columns, posexplode("fields").alias("position", "field")
    ).select(
        *group_columns,
        (col("position") + 1).alias("field_no"),
        infer_field_kind(col("field"), markers).alias("kind"),
    )
    counts = kinds.groupBy(*group_columns, "field_no").agg(
        *(
            count_if(col("kind") == kind).alias(f"n_{kind}")
            for kind in ("missing", "integer", "decimal", "text")
        )
    )
    return counts.withColumn(
        "inferred_type",
        when(col("n_text") > 0, "string")
        .when((col("n_decimal") > 0) | (col("n_integer") == 0), "double")
        .otherwise("bigint"),
    )


def _infer_schema(raw_df: DataFrame, markers: Sequence[str]) -> StructType:
    records = raw_df.select(array(*map(column, raw_df.columns)).alias("fields"))
    types = dict(
        infer_field_types(records, markers)
        .select("field_no", "inferred_type")
        .collect()
    )
    column_defs = (
        f"{quoted(name)} {types.get(i, 'string')}"
        for i, name in enumerate(raw_df.columns, 1)
    )
    return StructType.fromDDL(", ".join(column_defs))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text lines as ``file_name`` (the full path), ``line_no`` and ``line``.

    Large files are still split into blocks: the first pass counts the lines in each block, and the
    second numbers them, offset by the line count of the preceding blocks.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    n_lines = count("*")
    line_offset = (
        F.sum(n_lines).over(Window.partitionBy("file_name").orderBy("block")) - n_lines
    )
    block_offsets = lines.groupBy("file_name", "block").agg(
        line_offset.alias("lines_before")
    )
    block_line_no = row_number().over(
        Window.partitionBy("file_name", "block").orderBy("position")
    )
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", (col("lines_before") + block_line_no).alias("line_no"), "line"
    )
