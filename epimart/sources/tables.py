"""Readers for tables stored as ``<name>.parquet`` files or directories under a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from epimart.datasets import CASES, DATASETS, Dataset
from epimart.sources.world_map import FEATURE_COLUMNS

# Explicit schemas avoid a schema inference job and let a stream start on an empty directory.
SCHEMAS: dict[str, StructType | str] = {
    **{dataset.name: dataset.schema for dataset in DATASETS},
    "countries": FEATURE_COLUMNS,
    "csv_lines": "file_name string, line_no bigint, dataset string, line string",
    "stored_docs": "doc_id string, dataset string, body string",
    "case_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("received_at", TimestampNTZType()),
            StructField("withdrawn", BooleanType()),
            *CASES.schema,
        ]
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the reports for one dataset."""
    return read_table(spark, data_dir, dataset.name)


def read_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the reports for all three datasets, keyed by dataset name."""
    return {
        dataset.name: read_dataset(spark, data_dir, dataset) for dataset in DATASETS
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 1024**4
) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, which limits the work lost
    to an interruption. The default yields roughly 8,000 tasks per batch.
    """
    # A streaming source needs a directory or a glob. The braces turn a single file into a glob.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
