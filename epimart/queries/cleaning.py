"""Queries that each demonstrate one cleaning step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.functions.names import country_key
from epimart.operators import cleaning, columns
from epimart.sources.tables import read_dataset


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or empty values in the vaccination reports with zero."""
    return cleaning.fill_missing(read_dataset(spark, data_dir, VACCINATIONS))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccination reports that have no missing values."""
    return cleaning.drop_incomplete_rows(read_dataset(spark, data_dir, VACCINATIONS))


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the case reports' name column to the shared join key ``country`` and move it first."""
    return columns.rename_key(
        read_dataset(spark, data_dir, CASES), CASES.name_column, "country"
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the country names in the case reports to upper case."""
    join_key = country_key(col(CASES.name_column))
    return read_dataset(spark, data_dir, CASES).withColumn(CASES.name_column, join_key)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the vaccination reports' floating-point columns to the end."""
    return columns.move_floats_last(read_dataset(spark, data_dir, VACCINATIONS))


def round_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the indicator reports' floating-point columns and move them to the end."""
    return columns.round_floats(
        columns.move_floats_last(read_dataset(spark, data_dir, INDICATORS))
    )
