"""Common table and database interfaces for Spark catalogs and SQL databases."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from epimart.operators.joins import union_by_name
from epimart.runtime import create_small_df


class Table(Protocol):
    """A handle to a named table, which need not exist yet."""

    name: str

    def create(self, schema: StructType) -> None:
        """Create an empty table."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""

    def replace(self, df: DataFrame) -> None:
        """Replace the table's data and schema with those of ``df``.

        If computing ``df`` fails, the existing table is left unchanged.
        """

    def drop(self) -> None:
        """Drop the table if it exists."""


class Database(Protocol):
    """A set of tables."""

    spark: SparkSession

    def table(self, name: str) -> Table:
        """Return a handle to the named table."""

    def table_names(self) -> list[str]:
        """List the names of existing tables."""


def compute_table_size(name: str, df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row with ``table_name``, ``n_rows``, ``n_columns`` and any extra aggregates."""
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        *aggregates,
    )


def inventory(database: Database) -> DataFrame:
    """Return the ``compute_table_size`` result for every table in the database."""
    if names := database.table_names():
        return union_by_name(
            compute_table_size(name, database.table(name).read()) for name in names
        )
    return create_small_df(
        database.spark, [], "table_name string, n_rows bigint, n_columns int"
    )
