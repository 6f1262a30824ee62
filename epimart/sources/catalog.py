"""Parquet tables managed by the Spark catalog."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart.functions.names import sql_string_literal, quoted
from epimart.operators.columns import project
from epimart.operators.profile import RowCounter
from epimart.runtime import get_shared_dir, generate_unique_name

_REPLACEMENT_SUFFIX = "__next"
_PROPERTY_PREFIX = "epimart."


class CatalogDatabase:
    """A database in the session catalog, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "CatalogDatabase":
        """Create an empty, uniquely named database in the shared directory."""
        name = generate_unique_name(prefix)
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def table(self, name: str) -> "CatalogTable":
        """Return a handle to the named table, which need not exist yet."""
        return CatalogTable(self, name)

    def table_names(self) -> list[str]:
        """List the names of existing tables, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)


@dataclass(frozen=True)
class CatalogTable:
    """A table in a ``CatalogDatabase``. Only one job at a time may write to it."""

    database: CatalogDatabase
    name: str

    @property
    def spark(self) -> SparkSession:
        """The session whose catalog holds the table."""
        return self.database.spark

    @property
    def identifier(self) -> str:
        """The qualified name, quoted for SQL."""
        return f"{quoted(self.database.name)}.{quoted(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({schema.toDDL()}) USING parquet {partition_clause}"
        )

    def ensure(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Recover any interrupted ``replace``, then create the table if it does not exist."""
        self.recover()
        if not self.exists():
            self.create(schema.toNullable(), partition_by)

    def define_view(self, query: str) -> None:
        """Define a view over ``query``, replacing any table or view with this name."""
        if self._is_view():
            self.spark.sql(f"ALTER VIEW {self.identifier} AS {query}")
        else:
            self.drop()
            self.spark.sql(f"CREATE VIEW {self.identifier} AS {query}")

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        # Another session, such as a streaming query's, may have changed the table's files.
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        counter = RowCounter(project(df, self.read().columns))
        counter.rows.write.insertInto(self.identifier)
        return counter.result()

    def write_partition(self, df: DataFrame, column: str, value: int) -> None:
        """Overwrite a single partition with ``df``, so that retries are idempotent."""
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.identifier} PARTITION ({quoted(column)} = {value:d}) "
            "BY NAME SELECT * FROM {rows}",
            rows=df,
        )

    def partitions(self) -> list[dict[str, int]]:
        """List each partition's column values. Only integer partition columns are supported."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return [
            {k: int(v) for k, v in re.findall(r"(\w+)=(-?\d+)", name)}
            for (name,) in rows
        ]

    def drop_partitions(self, partitions: Sequence[Mapping[str, int]]) -> None:
        """Drop the given partitions if they exist."""
        specs = (
            ", ".join(f"{quoted(k)} = {v:d}" for k, v in p.items()) for p in partitions
        )
        if partition_clauses := ", ".join(f"PARTITION ({spec})" for spec in specs):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {partition_clauses}"
            )

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a staging table, then swap it in for this table.

        A failed write leaves the existing table unchanged, and ``df`` may be derived from it.
        """
        self.recover()
        staging_table = self.database.table(
            generate_unique_name(self.name + _REPLACEMENT_SUFFIX)
        )
        df.write.saveAsTable(staging_table.identifier, format="parquet")
        self._hand_over_to(staging_table)

    def recover(self) -> None:
        """Complete a ``replace`` that was interrupted after its staging table was fully written."""
        for name in self.database.table_names():
            if re.fullmatch(
                rf"{re.escape(self.name)}{_REPLACEMENT_SUFFIX}_[0-9a-f]+",
                name,
                re.IGNORECASE,
            ):
                self._hand_over_to(self.database.table(name))

    def mark(self, name: str) -> int | None:
        """Return an integer table property, such as the last processed load, or None if unset."""
        return self.marks().get(name)

    def marks(self) -> dict[str, int]:
        """Return all integer table properties set by ``record``."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        return {
            k.removeprefix(_PROPERTY_PREFIX): int(v)
            for k, v in properties
            if k.startswith(_PROPERTY_PREFIX)
        }

    def record(self, properties: Mapping[str, int]) -> None:
        """Set integer table properties in a single atomic catalog update."""
        pairs = ", ".join(
            f"{sql_string_literal(_PROPERTY_PREFIX + k)} = '{v:d}'"
            for k, v in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {self.identifier} SET TBLPROPERTIES ({pairs})")

    def drop(self) -> None:
        """Drop the table if it exists."""
        # Recover first so a staging table left by an interrupted run can't restore the table later.
        self.recover()
        self._vacate()

    def _hand_over_to(self, staging_table: "CatalogTable") -> None:
        self._vacate()
        self.spark.sql(
            f"ALTER TABLE {staging_table.identifier} RENAME TO {self.identifier}"
        )

    def _vacate(self) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if self._is_view() else 'TABLE'} IF EXISTS {self.identifier}"
        )

    def _is_view(self) -> bool:
        return (
            self.exists()
            and self.spark.catalog.getTable(self.identifier).tableType == "VIEW"
        )
