"""Read and write SQL database tables over JDBC."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epimart.functions.missing import is_text
from epimart.functions.names import quoted
from epimart.runtime import checkpoint, generate_unique_name

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# For these databases Spark leaves the new name unquoted in a rename, so it would be case-folded.
_RENAMES_UNQUOTED = ("jdbc:derby:", "jdbc:postgresql:")
# The usual ways to put a password in a URL: as a property, or as user:password@ or user/password@.
_PASSWORD_IN_URL = re.compile(
    r"(password|pwd)\s*=|(//[^/@]*:|:\w+/)[^/@]+@", re.IGNORECASE
)


class JdbcDatabase:
    """A schema in a SQL database. ``schema`` must match the stored name exactly, including case.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. This library never
    includes them or the URL in its messages. ``connections`` limits how many tasks access the
    database concurrently. ``split_by`` maps table names to a numeric partition column for parallel
    reads; other tables are read over one connection. ``text_type`` overrides the dialect's default
    SQL type for string columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        *,
        connections: int = 8,
        split_by: Mapping[str, str] | None = None,
        text_type: str | None = None,
    ) -> None:
        if _PASSWORD_IN_URL.search(url):
            raise ValueError(
                "pass the password as an option, since Spark's errors quote the URL"
            )
        self.spark = spark
        self.schema = schema
        self.split_by = dict(split_by or {})
        self.text_type = text_type
        self.options = {
            "url": url,
            "numPartitions": str(connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            **(options or {}),
        }

    def __repr__(self) -> str:
        return f"JdbcDatabase(schema={self.schema!r})"

    @cached_property
    def namespace(self) -> str:
        """The schema's Spark catalog namespace, used to list and drop tables."""
        catalog = generate_unique_name("jdbc")
        self.spark.conf.set(f"spark.sql.catalog.{catalog}", _CATALOG_CLASS)
        settings = {
            f"spark.sql.catalog.{catalog}.{k}": v for k, v in self.options.items()
        }
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            self.spark.sql(f"SHOW NAMESPACES IN {catalog}")
        finally:
            # The loaded catalog retains its options. Unset them, as session settings end up in
            # event logs.
            for key in settings:
                self.spark.conf.unset(key)
        return f"{catalog}.{quoted(self.schema)}"

    def table(self, name: str) -> "JdbcTable":
        """Return a handle to the named table, which need not exist yet."""
        return JdbcTable(self, name)

    def table_names(self) -> list[str]:
        """List the names of existing tables."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(table.tableName for table in tables)


@dataclass(frozen=True)
class JdbcTable:
    """A table in a ``JdbcDatabase``. Rows are written in batches, with one transaction per task.

    Tasks commit independently, so the input is checkpointed to the shared directory first. Bad
    input then fails before the table is modified.
    """

    database: JdbcDatabase
    name: str

    @property
    def identifier(self) -> str:
        """The fully qualified table name for use in Spark SQL."""
        return f"{self.database.namespace}.{quoted(self.name)}"

    def create(self, schema: StructType) -> None:
        """Create an empty table."""
        text_type = self.database.text_type or "string"
        column_defs = ", ".join(
            f"{quoted(f.name)} {text_type if is_text(f) else f.dataType.simpleString()}"
            for f in schema
        )
        self.database.spark.sql(f"CREATE TABLE {self.identifier} ({column_defs})")

    def read(self) -> DataFrame:
        """Read the table, using parallel connections if a partition column is configured."""
        reader = self.database.spark.read
        if partition_column := self.database.split_by.get(self.name):
            bounds = F.min(partition_column), F.max(partition_column)
            lower, upper = reader.table(self.identifier).agg(*bounds).first()
            if lower is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=int(lower),
                    upperBound=int(upper),
                )
        return reader.table(self.identifier)

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        return self._insert(checkpoint(df))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a staging table, then swap it in for this table.

        If the database rejects a row, the existing table is left unchanged.
        """
        checkpointed_df = checkpoint(df)
        staging_table = self.database.table(f"{self.name}__next")
        staging_table.drop()
        staging_table.create(df.schema)
        try:
            staging_table._insert(checkpointed_df)
        except Exception:
            staging_table.drop()
            raise
        self.drop()
        needs_quotes = self.database.options["url"].startswith(_RENAMES_UNQUOTED)
        name = f'"{self.name}"' if needs_quotes else self.name
        new_name = f"{quoted(self.database.schema)}.{quoted(name)}"
        self.database.spark.sql(
            f"ALTER TABLE {staging_table.identifier} RENAME TO {new_name}"
        )

    def drop(self) -> None:
        """Drop the table if it exists."""
        self.database.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def _insert(self, checkpointed_df: DataFrame) -> int:
        """Insert rows and verify the count, as a task retried after its commit adds duplicates."""
        n_existing = self._count()
        n_rows = checkpointed_df.count()
        checkpointed_df.writeTo(self.identifier).append()
        if (n_inserted := self._count() - n_existing) != n_rows:
            raise RuntimeError(
                f"{self.name} grew by {n_inserted} rows instead of {n_rows}; run again"
            )
        return n_rows

    def _count(self) -> int:
        """Count rows. Spark pushes the count down to the database, so no rows are transferred."""
        return self.database.spark.table(self.identifier).count()
