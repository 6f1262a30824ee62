"""Staging areas: databases that hold the cleaned reports in typed tables.

A staging area owns its database. A reset drops every table in it and affects no other database.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit
from pyspark.sql.types import StructType

from epimart.datasets import DATASETS, Dataset, Reports
from epimart.operators.cleaning import fill_missing
from epimart.operators.joins import lookup_join
from epimart.plans.mart import build_mart
from epimart.runtime import checkpoint, run_concurrently, tuned_for_wide_rows
from epimart.sources.catalog import CatalogDatabase
from epimart.sources.database import Database
from epimart.sources.deliveries import Delivery

log = logging.getLogger(__name__)

LOAD_NO = "load_no"
QUARANTINE = "quarantine"
STAGED_FILES = "staged_files"


class StagingArea:
    """One table per dataset, with exactly that dataset's columns, reloaded by every refresh."""

    def __init__(self, database: Database) -> None:
        self.database = database

    def reset(self) -> None:
        """Drop all tables, including stale ones, and create the three empty typed tables."""
        _drop_tables(self.database)
        for dataset in DATASETS:
            self.database.table(dataset.name).create(self.schema(dataset))

    def schema(self, dataset: Dataset) -> StructType:
        """Return the schema of a dataset's staging table."""
        return dataset.schema

    def load(self, reports: Reports) -> dict[str, int]:
        """Append each dataset to its table, and return the number of rows written to each."""
        append_tasks = [
            partial(self.database.table(name).append, reports[name]) for name in reports
        ]
        with tuned_for_wide_rows(self.database.spark):
            row_counts = dict(
                zip(
                    reports,
                    run_concurrently(self.database.spark, append_tasks),
                    strict=True,
                )
            )
        log.info("staged rows: %s", row_counts)
        return row_counts

    def reload(self, reports: Reports) -> dict[str, int]:
        """Reset the staging area and load the reports, filling missing values with zero."""
        self.reset()
        return self.load({name: fill_missing(df) for name, df in reports.items()})

    def read(self) -> dict[str, DataFrame]:
        """Read each staging table in full."""
        return {
            dataset.name: self.database.table(dataset.name).read()
            for dataset in DATASETS
        }

    def mart(self) -> DataFrame:
        """Build the mart from the staging tables."""
        return build_mart(self.read())


class GrowingStagingArea:
    """Staging tables populated by numbered incremental loads, each applied exactly once.

    Rows record their source ``file_name`` and ``line_no``. In addition to the three datasets,
    there is a quarantine table for invalid records and a table of staged files.

    Every table is partitioned by ``load_no``. A load overwrites the partitions for the next load
    number, then commits by recording that number in the catalog. Readers see only committed
    loads, and any partial output from a failed load is overwritten by the next one.
    """

    def __init__(self, database: CatalogDatabase) -> None:
        self.database = database
        self._ledger = database.table(STAGED_FILES)
        lineage_ddl = "file_name string, line_no bigint"
        self._columns = {
            **{
                dataset.name: f"{lineage_ddl}, {dataset.schema.toDDL()}"
                for dataset in DATASETS
            },
            QUARANTINE: f"{lineage_ddl}, dataset string, reason string, line string",
            STAGED_FILES: "file_name string",
        }

    def create(self) -> None:
        """Create any staging tables that don't exist yet."""
        for name, columns_ddl in self._columns.items():
            schema = StructType.fromDDL(f"{columns_ddl}, {LOAD_NO} int")
            self.database.table(name).ensure(schema, partition_by=[LOAD_NO])

    def reset(self) -> None:
        """Drop all tables and recreate the staging area with no loads."""
        # Drop the commit metadata first, so an interrupted reset leaves no committed loads.
        self._ledger.drop()
        _drop_tables(self.database)
        self.create()

    def mark(self, name: str) -> int | None:
        """Return a recorded progress marker, such as a stream's last batch ID."""
        return self._ledger.mark(name)

    def record(self, markers: Mapping[str, int]) -> None:
        """Record progress markers atomically."""
        self._ledger.record(markers)

    def last_load(self) -> int:
        """Return the last committed load number, or 0 if there is none."""
        return self.mark("last_load") or 0

    def read(self, table_name: str, after_load: int = 0) -> DataFrame:
        """Read a table's rows from the loads committed after ``after_load``."""
        in_load_range = col(LOAD_NO).between(after_load + 1, self.last_load())
        return self.database.table(table_name).read().where(in_load_range)

    def add_reports(self, reports: Reports) -> None:
        """Stage typed reports that have no source file, such as a historical backfill."""
        null_lineage = {"file_name": lit(None), "line_no": lit(None)}
        self._add(
            {
                name: fill_missing(reports[name]).withColumns(null_lineage)
                for name in reports
            }
        )

    def add_files(self, lines: DataFrame) -> None:
        """Stage the delivered files that are not staged yet. ``lines`` must hold whole files."""
        files = checkpoint(
            _get_file_names(lines).join(self.read(STAGED_FILES), "file_name", "left")
        )
        is_new = col(LOAD_NO).isNull()
        any_new, all_new = files.agg(bool_or(is_new), bool_and(is_new)).first()
        if not any_new:
            return
        new_files = files.where(is_new).select("file_name")
        if not all_new:
            # Checkpoint the filtered lines so the join isn't recomputed for every table.
            lines = checkpoint(
                lookup_join(lines, new_files, ["file_name"], "left_semi")
            )
        self._add({**_split_records_by_table(lines), STAGED_FILES: new_files})

    def add_lines(self, lines: DataFrame, markers: Mapping[str, int]) -> None:
        """Stage lines even if their file is already staged. Commit ``markers`` with the load."""
        self._add(
            {**_split_records_by_table(lines), STAGED_FILES: _get_file_names(lines)},
            markers,
        )

    def _add(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        markers: Mapping[str, int] | None = None,
    ) -> None:
        spark = self.database.spark
        load_no = self.last_load() + 1

        def overwrite_partition(name: str) -> None:
            table = self.database.table(name)
            if name in dfs_by_table:
                table.write_partition(dfs_by_table[name], LOAD_NO, load_no)
            else:
                table.drop_partitions([{LOAD_NO: load_no}])

        run_concurrently(
            spark, [partial(overwrite_partition, name) for name in self._columns]
        )
        self.record({"last_load": load_no, **(markers or {})})
        log.info("committed load %d to %s", load_no, self.database.name)


def _split_records_by_table(lines: DataFrame) -> dict[str, DataFrame]:
    """Split lines into zero-filled valid records per dataset and invalid records to quarantine."""
    delivery = Delivery(lines)
    valid_dfs = {
        d.name: fill_missing(delivery.sound_records(d), d.schema.names)
        for d in DATASETS
    }
    return {**valid_dfs, QUARANTINE: delivery.unsound_records()}


def _get_file_names(lines: DataFrame) -> DataFrame:
    return lines.select("file_name").distinct()


def _drop_tables(database: Database) -> None:
    for name in database.table_names():
        database.table(name).drop()
