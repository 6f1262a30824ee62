"""Queries that load staging tables, publish the mart or merge updates, and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, INDICATORS
from epimart.plans.case_updates import CaseTable
from epimart.plans.corrections import CorrectedMart
from epimart.plans.history import ReportHistory
from epimart.plans.incremental import IncrementalMart
from epimart.plans.mart import build_mart, publish_mart
from epimart.plans.refresh import refresh_from_dump, refresh_from_lines
from epimart.plans.staging import QUARANTINE, GrowingStagingArea, StagingArea
from epimart.runtime import create_small_df
from epimart.sources.catalog import CatalogDatabase
from epimart.sources.database import inventory
from epimart.sources.tables import read_dataset, read_reports, read_table


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage all three datasets, and return the indicators staging table."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    staging.reload(read_reports(spark, data_dir))
    return staging.read()[INDICATORS.name]


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the case reports, and return the full staging table."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    staging.reload({CASES.name: read_dataset(spark, data_dir, CASES)})
    return staging.read()[CASES.name]


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each staging table, collected during the write."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    row_counts = staging.reload(read_reports(spark, data_dir))
    return create_small_df(
        spark, row_counts.items(), "table_name string, n_rows bigint"
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging area and list its tables with their row and column counts."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    staging.reload(read_reports(spark, data_dir))
    return inventory(staging.database)


def scan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart and read it back with its published schema."""
    mart = CatalogDatabase.scratch(spark, "reporting").table("country_mart")
    publish_mart(build_mart(read_reports(spark, data_dir)), mart)
    return mart.read()


def refresh_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from the document store dump and return the published table."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    mart = CatalogDatabase.scratch(spark, "reporting").table("country_mart")
    refresh_from_dump(read_table(spark, data_dir, "stored_docs"), staging, mart)
    return mart.read()


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the mart using only the delivered files, quarantining bad records."""
    staging = StagingArea(CatalogDatabase.scratch(spark, "staging"))
    reporting = CatalogDatabase.scratch(spark, "reporting")
    mart = reporting.table("country_mart")
    quarantine = reporting.table(QUARANTINE)
    refresh_from_lines(
        read_table(spark, data_dir, "csv_lines"), staging, mart, quarantine
    )
    return mart.read()


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to the staged reports and return the updated mart."""
    mart = IncrementalMart(
        GrowingStagingArea(CatalogDatabase.scratch(spark, "staging")),
        CatalogDatabase.scratch(spark, "reporting").table("country_mart"),
    )
    mart.start(read_reports(spark, data_dir))
    mart.append(read_table(spark, data_dir, "csv_lines"))
    return mart.table.read()


def upsert_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the case table and return the result."""
    cases = CaseTable(CatalogDatabase.scratch(spark, "reporting").table(CASES.name))
    cases.store(read_dataset(spark, data_dir, CASES))
    cases.merge(read_table(spark, data_dir, "case_updates"))
    return cases.table.read()


def publish_case_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the case update feed through staging and return the corrected mart."""
    mart = CorrectedMart(
        CatalogDatabase.scratch(spark, "staging"),
        CatalogDatabase.scratch(spark, "reporting").table("country_mart"),
    )
    mart.start(read_reports(spark, data_dir))
    mart.apply(read_table(spark, data_dir, "case_updates"))
    return mart.table.read()


def case_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each case report with its validity interval (SCD Type 2)."""
    history = ReportHistory(
        CatalogDatabase.scratch(spark, "reporting").table("case_history")
    )
    history.start(read_dataset(spark, data_dir, CASES))
    history.add(read_table(spark, data_dir, "case_updates"))
    return history.table.read()
