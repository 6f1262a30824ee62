"""Queries that read tables as streams, process all available data, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, DATASETS
from epimart.plans.staging import LOAD_NO, GrowingStagingArea
from epimart.runtime import scratch_folder
from epimart.sources.catalog import CatalogDatabase
from epimart.sources.tables import stream_table
from epimart.streaming import cases
from epimart.streaming.mart import maintain_mart
from epimart.streaming.staging import stage_lines


def stream_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered CSV lines into staging and return the case staging table."""
    staging = GrowingStagingArea(CatalogDatabase.scratch(spark, "staging"))
    lines = stream_table(spark, data_dir, "csv_lines")
    stage_lines(lines, staging, scratch_folder(spark, "stream")).awaitTermination()
    return staging.read(CASES.name).drop(LOAD_NO)


def stream_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart from streams of all three datasets and return the published table."""
    table = CatalogDatabase.scratch(spark, "reporting").table("country_mart")
    streams = {
        dataset.name: stream_table(spark, data_dir, dataset.name)
        for dataset in DATASETS
    }
    maintain_mart(streams, table, scratch_folder(spark, "stream")).awaitTermination()
    return table.read()


def stream_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly case totals per country by event time, including late-arriving reports."""
    table = CatalogDatabase.scratch(spark, "reporting").table("weekly_cases")
    reports = stream_table(spark, data_dir, CASES.name)
    cases.maintain_weekly_totals(
        reports, table, scratch_folder(spark, "stream")
    ).awaitTermination()
    return cases.weekly_totals_table(table).read()


def stream_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily report's current version from a stream with resends and withdrawals."""
    table = CatalogDatabase.scratch(spark, "reporting").table("case_versions")
    feed = stream_table(spark, data_dir, "case_updates")
    cases.maintain_current_versions(
        feed, table, scratch_folder(spark, "stream")
    ).awaitTermination()
    return cases.current_versions_table(table).read()
