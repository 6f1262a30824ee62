"""Data quality queries for column values, the update feed, country names and time series."""

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS
from epimart.plans import legacy
from epimart.quality import cells, documents, feed, names, series
from epimart.sources.documents import read_collection
from epimart.sources.tables import read_dataset, read_reports, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column before and after zero-filling."""
    return cells.profile_missing_values(read_reports(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column."""
    return cells.profile_distinct_values(read_reports(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mart's averages with and without zero-filling missing values."""
    return cells.compute_fill_bias(read_reports(spark, data_dir))


def staging_type_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that narrow legacy staging types would truncate, round or clamp."""
    return legacy.profile_type_loss(read_reports(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's country name spellings with their normalized join keys."""
    return names.count_spellings(read_reports(spark, data_dir))


def countries_lost_in_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries dropped by the mart join, with their report counts."""
    return names.find_unmatched_countries(read_reports(spark, data_dir))


def near_match_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match among the indicator countries for each unmatched name."""
    return names.suggest_matches(read_reports(spark, data_dir))


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country names that are linked by shared country codes."""
    return names.build_identity_groups(read_reports(spark, data_dir))


def repeated_country_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-days with multiple reports, distinguishing duplicates from conflicts."""
    return series.find_duplicate_days(read_reports(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a country has no reports."""
    return series.find_reporting_gaps(read_reports(spark, data_dir))


def falling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative totals that decrease."""
    cases, vaccinations = (
        read_dataset(spark, data_dir, d) for d in (CASES, VACCINATIONS)
    )
    return series.find_decreasing_totals(cases, vaccinations)


def reconcile_case_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case and death totals between the two sources by country and day."""
    cases, indicators = (read_dataset(spark, data_dir, d) for d in (CASES, INDICATORS))
    return series.compare_case_sources(cases, indicators)


def reconcile_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, missing and extra reports in the document store for each day."""
    dump = read_table(spark, data_dir, "stored_docs")
    stored = {d.name: read_collection(dump, d.name, d.schema) for d in DATASETS}
    return documents.reconcile(read_reports(spark, data_dir), stored)


def overstated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative totals whose published maximum exceeds their latest value."""
    cases, vaccinations = (
        read_dataset(spark, data_dir, d) for d in (CASES, VACCINATIONS)
    )
    return series.find_overstated_totals(cases, vaccinations)


def date_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset's date formats and count invalid dates."""
    return series.profile_date_formats(read_reports(spark, data_dir))


def update_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily case updates, resends and withdrawals, with their arrival lag."""
    return feed.summarize_feed_activity(read_table(spark, data_dir, "case_updates"))
