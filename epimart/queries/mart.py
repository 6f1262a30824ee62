"""Queries for the country mart, its intermediate steps and its variants."""

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, INDICATORS, VACCINATIONS, Dataset
from epimart.operators import joins
from epimart.operators.aggregate import Measure
from epimart.plans import canonical, legacy, mart, totals, variants
from epimart.plans.measures import KEY
from epimart.sources.deliveries import Delivery
from epimart.sources.tables import read_dataset, read_reports, read_table


def _build_mart_source(
    dataset: Dataset, *specs: tuple[str, str]
) -> variants.MartSource:
    measures = [
        Measure(column, aggregate, f"{aggregate}_{column}")
        for aggregate, column in specs
    ]
    return variants.MartSource(dataset.name, dataset.name_column, measures)


# Analyst mart: maximums of cumulative totals, sums of daily counts, and means of rates.
ANALYST_MART_SOURCES = (
    _build_mart_source(
        VACCINATIONS,
        ("max", "people_vaccinated_per_hundred"),
        ("mean", "daily_vaccinations"),
    ),
    _build_mart_source(
        CASES,
        ("sum", "dailyconfirmed"),
        ("sum", "dailydeceased"),
        ("max", "totalrecovered"),
    ),
    _build_mart_source(
        INDICATORS,
        ("max", "total_cases_per_million"),
        ("max", "total_deaths_per_million"),
        ("mean", "reproduction_rate"),
        ("mean", "positive_rate"),
        ("max", "icu_patients"),
        ("min", "stringency_index"),
        ("max", "stringency_index"),
        ("max", "median_age"),
    ),
)


def _build_sorted_summary(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return mart.summarize_dataset(
        read_dataset(spark, data_dir, dataset), dataset
    ).orderBy(KEY)


def country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, with one row of 53 measures per country present in all three datasets."""
    return mart.build_mart(read_reports(spark, data_dir))


def agg_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate eight vaccination measures per country, sorted by country."""
    return _build_sorted_summary(spark, data_dir, VACCINATIONS)


def agg_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate six case measures per country, sorted by country."""
    return _build_sorted_summary(spark, data_dir, CASES)


def agg_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 42 public-health measures per country, sorted by country."""
    return _build_sorted_summary(spark, data_dir, INDICATORS)


def intersect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries present in both the case and indicator datasets."""
    return mart.get_covered_countries(read_reports(spark, data_dir))


def semi_join_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter vaccination reports to countries present in both other datasets."""
    return mart.filter_to_covered_countries(read_reports(spark, data_dir), VACCINATIONS)


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the three dataset summaries on country."""
    return joins.outer_join_summaries(
        mart.summarize_reports(read_reports(spark, data_dir)), [KEY]
    )


def combine_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the three dataset summaries on country."""
    return joins.inner_join_summaries(
        mart.summarize_reports(read_reports(spark, data_dir)), [KEY]
    )


def dedupe_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the summaries, taking each duplicate column from the first dataset that has it."""
    return mart.join_summaries(
        mart.summarize_reports(read_reports(spark, data_dir)).values()
    )


def project_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mart's 54 columns in their published order, before rounding."""
    return mart.select_mart_columns(dedupe_column_names(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the mart by country for presentation."""
    return country_mart(spark, data_dir).orderBy(KEY)


def country_mart_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with narrow legacy staging types and unnormalized indicator country names."""
    return legacy.build_legacy_mart(read_reports(spark, data_dir))


def mart_custom_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart from custom measures, ignoring missing values instead of filling them."""
    return variants.build_custom_mart(
        read_reports(spark, data_dir), ANALYST_MART_SOURCES
    )


def mart_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the headline measures on country code instead of name."""
    return variants.build_mart_by_code(read_reports(spark, data_dir))


def mart_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart's measures by country and calendar month."""
    return variants.build_monthly_mart(read_reports(spark, data_dir))


def country_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a country-day panel of the main variables from all three datasets."""
    return variants.build_daily_panel(read_reports(spark, data_dir))


def mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the mart values that loading the delivered files would change."""
    delivered = Delivery(read_table(spark, data_dir, "csv_lines")).reports()
    return totals.preview_changes(read_reports(spark, data_dir), delivered)


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling to a canonical name using its most frequent country code."""
    return canonical.resolve_canonical_names(read_reports(spark, data_dir))


def mart_by_canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart by canonical country name, merging spelling variants and former names."""
    return canonical.build_canonical_mart(read_reports(spark, data_dir))
