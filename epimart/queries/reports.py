"""Queries that analyse the daily reports and the mart."""

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.plans.mart import build_mart, drop_unnamed_reports
from epimart.queries.loads import scan_mart
from epimart.reports import cases, indicators, mart, national, vaccinations, waves
from epimart.sources.tables import read_dataset, read_reports, read_table


def world_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global daily and cumulative cases, deaths and recoveries."""
    return cases.compute_global_daily_totals(read_dataset(spark, data_dir, CASES))


def rolling_week_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's rolling seven-day cases, growth and incidence per 100,000 people."""
    return cases.compute_rolling_weekly_cases(
        read_dataset(spark, data_dir, CASES), read_dataset(spark, data_dir, INDICATORS)
    )


def country_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's first case date, peak day, and fatality and recovery rates."""
    return cases.summarize_countries(read_dataset(spark, data_dir, CASES))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's day-of-week bias in case reporting."""
    return cases.compute_weekday_factors(read_dataset(spark, data_dir, CASES))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each country's epidemic waves, with their start, peak, end and totals."""
    return waves.detect_waves(read_dataset(spark, data_dir, CASES))


def carry_totals_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily vaccination totals, forward-filling unreported days."""
    return vaccinations.forward_fill_daily_totals(
        read_dataset(spark, data_dir, VACCINATIONS)
    )


def latest_vaccination_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest dose count and doses per hundred people."""
    return vaccinations.get_latest_status(
        read_dataset(spark, data_dir, VACCINATIONS),
        read_dataset(spark, data_dir, INDICATORS),
    )


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each country reached 1, 10, 25 and 50 percent vaccination coverage."""
    return vaccinations.find_coverage_milestones(
        read_dataset(spark, data_dir, VACCINATIONS)
    )


def vaccine_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the countries using each vaccine and the date it was first reported."""
    return vaccinations.summarize_vaccine_usage(
        read_dataset(spark, data_dir, VACCINATIONS)
    )


def deaths_by_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per case, grouped by vaccination coverage two weeks earlier."""
    return vaccinations.compute_deaths_by_coverage(
        read_dataset(spark, data_dir, CASES),
        read_dataset(spark, data_dir, VACCINATIONS),
    )


def continent_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases, deaths, tests and doses by continent and month, with subtotals."""
    return indicators.rollup_by_continent_month(
        read_dataset(spark, data_dir, INDICATORS)
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the main daily indicators per continent."""
    return indicators.compute_continent_quantiles(
        read_dataset(spark, data_dir, INDICATORS)
    )


def stringency_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate stringency with the reproduction rate up to four weeks later, per country."""
    return indicators.compute_stringency_lag_correlations(
        read_dataset(spark, data_dir, INDICATORS)
    )


def national_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily national rates, weighting district reports by covered population."""
    return national.compute_daily_rates(read_dataset(spark, data_dir, INDICATORS))


def hospital_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's peak hospital bed occupancy and number of high-occupancy days."""
    return indicators.compute_hospital_occupancy(
        read_dataset(spark, data_dir, INDICATORS)
    )


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test positivity rate per country and week."""
    return indicators.compute_weekly_positivity(
        read_dataset(spark, data_dir, INDICATORS)
    )


def mart_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics across countries for each measure of the published mart."""
    return mart.describe_measures(scan_mart(spark, data_dir))


def mart_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries for each mart measure."""
    return mart.get_top_countries(build_mart(read_reports(spark, data_dir)))


def mart_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the mart measures."""
    return mart.compute_correlations(build_mart(read_reports(spark, data_dir)))


def world_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every world map feature with its country's headline measures."""
    mart_df = build_mart(drop_unnamed_reports(read_reports(spark, data_dir)))
    return mart.build_map_layer(read_table(spark, data_dir, "countries"), mart_df)
