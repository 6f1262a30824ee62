"""Analyses of the public-health indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    grouping,
    inline,
    lit,
    struct,
    trim,
    unix_date,
    when,
)

from epimart.datasets import INDICATORS
from epimart.functions.aggregates import pearson, top_by, sum_or_zero
from epimart.functions.dates import month_start, week_start
from epimart.functions.missing import nullify_nan
from epimart.functions.names import country_key
from epimart.functions.numbers import ratio
from epimart.operators.sketches import approx_percentiles
from epimart.reports.national import (
    compute_national_series,
    estimate_covered_population,
)

SPREAD_MEASURES = (
    "new_cases_per_million",
    "new_deaths_per_million",
    "positive_rate",
    "reproduction_rate",
    "stringency_index",
)


def _filter_with_continent(indicators: DataFrame) -> DataFrame:
    """Drop rows without a continent to avoid double counting multi-country aggregates."""
    return indicators.where(trim("continent") != "")


def rollup_by_continent_month(indicators: DataFrame) -> DataFrame:
    """Roll up cases, deaths, tests and doses to continent-month, continent and world totals."""
    name = col(INDICATORS.name_column)
    count_cols = ("new_cases", "new_deaths", "new_tests", "new_vaccinations")
    sums = [sum_or_zero(column).alias(column) for column in count_cols]
    # Pre-aggregate by country and month, because the rollup triples its input rows.
    country_months = (
        INDICATORS.dated(_filter_with_continent(indicators))
        .groupBy(
            "continent",
            month_start(col("report_day")).alias("month"),
            when(name != "", country_key(name)).alias("country"),
        )
        .agg(*sums)
    )
    grain = (
        when(grouping("continent") == 1, "world")
        .when(grouping("month") == 1, "continent")
        .otherwise("month")
    )
    return (
        country_months.rollup("continent", "month")
        .agg(
            grain.alias("grain"), count_distinct("country").alias("n_countries"), *sums
        )
        .withColumn("report_month", date_format("month", "yyyy-MM"))
        .select("grain", "continent", "report_month", "n_countries", *count_cols)
        .fillna("ALL")
    )


def compute_continent_quantiles(
    indicators: DataFrame,
    measures: Sequence[str] = SPREAD_MEASURES,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate percentiles of daily indicators per continent, within 1% rank error."""
    long_df = _filter_with_continent(indicators).unpivot(
        "continent", list(measures), "measure", "value"
    )
    return approx_percentiles(long_df, ["continent", "measure"], "value", percentiles)


def compute_stringency_lag_correlations(
    indicators: DataFrame, lags: Sequence[int] = (0, 7, 14, 21, 28)
) -> DataFrame:
    """Correlate stringency with the later reproduction rate, per country and lag in days."""
    daily = (
        INDICATORS.country_days(indicators)
        .groupBy("country", unix_date("report_day").alias("day_no"))
        .agg(
            F.max(nullify_nan(col("stringency_index"))).alias("stringency"),
            F.max(nullify_nan(col("reproduction_rate"))).alias("rate"),
        )
    )
    # All lags share one sort, and a range frame keeps offsets correct when days are missing.
    window = Window.partitionBy("country").orderBy("day_no")
    lead_rates = [
        struct(
            lit(lag).alias("lag_days"),
            F.max("rate").over(window.rangeBetween(lag, lag)).alias("later_rate"),
        )
        for lag in lags
    ]
    n_pairs = count("*")
    correlation = pearson("stringency", "later_rate")
    return (
        daily.withColumn("later", array(*lead_rates))
        .select("country", "stringency", inline("later"))
        .dropna()
        .groupBy("country", "lag_days")
        .agg(
            n_pairs.alias("n_pairs"),
            when(n_pairs >= 3, correlation).alias("correlation"),
        )
    )


def compute_hospital_occupancy(
    indicators: DataFrame, strain_threshold: float = 0.1
) -> DataFrame:
    """Compute each country's peak hospital bed occupancy and the date of the peak.

    ``n_strained_days`` counts the days with occupancy above ``strain_threshold``. Each day's
    district reports are weighted by covered population.
    """
    patients = nullify_nan(col("hosp_patients_per_million"))
    beds = nullify_nan(col("hospital_beds_per_thousand")) * 1000
    population = coalesce(
        *(
            estimate_covered_population(c, "million")
            for c in ("total_cases", "hosp_patients")
        )
    )
    occupancy = col("rate")
    return (
        compute_national_series(
            INDICATORS.country_days(indicators), ratio(patients, beds), population
        )
        .where(occupancy.isNotNull())
        .groupBy("country")
        .agg(
            count("*").alias("n_days"),
            count_if(occupancy > strain_threshold).alias("n_strained_days"),
            F.max(occupancy).alias("peak_share"),
            top_by(col("report_day"), occupancy).alias("peak_day"),
        )
    )


def compute_weekly_positivity(
    indicators: DataFrame, threshold: float = 0.05
) -> DataFrame:
    """Compute the test positivity rate per country and week.

    High positivity indicates many undetected cases. Only reports with both test and case counts
    are used, and negative corrections are excluded.
    """
    valid_df = indicators.where((col("new_tests") > 0) & (col("new_cases") >= 0))
    return (
        INDICATORS.country_days(valid_df)
        .groupBy("country", week_start(col("report_day")).alias("week_start"))
        .agg(
            F.sum("new_tests").alias("new_tests"), F.sum("new_cases").alias("new_cases")
        )
        .withColumn("positivity", col("new_cases") / col("new_tests"))
        .withColumn("is_adequate", col("positivity") < threshold)
    )
