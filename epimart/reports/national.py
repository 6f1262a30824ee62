"""National rates aggregated from reports that may be district-level.

District rows contain district-level rates but the national population. The covered population is
therefore derived from a measure reported as both an absolute count and a per-capita rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from epimart.datasets import INDICATORS
from epimart.functions.missing import nullify_nan

RATES = (
    "new_cases_per_million",
    "total_cases_per_million",
    "new_deaths_per_million",
    "total_deaths_per_million",
    "hosp_patients_per_million",
    "icu_patients_per_million",
    "people_vaccinated_per_hundred",
    "people_fully_vaccinated_per_hundred",
)

_UNITS = {"hundred": 1e2, "million": 1e6}


def estimate_covered_population(column: str, unit: str) -> Column:
    """Derive population from ``column`` and ``<column>_per_<unit>``, if finite and positive."""
    count = col(column)
    rate = col(f"{column}_per_{unit}")
    return when(
        (count > 0) & (rate > 0) & (rate < float("inf")), count * _UNITS[unit] / rate
    )


def compute_daily_rates(indicators: DataFrame) -> DataFrame:
    """Compute ``RATES`` per country and day, weighting each report by covered population.

    Falls back to an unweighted mean only if no report has both the rate and a weight.
    """

    def aggregate_rate(name: str) -> Column:
        rate = nullify_nan(col(name))
        weight = col("weight")
        weighted_mean = F.sum(rate * weight) / F.sum(when(rate.isNotNull(), weight))
        is_uniform = F.min(rate) == F.max(rate)
        return coalesce(when(is_uniform, F.min(rate)), weighted_mean, avg(rate)).alias(
            name
        )

    return (
        INDICATORS.country_days(indicators)
        .withColumn("weight", estimate_covered_population("total_cases", "million"))
        .groupBy("country", "report_day")
        .agg(F.count("*").alias("n_reports"), *map(aggregate_rate, RATES))
    )


def compute_national_series(
    df: DataFrame, rate: Column, population: Column
) -> DataFrame:
    """Compute the weighted mean ``rate`` per country and day; null if all rates are null.

    Reports are deduplicated first. A null ``population``, typically caused by a zero count, is
    imputed with the mean population of that country's reports for the day.
    """
    reports = df.select(
        "country", "report_day", rate.alias("own"), population.alias("size")
    )
    value = col("own")
    weight = when(col("own").isNotNull(), col("size"))
    weighted_sum = coalesce(F.sum(value * weight) / avg(weight), lit(0.0))
    unweighted_sum = F.sum(when(weight.isNull(), value).otherwise(0.0))
    mean = when(
        F.min(value) < F.max(value), (weighted_sum + unweighted_sum) / F.count(value)
    )
    return (
        reports.distinct()
        .groupBy("country", "report_day")
        .agg(coalesce(F.round(mean, 12), F.min(value)).alias("rate"))
    )
