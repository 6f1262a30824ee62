"""Reports on vaccination progress and its relationship to deaths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    last,
    lead,
    lit,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
)

from epimart.datasets import CASES, VACCINATIONS
from epimart.functions.aggregates import sum_or_zero
from epimart.functions.dates import parse_iso_date
from epimart.functions.missing import nullify_nan
from epimart.functions.numbers import ratio
from epimart.operators.joins import union_by_name
from epimart.reports.national import (
    compute_national_series,
    estimate_covered_population,
)
from epimart.reports.population import get_populations

_CUMULATIVE_COLUMNS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
)
NO_COVERAGE = -1


def forward_fill_daily_totals(vaccinations: DataFrame) -> DataFrame:
    """Forward-fill cumulative totals for every day from a country's first report to its last."""
    day = col("reported_day")
    country_window = Window.partitionBy("country").orderBy("reported_day")
    reported = (
        VACCINATIONS.country_days(vaccinations)
        .groupBy("country", col("report_day").alias("reported_day"))
        .agg(*(F.max(name).alias(name) for name in _CUMULATIVE_COLUMNS))
    )
    # Forward-fill over the reported days first, then explode to add the missing days.
    filled = reported.select(
        "country",
        day,
        coalesce(date_sub(lead(day).over(country_window), 1), day).alias("valid_until"),
        *(
            last(name, ignorenulls=True).over(country_window).alias(name)
            for name in _CUMULATIVE_COLUMNS
        ),
    )
    return filled.withColumn(
        "report_day", explode(sequence(day, "valid_until"))
    ).select(
        "country",
        "report_day",
        (col("report_day") == day).alias("has_report"),
        *_CUMULATIVE_COLUMNS,
    )


def get_latest_status(vaccinations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each country's latest report with a dose count, plus doses per hundred people."""
    latest = (
        VACCINATIONS.country_days(vaccinations)
        .where(col("total_vaccinations").isNotNull())
        .groupBy("country")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max(struct("report_day", *_CUMULATIVE_COLUMNS)).alias("latest"),
        )
    )
    per_hundred = ratio(col("latest.total_vaccinations"), col("population"), per=100)
    return latest.join(get_populations(indicators), "country", "left").select(
        "country", "first_day", "latest.*", per_hundred.alias("doses_per_hundred")
    )


def summarize_vaccine_usage(vaccinations: DataFrame) -> DataFrame:
    """Return each vaccine's report count, country counts (any and exclusive use) and first day."""
    # Countries repeat the same vaccine list every day, so aggregate before exploding it.
    vaccine_lists = (
        VACCINATIONS.named(vaccinations)
        .groupBy("country", "vaccines")
        .agg(
            count("*").alias("n_reports"),
            F.min(parse_iso_date(col(VACCINATIONS.date_column))).alias("first_day"),
        )
    )
    vaccine_names = transform(split("vaccines", ","), lambda name: trim(name))
    aggregates = F.sum("n_reports").alias("n_reports"), F.min("first_day").alias(
        "first_day"
    )
    return (
        vaccine_lists.withColumn(
            "vaccine", explode(array_remove(array_distinct(vaccine_names), ""))
        )
        .groupBy("country", "vaccine")
        .agg(*aggregates)
        .withColumn("is_sole", count("*").over(Window.partitionBy("country")) == 1)
        .groupBy("vaccine")
        .agg(
            *aggregates,
            count("*").alias("n_countries"),
            count_if("is_sole").alias("n_sole_countries"),
        )
        .select("vaccine", "n_reports", "n_countries", "n_sole_countries", "first_day")
    )


def compute_deaths_by_coverage(
    cases: DataFrame, vaccinations: DataFrame, lag_days: int = 14, band_width: int = 5
) -> DataFrame:
    """Compute deaths per case, grouped by the country's coverage band ``lag_days`` earlier.

    The as-of join is implemented with a union and a window: coverage is shifted to its effective
    date, unioned with the country's case time series, and forward-filled.
    """
    outcomes = CASES.country_days(cases).select(
        "country",
        "report_day",
        lit(1).alias("report"),
        "dailyconfirmed",
        "dailydeceased",
    )
    coverage = VACCINATIONS.country_days(vaccinations).select(
        "country",
        date_add("report_day", lag_days).alias("report_day"),
        nullify_nan(col("people_vaccinated_per_hundred")).alias("coverage"),
    )
    timeline = (
        union_by_name([outcomes, coverage.dropna(subset="coverage")])
        .groupBy("country", "report_day")
        .agg(
            F.max("coverage").alias("coverage"),
            count("report").alias("n_reports"),
            sum_or_zero("dailyconfirmed").alias("confirmed"),
            sum_or_zero("dailydeceased").alias("deceased"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("report_day")
    band = (
        floor(last("coverage", ignorenulls=True).over(country_window) / band_width)
        * band_width
    )
    return (
        timeline.withColumn("band_from", coalesce(band, lit(NO_COVERAGE)))
        .where(col("n_reports") > 0)
        .groupBy("band_from")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            count_distinct("country").alias("n_countries"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deceased").alias("deceased"),
        )
        .withColumn("deaths_per_case", ratio(col("deceased"), col("confirmed")))
    )


def find_coverage_milestones(
    vaccinations: DataFrame, percents: Sequence[int] = (1, 10, 25, 50)
) -> DataFrame:
    """Find when each country first reached each coverage threshold, and how many days it took.

    Each day's district reports are weighted by the population they cover. Days are counted from
    the country's first report. Thresholds that were never reached are omitted.
    """
    covered_population = coalesce(
        estimate_covered_population("people_vaccinated", "hundred"),
        estimate_covered_population("daily_vaccinations", "million"),
    )
    reported_coverage = nullify_nan(col("people_vaccinated_per_hundred"))
    day, coverage = col("report_day"), col("rate")
    milestones = [
        struct(
            lit(percent).alias("percent"),
            F.min(when(coverage >= percent, day)).alias("reached_on"),
        )
        for percent in percents
    ]
    return (
        compute_national_series(
            VACCINATIONS.country_days(vaccinations),
            reported_coverage,
            covered_population,
        )
        .groupBy("country")
        .agg(F.min(day).alias("first_day"), array(*milestones).alias("reached"))
        .select("country", "first_day", inline("reached"))
        .where(col("reached_on").isNotNull())
        .withColumn("n_days", datediff("reached_on", "first_day"))
    )
