"""Case time series and summaries. Duplicate reports and negative corrections are counted as is."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, weekday, when

from epimart.datasets import CASES
from epimart.functions.aggregates import top_by, sum_or_zero
from epimart.functions.numbers import ratio
from epimart.operators.days import distinct_days
from epimart.reports.population import get_populations

_OUTCOMES = ("confirmed", "deceased", "recovered")


def aggregate_daily_cases(cases: DataFrame) -> DataFrame:
    """Sum daily counts and take the maximum cumulative totals per country and day.

    Pre-aggregating to one row per country-day limits skew in downstream windows and joins.
    """
    return (
        CASES.country_days(cases)
        .groupBy("country", "report_day")
        .agg(
            *(sum_or_zero(f"daily{outcome}").alias(outcome) for outcome in _OUTCOMES),
            *(
                F.max(f"total{outcome}").alias(f"total{outcome}")
                for outcome in _OUTCOMES
            ),
        )
    )


def compute_global_daily_totals(cases: DataFrame) -> DataFrame:
    """Compute global daily and cumulative cases, deaths and recoveries."""
    sums = (sum_or_zero(f"daily{outcome}").alias(outcome) for outcome in _OUTCOMES)
    case_counts = CASES.dated(cases).groupBy("report_day").agg(*sums)
    # A distinct count in the same aggregation as the sums would shuffle one row per report.
    country_counts = (
        distinct_days(CASES.country_days(cases), ["country"], "report_day")
        .groupBy("report_day")
        .agg(count("*").alias("n_countries"))
    )
    daily = country_counts.join(case_counts, "report_day", "right").fillna(0)
    # An unpartitioned window is safe here because the input has only one row per day.
    window = Window.orderBy("report_day")
    return daily.withColumns(
        {f"{name}_to_date": F.sum(name).over(window) for name in _OUTCOMES}
    )


def compute_rolling_weekly_cases(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute rolling seven-day cases, growth and incidence per country and reported day."""
    window = Window.partitionBy("country").orderBy(unix_date("report_day"))
    rolling_totals = aggregate_daily_cases(cases).withColumns(
        {
            "week_cases": F.sum("confirmed").over(window.rangeBetween(-6, 0)),
            "week_before": F.sum("confirmed").over(window.rangeBetween(-13, -7)),
        }
    )
    week_cases = col("week_cases")
    return rolling_totals.join(get_populations(indicators), "country", "left").select(
        "country",
        "report_day",
        "confirmed",
        week_cases,
        ratio(week_cases, col("week_before")).alias("growth"),
        ratio(week_cases, col("population"), per=100_000).alias("per_100k"),
    )


def summarize_countries(cases: DataFrame) -> DataFrame:
    """Return each country's first case date, peak day, and fatality and recovery rates."""
    confirmed = col("confirmed")
    day = col("report_day")
    total_confirmed = F.max("totalconfirmed")
    return (
        aggregate_daily_cases(cases)
        .groupBy("country")
        .agg(
            F.min(when(confirmed > 0, day)).alias("first_case_day"),
            top_by(day, confirmed).alias("peak_day"),
            F.max(confirmed).alias("peak_confirmed"),
            ratio(F.max("totaldeceased"), total_confirmed).alias("fatality_rate"),
            ratio(F.max("totalrecovered"), total_confirmed).alias("recovery_rate"),
        )
    )


def compute_weekday_factors(cases: DataFrame) -> DataFrame:
    """Compute each weekday's mean case count relative to the country's overall mean. Monday is 1.

    A ``factor`` well below 1 indicates that the country under-reports on that weekday.
    Null counts and negative corrections are excluded.
    """
    valid_df = CASES.country_days(cases).where(col("dailyconfirmed") >= 0)
    weekdays = valid_df.groupBy(
        "country", (weekday("report_day") + 1).alias("weekday")
    ).agg(count("*").alias("n_reports"), F.sum("dailyconfirmed").alias("confirmed"))
    window = Window.partitionBy("country")
    overall_mean = F.sum("confirmed").over(window) / F.sum("n_reports").over(window)
    factor = ratio(col("confirmed") / col("n_reports"), overall_mean)
    return weekdays.withColumn("factor", factor)
