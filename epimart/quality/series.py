"""Time series checks on each country's daily reports.

Reports are aggregated to one row per country and day before any window function runs. Window
partition size is therefore bounded by the number of days, regardless of report volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    last,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from epimart.datasets import CASES, INDICATORS, VACCINATIONS, Dataset, Reports
from epimart.functions.aggregates import top_by
from epimart.functions.dates import parse_iso_date
from epimart.functions.hashing import row_fingerprint
from epimart.operators.days import distinct_days
from epimart.operators.joins import union_by_name
from epimart.plans.per_dataset import union_per_dataset

# The running totals whose maximum the mart publishes.
RUNNING_TOTALS = {
    CASES: ("totalconfirmed", "totaldeceased", "totalrecovered"),
    VACCINATIONS: ("total_vaccinations", "people_vaccinated"),
}

# Totals reported by both sources, as (cases column, indicators column).
_SHARED_TOTALS = {
    "confirmed": ("totalconfirmed", "total_cases"),
    "deceased": ("totaldeceased", "total_deaths"),
}


def find_duplicate_days(reports: Reports) -> DataFrame:
    """Find (country, day) pairs with multiple reports, and count their distinct versions."""

    def compute_fingerprints(df: DataFrame, dataset: Dataset) -> DataFrame:
        # Shuffle a 16-byte fingerprint per report instead of 58 columns.
        content_cols = [
            name for name in dataset.schema.names if name != dataset.name_column
        ]
        return dataset.country_days(df).select(
            "country", "report_day", *row_fingerprint(content_cols)
        )

    fingerprints = union_per_dataset(reports, compute_fingerprints)
    return (
        fingerprints.groupBy(fingerprints.columns)
        .count()
        .groupBy("dataset", "country", "report_day")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .where(col("n_rows") > 1)
    )


def find_reporting_gaps(reports: Reports) -> DataFrame:
    """Find the ranges of missing days between each country's consecutive report dates."""
    report_days = union_per_dataset(
        reports, lambda df, d: d.country_days(df).select("country", "report_day")
    )
    series_window = Window.partitionBy("dataset", "country").orderBy("report_day")
    return (
        distinct_days(report_days, ["dataset", "country"], "report_day")
        .withColumn("previous_day", lag("report_day").over(series_window))
        .select(
            "dataset",
            "country",
            date_add("previous_day", 1).alias("gap_start"),
            date_sub("report_day", 1).alias("gap_end"),
            (datediff("report_day", "previous_day") - 1).alias("n_days"),
        )
        .where(col("n_days") > 0)
    )


def find_decreasing_totals(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Find the days on which a running total falls below its previous non-null value."""
    series_window = Window.partitionBy("country").orderBy("report_day")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def pair_with_previous(df: DataFrame, dataset: Dataset) -> DataFrame:
        measures = RUNNING_TOTALS[dataset]
        daily_totals = (
            dataset.country_days(df)
            .groupBy("country", "report_day")
            .agg(*(F.max(name).alias(name) for name in measures))
        )
        comparisons = []
        for name in measures:
            reported_day = when(col(name).isNotNull(), col("report_day"))
            comparisons.append(
                struct(
                    lit(name).alias("measure"),
                    "report_day",
                    col(name).alias("day_total"),
                    last(reported_day, ignorenulls=True)
                    .over(preceding_window)
                    .alias("previous_day"),
                    last(name, ignorenulls=True)
                    .over(preceding_window)
                    .alias("previous_total"),
                )
            )
        return daily_totals.withColumn("steps", array(*comparisons)).select(
            "country", inline("steps")
        )

    combined_df = union_by_name(
        [
            pair_with_previous(cases, CASES),
            pair_with_previous(vaccinations, VACCINATIONS),
        ]
    )
    return combined_df.where(col("day_total") < col("previous_total"))


def compare_case_sources(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Summarize the daily differences between the two sources per country and measure."""
    case_cols, indicator_cols = zip(*_SHARED_TOTALS.values(), strict=True)
    daily_diffs = (
        union_by_name(
            [
                CASES.country_days(cases).select("country", "report_day", *case_cols),
                INDICATORS.country_days(indicators).select(
                    "country", "report_day", *indicator_cols
                ),
            ]
        )
        .groupBy("country", "report_day")
        .agg(
            *(
                F.abs(F.max(a) - F.max(b)).alias(name)
                for name, (a, b) in _SHARED_TOTALS.items()
            )
        )
    )
    abs_diff = col("gap")
    return (
        daily_diffs.unpivot(["country", "report_day"], None, "measure", "gap")
        .where(abs_diff.isNotNull())
        .groupBy("country", "measure")
        .agg(
            count("*").alias("n_days"),
            count_if(abs_diff == 0).alias("n_equal"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
            top_by(when(abs_diff > 0, col("report_day")), abs_diff).alias("worst_day"),
        )
    )


def find_overstated_totals(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Find running totals whose maximum, which the mart publishes, exceeds their latest value."""

    def compute_max_and_latest(df: DataFrame, dataset: Dataset) -> DataFrame:
        comparisons = []
        for name in RUNNING_TOTALS[dataset]:
            day, value = col("report_day"), col(name)
            latest = F.max(
                when(day.isNotNull() & value.isNotNull(), struct(day, value))
            )
            comparisons.append(
                struct(
                    lit(name).alias("measure"),
                    F.max(value).alias("largest_total"),
                    latest["report_day"].alias("latest_day"),
                    latest[name].alias("latest_total"),
                )
            )
        return (
            dataset.named(df)
            .withColumn("report_day", parse_iso_date(col(dataset.date_column)))
            .groupBy("country")
            .agg(array(*comparisons).alias("comparisons"))
            .select("country", inline("comparisons"))
        )

    combined_df = union_by_name(
        [
            compute_max_and_latest(cases, CASES),
            compute_max_and_latest(vaccinations, VACCINATIONS),
        ]
    )
    return combined_df.where(col("largest_total") > col("latest_total"))


def profile_date_formats(reports: Reports) -> DataFrame:
    """Count reports by dataset and date format, to show how many the daily analyses exclude.

    Only 'iso' dates are used. 'day_first' dates could be repaired, so their range is reported too;
    'impossible', 'blank' and 'unrecognised' dates cannot be repaired.
    """
    raw_date = col("text")
    dates_df = union_per_dataset(
        reports, lambda df, d: df.select(col(d.date_column).alias("text"))
    )
    normalized_date = regexp_replace(
        raw_date, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )
    parsed_date = parse_iso_date(normalized_date)
    date_format = (
        when(raw_date.isNull() | (trim(raw_date) == ""), "blank")
        .when(
            parsed_date.isNotNull(),
            when(normalized_date == raw_date, "iso").otherwise("day_first"),
        )
        .when(normalized_date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "impossible")
        .otherwise("unrecognised")
    )
    # Dates repeat across countries, so group first to parse each distinct string only once.
    return (
        dates_df.groupBy("dataset", raw_date)
        .count()
        .groupBy("dataset", date_format.alias("form"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.min(parsed_date).alias("first_day"),
            F.max(parsed_date).alias("last_day"),
        )
    )
