"""Mart variants with custom measures, a different join key, or a finer grain."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, nullif

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS, Dataset, Reports
from epimart.functions.aggregates import top_by
from epimart.functions.dates import month_start
from epimart.functions.names import country_key, trimmed_key
from epimart.operators.aggregate import Measure, summarize
from epimart.operators.cleaning import nan_to_null
from epimart.operators.joins import align
from epimart.plans.mart import build_mart
from epimart.plans.measures import KEY
from epimart.plans.per_dataset import union_per_dataset


@dataclass(frozen=True)
class MartSource:
    """One input of a custom mart: a table's name, its country name column and its measures."""

    table: str
    key: str
    measures: Sequence[Measure]


def build_custom_mart(tables: Reports, sources: Sequence[MartSource]) -> DataFrame:
    """Build a mart with custom measures for the countries present in every source.

    Missing values are ignored rather than zero-filled, and results are not rounded.
    """
    output_cols = [
        KEY,
        *(measure.name for source in sources for measure in source.measures),
    ]
    if duplicates := sorted(
        {name for name in output_cols if output_cols.count(name) > 1}
    ):
        raise ValueError(
            f"these measures need an alias to tell them apart: {duplicates}"
        )
    if unknown_tables := [
        source.table for source in sources if source.table not in tables
    ]:
        raise ValueError(f"unknown tables: {unknown_tables}")
    summaries = []
    for source in sources:
        df = tables[source.table]
        if source.key not in df.columns:
            raise ValueError(f"unknown key column {source.key!r} in {source.table}")
        name = col(source.key)
        keyed_df = nan_to_null(df).where(name != "").withColumn(KEY, country_key(name))
        summaries.append(summarize(keyed_df, [KEY], source.measures))
    return align(summaries, [KEY], "inner")


def build_monthly_mart(reports: Reports) -> DataFrame:
    """Compute the mart's measures per country and calendar month from reports with a valid date."""
    month = month_start(col("report_day"))
    reports_with_month = {
        d.name: d.dated(reports[d.name]).withColumn("month_start", month)
        for d in DATASETS
    }
    return build_mart(reports_with_month, [KEY, "month_start"])


def build_mart_by_code(reports: Reports) -> DataFrame:
    """Join the main measures on country codes, which match more reliably than names.

    Each code is labelled with its most frequent country name in the indicator reports.
    """

    def key_by_code(dataset: Dataset) -> DataFrame:
        code = trimmed_key(col(dataset.code_column))
        return (
            reports[dataset.name]
            .fillna(0)
            .withColumn("code", code)
            .dropna(subset="code")
        )

    vaccinations = summarize(
        key_by_code(VACCINATIONS),
        ["code"],
        [Measure("total_vaccinations", "max"), Measure("daily_vaccinations", "mean")],
    )
    cases = summarize(
        key_by_code(CASES),
        ["code"],
        [
            Measure("totalconfirmed", "max"),
            Measure("totaldeceased", "max"),
            Measure("dailyconfirmed", "mean"),
        ],
    )
    indicators_by_name = (
        key_by_code(INDICATORS)
        .groupBy("code", country_key(col(INDICATORS.name_column)).alias(KEY))
        .agg(
            count("*").alias("n_rows"),
            F.sum("new_deaths").alias("new_deaths"),
            F.sum("stringency_index").alias("stringency_sum"),
            F.max("population").alias("population"),
        )
    )
    indicators = indicators_by_name.groupBy("code").agg(
        top_by(nullif(KEY, lit("")), col("n_rows")).alias(KEY),
        F.sum("new_deaths").alias("new_deaths"),
        (F.sum("stringency_sum") / F.sum("n_rows")).alias("stringency_index"),
        F.max("population").alias("population"),
    )
    joined_df = align([vaccinations, cases, indicators], ["code"], "inner")
    return joined_df.select(list(dict.fromkeys(["code", KEY, *joined_df.columns])))


def build_daily_panel(reports: Reports) -> DataFrame:
    """Aggregate the main variables of all three datasets for every country and day in any of them.

    The datasets are unioned and aggregated together. This needs one shuffle and no join, so
    multiple rows for a day in one dataset can't fan out and inflate another's values.
    """
    aggregations = {
        VACCINATIONS.name: {
            "daily_vaccinations": F.sum,
            "people_vaccinated_per_hundred": F.max,
        },
        CASES.name: {"dailyconfirmed": F.sum, "dailydeceased": F.sum},
        INDICATORS.name: {
            "new_tests": F.sum,
            "icu_patients": F.sum,
            "stringency_index": avg,
            "reproduction_rate": avg,
        },
    }
    combined_df = union_per_dataset(
        reports,
        lambda df, d: d.country_days(df).select(
            KEY, "report_day", *aggregations[d.name]
        ),
    )
    return (
        nan_to_null(combined_df)
        .groupBy(KEY, "report_day")
        .agg(
            *(
                count_if(col("dataset") == name).alias(f"n_{name}")
                for name in aggregations
            ),
            *(
                agg_fn(name).alias(name)
                for agg_fns in aggregations.values()
                for name, agg_fn in agg_fns.items()
            ),
        )
    )
