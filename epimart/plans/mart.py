"""The country mart: one row of 53 measures for each country present in all three datasets.

Each dataset is aggregated to one row per country before joining. The plan therefore scans each
input once and shuffles only partial aggregates, and both joins reuse that shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epimart.datasets import CASES, DATASETS, INDICATORS, Dataset, Reports
from epimart.functions.names import country_key
from epimart.operators.aggregate import summarize
from epimart.operators.cleaning import fill_missing
from epimart.operators.columns import (
    dedupe_column_names,
    project,
    rename_key,
    round_floats,
)
from epimart.operators.conform import cast_by_name
from epimart.operators.joins import align, intersect_keys, lookup_join
from epimart.plans.measures import KEY, MART_MEASURES, MEASURES, PUBLISHED_SCHEMA
from epimart.sources.database import Table


def prepare_reports(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Fill missing values with zero and make the upper-cased name the first column, ``country``."""
    keyed_df = rename_key(fill_missing(df), dataset.name_column, KEY)
    return keyed_df.withColumn(KEY, country_key(col(KEY)))


def drop_unnamed_reports(reports: Reports) -> Reports:
    """Drop reports with no country name, which the mart would otherwise group under '0'."""
    return {d.name: reports[d.name].where(col(d.name_column) != "") for d in DATASETS}


def summarize_dataset(
    df: DataFrame, dataset: Dataset, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Aggregate one dataset's measures per country, without rounding."""
    return summarize(prepare_reports(df, dataset), keys, MEASURES[dataset.name])


def summarize_reports(
    reports: Reports, keys: Sequence[str] = (KEY,)
) -> dict[str, DataFrame]:
    """Return each dataset's summary, in order of precedence."""
    return {d.name: summarize_dataset(reports[d.name], d, keys) for d in DATASETS}


def join_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Inner join the summaries on ``keys``, keeping the first of any duplicate measure columns."""
    return dedupe_column_names(align(summaries, keys, "inner"))


def select_mart_columns(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Select the keys, followed by the measures in their published order."""
    return project(df, [*keys, *MART_MEASURES])


def assemble_mart(
    summaries: Iterable[DataFrame], keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Join the dataset summaries into the mart, rounded to two decimal places."""
    return round_floats(select_mart_columns(join_summaries(summaries, keys), keys))


def build_mart(reports: Reports, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Build the mart from the reports. Additional ``keys`` must exist in all three datasets."""
    return assemble_mart(summarize_reports(reports, keys).values(), keys)


def publish_mart(mart_df: DataFrame, target: Table) -> None:
    """Cast the mart to the published schema and overwrite the target. An overflow fails the job."""
    target.replace(cast_by_name(mart_df, PUBLISHED_SCHEMA))


def unpivot_mart(mart_df: DataFrame) -> DataFrame:
    """Unpivot the mart to long format: ``country``, ``measure`` and ``value`` as a double."""
    doubles_df = mart_df.selectExpr(
        KEY, *(f"double({name}) AS {name}" for name in MART_MEASURES)
    )
    return doubles_df.unpivot(KEY, None, "measure", "value")


def get_covered_countries(reports: Reports) -> DataFrame:
    """Return the countries present in both the case and indicator reports."""
    return intersect_keys(
        (prepare_reports(reports[d.name], d) for d in (CASES, INDICATORS)), [KEY]
    )


def filter_to_covered_countries(reports: Reports, dataset: Dataset) -> DataFrame:
    """Filter one dataset's prepared reports to the countries from ``get_covered_countries``."""
    keyed_df = prepare_reports(reports[dataset.name], dataset)
    return lookup_join(keyed_df, get_covered_countries(reports), [KEY], "left_semi")
