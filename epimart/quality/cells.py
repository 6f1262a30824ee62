"""Column profiles of the three datasets, and the effect of zero-filling missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructField

from epimart.datasets import Dataset, Reports
from epimart.functions.aggregates import sum_or_zero
from epimart.functions.missing import is_text, null_if_missing
from epimart.functions.names import country_key
from epimart.functions.numbers import ratio
from epimart.operators.cleaning import fill_missing
from epimart.operators.sketches import approx_distinct_counts
from epimart.plans.measures import MEASURES
from epimart.plans.per_dataset import union_per_dataset


def profile_missing_values(reports: Reports) -> DataFrame:
    """Count each column's missing and empty values, and those still missing after zero fill."""

    def profile_dataset(df: DataFrame, _: Dataset) -> DataFrame:
        # Fill a copy of each column to get the before and after counts in a single scan.
        filled_fields = [
            StructField(f"filled_{field.name}", field.dataType) for field in df.schema
        ]
        column_copies = {f"filled_{name}": col(name) for name in df.columns}
        empty_counts = [
            count_if(col(f.name) == "") if is_text(f) else lit(0) for f in df.schema
        ]
        counts = fill_missing(df.withColumns(column_copies), list(column_copies)).agg(
            count("*").alias("n_rows"),
            lit(df.columns).alias("column_name"),
            array(*(count(null_if_missing(field)) for field in df.schema)).alias(
                "n_known"
            ),
            array(*empty_counts).alias("n_empty"),
            array(*(count(null_if_missing(field)) for field in filled_fields)).alias(
                "n_filled"
            ),
        )
        return counts.select("n_rows", inline(arrays_zip(*counts.columns[1:]))).select(
            "column_name",
            "n_rows",
            (col("n_rows") - col("n_known")).alias("n_missing"),
            "n_empty",
            (col("n_rows") - col("n_filled")).alias("n_missing_after"),
        )

    return union_per_dataset(reports, profile_dataset)


def profile_distinct_values(reports: Reports) -> DataFrame:
    """Return each column's value count and approximate distinct count."""
    return union_per_dataset(reports, lambda df, _: approx_distinct_counts(df))


def compute_fill_bias(reports: Reports) -> DataFrame:
    """Compare the mart's mean measures per country with missing values zero-filled vs. ignored."""

    def compare_means(df: DataFrame, dataset: Dataset) -> DataFrame:
        n_rows, comparisons = count("*"), []
        for measure in MEASURES[dataset.name]:
            if measure.aggregate == "mean":
                value = null_if_missing(dataset.schema[measure.column]).cast("double")
                comparisons.append(
                    struct(
                        lit(measure.name).alias("measure"),
                        n_rows.alias("n_rows"),
                        count(value).alias("n_reported"),
                        (sum_or_zero(value) / n_rows).alias("mean_zero_filled"),
                        ratio(F.sum(value), count(value)).alias("mean_reported"),
                    )
                )
        return (
            fill_missing(df, [dataset.name_column])
            .groupBy(country_key(col(dataset.name_column)).alias("country"))
            .agg(array(*comparisons).alias("comparisons"))
            .select("country", inline("comparisons"))
        )

    return union_per_dataset(reports, compare_means).drop("dataset")
