"""Country-level features for use as model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epimart.datasets import Dataset
from epimart.functions.missing import nullify_nan


def country_maxima(
    df: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return the maximum of each column per named country, or null if no value was reported.

    This gives the final value of a cumulative total, or the value of an attribute that is constant
    across reports.
    """
    maxima = (F.max(nullify_nan(col(name))).alias(name) for name in columns)
    return dataset.named(df).groupBy("country").agg(*maxima)
