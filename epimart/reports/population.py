"""Population lookup for converting counts to per-capita rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.datasets import INDICATORS


def get_populations(indicators: DataFrame) -> DataFrame:
    """Return the maximum ``population`` per ``country`` in the indicator reports."""
    country_reports = INDICATORS.named(indicators)
    return country_reports.groupBy("country").agg(
        F.max("population").alias("population")
    )
