"""Apply a transformation to each dataset and union the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from epimart.datasets import DATASETS, Dataset, Reports
from epimart.operators.joins import union_by_name


def union_per_dataset(
    reports: Reports, transform: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    """Union each dataset's ``transform`` output, with its name in a leading ``dataset`` column."""
    return union_by_name(
        transform(reports[d.name], d).select(lit(d.name).alias("dataset"), "*")
        for d in DATASETS
    )
