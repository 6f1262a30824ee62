"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from epimart.operators.sketches import approx_percentiles
from epimart.queries.quality import approx_distinct_profile
from epimart.queries.reports import approx_indicator_quantiles
from epimart.queries.statements import load_sql
from epimart.reports.indicators import SPREAD_MEASURES
from tests.comparison import connect


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    with connect(data_dir) as connection:
        exact = sorted(connection.sql(load_sql("exact_distinct_profile")).fetchall())
    estimated = sorted(approx_distinct_profile(spark, data_dir).collect())
    for (*column, estimate), (*expected_column, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert column == expected_column
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count), column


def test_quantiles_are_within_one_percentage_point_of_rank(spark, data_dir):
    indicators_pdf = pd.read_parquet(f"{data_dir}/indicators.parquet")
    readings = indicators_pdf.melt("continent", list(SPREAD_MEASURES)).dropna()
    readings = readings[readings.continent.str.strip(" ") != ""]
    groups = readings.groupby(["continent", "variable"]).value.apply(np.array)

    estimates = (
        approx_indicator_quantiles(spark, data_dir).toPandas().sort_values("percentile")
    )
    assert len(estimates) == 5 * len(groups)
    for key, group_estimates in estimates.groupby(["continent", "measure"]):
        assert group_estimates.estimate.is_monotonic_increasing
        for row in group_estimates.itertuples():
            assert row.n_values == len(groups[key])
            assert row.estimate in groups[key]
            assert 100 * np.mean(groups[key] < row.estimate) <= row.percentile + 1
            assert 100 * np.mean(groups[key] <= row.estimate) >= row.percentile - 1


def test_percentiles_are_accurate_across_many_skewed_sorted_partitions(spark):
    ids_df = spark.range(0, 70_000, numPartitions=2).union(
        spark.range(70_000, 10**5, 1, 300)
    )
    df = ids_df.select(
        lit("all").alias("group"), col("id").cast("double").alias("value")
    )
    estimates = approx_percentiles(df, ["group"], "value", range(1, 100)).collect()
    assert {row.n_values for row in estimates} == {10**5}
    assert max(abs(row.estimate / 1000 - row.percentile) for row in estimates) <= 0.6
