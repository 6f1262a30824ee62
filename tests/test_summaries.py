"""Tests for compact summaries: distinct day sets and statistical moments."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from epimart.functions.aggregates import pearson
from epimart.operators.days import distinct_days
from epimart.operators.moments import compute_moments
from epimart.runtime import create_small_df
from tests.comparison import assert_same_rows


def test_distinct_days_matches_plain_distinct_before_and_after_epoch(spark):
    rng = random.Random(0)
    days = [date(1970, 1, 1) + timedelta(rng.randint(-140, 140)) for _ in range(900)]
    rows = [(rng.choice(["a", "b", None]), day) for day in [*days, date.max]]
    distinct_df = distinct_days(
        create_small_df(spark, rows, "k string, day date"), ["k"], "day"
    )
    assert_same_rows(distinct_df.collect(), set(rows))


def test_moments_are_numerically_stable_with_large_mean(spark):
    points = np.random.default_rng(0).normal(1e9, 1, (200, 2))
    df = create_small_df(
        spark, [*points, (None, 5.0)], "a double, b double"
    ).repartition(5)
    moments = compute_moments(df, ["a", "b"])
    assert moments.count == 200
    assert moments.covariance == pytest.approx(np.cov(points.T, ddof=0), abs=1e-6)


def test_constant_columns_have_zero_variance_across_partitions(spark):
    constants = {
        f"c{i}": lit(value) for i, value in enumerate(np.linspace(0.1, 7.3, 9).tolist())
    }
    df = spark.range(0, 343, numPartitions=7).withColumns(constants)
    assert not compute_moments(df, list(constants)).covariance.any()
    assert set(df.agg(*(pearson("id", name) for name in constants)).first()) == {None}
