"""Tests comparing distributed ranks and medians with pandas."""

import random

import pandas as pd
import pytest

from epimart.operators.ranking import mean_rank, median, compute_value_distribution
from epimart.runtime import create_small_df


@pytest.fixture
def readings():
    rng = random.Random(3)
    rows = [("tied", rng.choice([0.0, 0.0, 0.0, 1.0, -2.5])) for _ in range(200)]
    rows += [("even", rng.random()) for _ in range(300)]
    rows += [("odd", float(rng.randrange(90))) for _ in range(301)]
    return [*rows, ("single", 4.0), ("single", None), ("pair", 1.0), ("pair", 2.0)]


@pytest.fixture
def distribution(spark, configure, readings):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return compute_value_distribution(
        create_small_df(spark, readings, "g string, v double"), "g", "v"
    )


def test_medians_are_exact(distribution, readings):
    expected = (
        pd.DataFrame(readings, columns=["g", "v"]).groupby("g").v.median().to_dict()
    )
    assert dict(distribution.groupBy("g").agg(median("v")).collect()) == expected


def test_ties_share_their_mean_rank(distribution, readings):
    pdf = pd.DataFrame(readings, columns=["g", "v"]).dropna()
    expected = set(zip(pdf.g, pdf.v, pdf.groupby("g").v.rank(), strict=True))
    assert (
        set(map(tuple, distribution.select("g", "v", mean_rank()).collect()))
        == expected
    )
