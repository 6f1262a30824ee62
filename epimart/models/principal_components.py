"""Principal component analysis (PCA) of country indicators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from epimart.datasets import INDICATORS
from epimart.models.features import country_maxima
from epimart.operators.moments import compute_moments
from epimart.runtime import create_small_df

FEATURES = (
    "total_cases_per_million",
    "total_deaths_per_million",
    "median_age",
    "gdp_per_capita",
    "life_expectancy",
    "diabetes_prevalence",
)


def principal_components(
    indicators: DataFrame, features: Sequence[str] = FEATURES, n_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the feature correlation matrix, one row per loading.

    Signs are normalised so that each vector's largest-magnitude entry is positive. The result is
    empty if a feature is constant or there are too few countries for ``n_components``.
    """
    moments = compute_moments(
        country_maxima(indicators, INDICATORS, features), features
    )
    loadings = []
    if moments.count > n_components and moments.inverse_scale.all():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        for component in range(1, n_components + 1):
            vector, share = eigenvectors[:, -component], eigenvalues[-component] / len(
                features
            )
            signed = vector * np.sign(max(vector, key=abs))
            loadings += [
                (component, *entry, share)
                for entry in zip(features, signed, strict=True)
            ]
    schema = "component int, feature string, loading double, variance_share double"
    return create_small_df(indicators.sparkSession, loadings, schema)
