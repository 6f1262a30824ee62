"""Cluster countries into peer groups with similar outbreaks, age and wealth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from epimart.datasets import INDICATORS
from epimart.models.features import country_maxima
from epimart.operators.kmeans import kmeans
from epimart.operators.moments import compute_moments
from epimart.runtime import checkpoint

FEATURES = (
    "total_cases_per_million",
    "total_deaths_per_million",
    "median_age",
    "gdp_per_capita",
    "life_expectancy",
)


def assign_peer_groups(
    indicators: DataFrame, features: Sequence[str] = FEATURES, n_groups: int = 4
) -> DataFrame:
    """Return the ``cluster_no`` and centroid ``distance`` of each country with complete features.

    Features are standardised, so they have equal weight and distances are in standard deviations.
    """
    countries = checkpoint(country_maxima(indicators, INDICATORS, features).dropna())
    z_scores = dict(
        zip(features, compute_moments(countries, features).standardized(), strict=True)
    )
    clustered = kmeans(countries.withColumns(z_scores), "country", features, n_groups)
    return clustered.select("country", "cluster_no", "distance")
