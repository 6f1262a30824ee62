"""Impute a country's human development index from its other attributes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, lit, when

from epimart.datasets import INDICATORS
from epimart.functions.numbers import clamp
from epimart.models.features import country_maxima
from epimart.operators.moments import Moments, compute_moments, weighted_sum
from epimart.runtime import checkpoint

ATTRIBUTES = ("median_age", "gdp_per_capita", "life_expectancy")
MIN_REPORTING_COUNTRIES = 10

# The index is defined on log income, so include that as a feature too.
_FEATURES = (*ATTRIBUTES, "log_gdp")
_TOLERANCE = 1e-9


def estimate_development_index(indicators: DataFrame) -> DataFrame:
    """Return each country's ``reported`` index, if any, and a linear model's ``predicted`` index.

    A country's own index is excluded from its prediction, so the difference between the columns
    estimates the out-of-sample error. ``predicted`` is null if too few countries report an index.
    """
    countries = checkpoint(
        country_maxima(indicators, INDICATORS, [*ATTRIBUTES, "human_development_index"])
        .dropna(subset=list(ATTRIBUTES))
        .withColumnRenamed("human_development_index", "reported")
        .withColumn("log_gdp", asinh("gdp_per_capita"))
    )
    moments = compute_moments(countries, [*_FEATURES, "reported"])
    predicted = lit(None).cast("double")
    if moments.count >= MIN_REPORTING_COUNTRIES:
        predicted = clamp(_leave_one_out_prediction(moments), 0.0, 1.0)
    return countries.select("country", "reported", predicted.alias("predicted"))


def _leave_one_out_prediction(moments: Moments) -> Column:
    """Compute the leave-one-out least-squares prediction without refitting for each country.

    Leaving a row out scales its residual by 1 / (1 - leverage). This is undefined for a row with
    a leverage of 1, which falls back to the mean of the other rows.
    """
    reported = col("reported")
    fitted = moments.regress("reported").prediction()
    feature_moments = moments.select(_FEATURES)
    eigenvalues, eigenvectors = np.linalg.eigh(feature_moments.correlation)
    standardized = feature_moments.standardized()
    squared_mahalanobis = sum(
        (
            weighted_sum(standardized, eigenvector) ** 2 / float(eigenvalue)
            for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T, strict=True)
            if eigenvalue > _TOLERANCE
        ),
        lit(0.0),
    )
    one_minus_leverage = 1 - (1 + squared_mahalanobis) / moments.count
    mean_of_others = (float(moments.mean[-1]) * moments.count - reported) / (
        moments.count - 1
    )
    return (
        when(reported.isNull(), fitted)
        .when(
            one_minus_leverage > _TOLERANCE,
            reported - (reported - fitted) / one_minus_leverage,
        )
        .otherwise(mean_of_others)
    )
