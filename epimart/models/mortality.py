"""Regress country-level mortality on case rate, age, hospital capacity and vaccination rate."""

from pyspark.sql import DataFrame

from epimart.datasets import INDICATORS, VACCINATIONS
from epimart.models.features import country_maxima
from epimart.operators.moments import compute_moments
from epimart.runtime import create_small_df

TARGET = "total_deaths_per_million"
INDICATOR_FEATURES = (
    "total_cases_per_million",
    "median_age",
    "hospital_beds_per_thousand",
)
VACCINATION_FEATURES = ("people_vaccinated_per_hundred",)


def fit_mortality(indicators: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Fit ordinary least squares on countries with complete data and return one row per term.

    Coefficients and ``r_squared`` are null if the fit has no unique solution.
    """
    countries = country_maxima(
        indicators, INDICATORS, [TARGET, *INDICATOR_FEATURES]
    ).join(country_maxima(vaccinations, VACCINATIONS, VACCINATION_FEATURES), "country")
    moments = compute_moments(
        countries, [*INDICATOR_FEATURES, *VACCINATION_FEATURES, TARGET]
    )
    fit = moments.regress(TARGET)
    terms, r_squared = {"intercept": fit.intercept, **fit.coefficients}, fit.r_squared
    if not fit.is_unique:
        terms, r_squared = dict.fromkeys(terms), None
    return create_small_df(
        indicators.sparkSession,
        [
            (term, coefficient, moments.count, r_squared)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, n_countries bigint, r_squared double",
    )
