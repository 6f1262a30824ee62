"""Queries that fit a model across countries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.models.forecast import forecast_next_week
from epimart.models.imputation import estimate_development_index
from epimart.models.mortality import fit_mortality
from epimart.models.peer_groups import assign_peer_groups
from epimart.models.principal_components import principal_components
from epimart.sources.tables import read_dataset

# Inclusive cutoff date for forecast inputs. Later reports are used only as actuals.
FORECAST_AS_OF = date(2021, 3, 28)


def mortality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress deaths per million on cases, age, hospital beds and vaccination."""
    return fit_mortality(
        read_dataset(spark, data_dir, INDICATORS),
        read_dataset(spark, data_dir, VACCINATIONS),
    )


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four peer groups by outbreak, age and wealth indicators."""
    return assign_peer_groups(read_dataset(spark, data_dir, INDICATORS))


def indicator_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the outbreak and development indicators."""
    return principal_components(read_dataset(spark, data_dir, INDICATORS))


def impute_development_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's development index from its other attributes."""
    return estimate_development_index(read_dataset(spark, data_dir, INDICATORS))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual cases per country for the week after 28 March 2021."""
    return forecast_next_week(read_dataset(spark, data_dir, CASES), FORECAST_AS_OF)
