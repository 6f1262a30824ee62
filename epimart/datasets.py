"""Schemas and key columns for the three daily report datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from epimart.functions.dates import parse_iso_date
from epimart.functions.names import country_key

Reports = Mapping[str, DataFrame]
"""Report DataFrames keyed by dataset name."""

TEXT = StringType()
COUNT = LongType()
REAL = DoubleType()


@dataclass(frozen=True)
class Dataset:
    """A single publisher's report dataset. The expected grain is one row per country per day."""

    name: str
    name_column: str
    code_column: str
    date_column: str
    schema: StructType

    def named(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a non-empty country name and add the ``country`` join key."""
        country_name = col(self.name_column)
        return df.where(country_name != "").withColumn(
            "country", country_key(country_name)
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid date and add the parsed date as ``report_day``."""
        date_str = col(self.date_column)
        valid_df = df.where(parse_iso_date(date_str).isNotNull())
        return valid_df.withColumn("report_day", date_str.try_cast("date"))

    def country_days(self, df: DataFrame) -> DataFrame:
        """Add the ``country`` and ``report_day`` keys, dropping rows that lack either."""
        return self.dated(self.named(df))


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Each schema matches the column order of the dataset's CSV files.
VACCINATIONS = Dataset(
    name="vaccinations",
    name_column="country",
    code_column="iso_code",
    date_column="date",
    schema=_build_schema(
        country=TEXT,
        iso_code=TEXT,
        date=TEXT,
        total_vaccinations=COUNT,
        people_vaccinated=COUNT,
        people_fully_vaccinated=COUNT,
        daily_vaccinations_raw=COUNT,
        daily_vaccinations=COUNT,
        total_vaccinations_per_hundred=REAL,
        people_vaccinated_per_hundred=REAL,
        people_fully_vaccinated_per_hundred=REAL,
        daily_vaccinations_per_million=COUNT,
        vaccines=TEXT,
        source_name=TEXT,
        source_website=TEXT,
    ),
)

CASES = Dataset(
    name="cases",
    name_column="country_name",
    code_column="country_code",
    date_column="dateofrecord",
    schema=_build_schema(
        dateofrecord=TEXT,
        country_code=TEXT,
        country_name=TEXT,
        dailydeceased=COUNT,
        totaldeceased=COUNT,
        dailyconfirmed=COUNT,
        dailyrecovered=COUNT,
        totalconfirmed=COUNT,
        totalrecovered=COUNT,
    ),
)

INDICATORS = Dataset(
    name="indicators",
    name_column="location",
    code_column="iso_code",
    date_column="date_noted",
    schema=_build_schema(
        iso_code=TEXT,
        continent=TEXT,
        location=TEXT,
        date_noted=TEXT,
        total_cases=COUNT,
        new_cases=COUNT,
        new_cases_smoothed=REAL,
        total_deaths=COUNT,
        new_deaths=COUNT,
        new_deaths_smoothed=REAL,
        total_cases_per_million=REAL,
        new_cases_per_million=REAL,
        new_cases_smoothed_per_million=REAL,
        total_deaths_per_million=REAL,
        new_deaths_per_million=REAL,
        new_deaths_smoothed_per_million=REAL,
        reproduction_rate=REAL,
        icu_patients=COUNT,
        icu_patients_per_million=REAL,
        hosp_patients=COUNT,
        hosp_patients_per_million=REAL,
        weekly_icu_admissions=REAL,
        weekly_icu_admissions_per_million=REAL,
        weekly_hosp_admissions=REAL,
        weekly_hosp_admissions_per_million=REAL,
        new_tests=COUNT,
        total_tests=COUNT,
        total_tests_per_thousand=REAL,
        new_tests_per_thousand=REAL,
        new_tests_smoothed=COUNT,
        new_tests_smoothed_per_thousand=REAL,
        positive_rate=REAL,
        tests_per_case=REAL,
        tests_units=TEXT,
        total_vaccinations=COUNT,
        people_vaccinated=COUNT,
        people_fully_vaccinated=COUNT,
        new_vaccinations=COUNT,
        new_vaccinations_smoothed=COUNT,
        total_vaccinations_per_hundred=REAL,
        people_vaccinated_per_hundred=REAL,
        people_fully_vaccinated_per_hundred=REAL,
        new_vaccinations_smoothed_per_million=COUNT,
        stringency_index=REAL,
        population=COUNT,
        population_density=REAL,
        median_age=REAL,
        aged_65_older=REAL,
        aged_70_older=REAL,
        gdp_per_capita=REAL,
        extreme_poverty=REAL,
        cardiovasc_death_rate=REAL,
        diabetes_prevalence=REAL,
        female_smokers=REAL,
        male_smokers=REAL,
        handwashing_facilities=REAL,
        hospital_beds_per_thousand=REAL,
        life_expectancy=REAL,
        human_development_index=REAL,
    ),
)

# When datasets share a column name, the one listed first takes precedence in the mart.
DATASETS = (VACCINATIONS, CASES, INDICATORS)
