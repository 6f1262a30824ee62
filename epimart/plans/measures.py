"""Measure definitions, column order and published schema of the country mart."""

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS
from epimart.operators.aggregate import Measure

KEY = "country"


def _build_measures(**aggregates: str) -> tuple[Measure, ...]:
    return tuple(Measure(column, aggregate) for column, aggregate in aggregates.items())


# How each dataset's columns are aggregated per country. Downstream consumers rely on these
# definitions, including unusual ones such as a summed median age. For custom definitions, see
# ``variants.build_custom_mart``.
MEASURES = {
    VACCINATIONS.name: _build_measures(
        total_vaccinations="max",
        people_vaccinated="max",
        daily_vaccinations_raw="mean",
        daily_vaccinations="mean",
        total_vaccinations_per_hundred="mean",
        people_vaccinated_per_hundred="sum",
        people_fully_vaccinated_per_hundred="mean",
        daily_vaccinations_per_million="mean",
    ),
    CASES.name: _build_measures(
        dailydeceased="mean",
        totaldeceased="max",
        dailyconfirmed="mean",
        dailyrecovered="mean",
        totalconfirmed="max",
        totalrecovered="max",
    ),
    INDICATORS.name: _build_measures(
        new_cases_smoothed="sum",
        new_deaths="sum",
        new_deaths_smoothed="sum",
        total_cases_per_million="sum",
        new_cases_per_million="sum",
        new_cases_smoothed_per_million="sum",
        total_deaths_per_million="sum",
        new_deaths_per_million="sum",
        new_deaths_smoothed_per_million="sum",
        reproduction_rate="sum",
        icu_patients="sum",
        icu_patients_per_million="sum",
        hosp_patients_per_million="sum",
        weekly_icu_admissions="sum",
        weekly_icu_admissions_per_million="sum",
        weekly_hosp_admissions="sum",
        weekly_hosp_admissions_per_million="sum",
        total_tests_per_thousand="mean",
        new_tests_per_thousand="mean",
        new_tests_smoothed_per_thousand="sum",
        positive_rate="sum",
        tests_per_case="sum",
        total_vaccinations_per_hundred="sum",
        people_vaccinated_per_hundred="sum",
        people_fully_vaccinated_per_hundred="sum",
        new_vaccinations_smoothed_per_million="sum",
        stringency_index="mean",
        population="max",
        population_density="max",
        median_age="sum",
        aged_65_older="sum",
        aged_70_older="sum",
        gdp_per_capita="mean",
        extreme_poverty="sum",
        cardiovasc_death_rate="sum",
        diabetes_prevalence="sum",
        female_smokers="mean",
        male_smokers="sum",
        handwashing_facilities="sum",
        hospital_beds_per_thousand="sum",
        life_expectancy="mean",
        human_development_index="mean",
    ),
}

MEASURE_SOURCES = {m.name: d.name for d in reversed(DATASETS) for m in MEASURES[d.name]}
"""Maps each mart measure to its source: the first dataset that defines it."""

# The published column order follows the dataset order, except that one vaccination measure takes
# the position of the indicator measure with the same name.
MART_MEASURES = tuple(
    dict.fromkeys(
        measure.name
        for dataset in DATASETS
        for measure in MEASURES[dataset.name]
        if (dataset, measure.name) != (VACCINATIONS, "total_vaccinations_per_hundred")
    )
)

# Measures published as integers. All others have two decimal places.
_INTEGER_MEASURES = (
    "new_deaths",
    "icu_patients",
    "new_vaccinations_smoothed_per_million",
    "population",
)

PUBLISHED_SCHEMA = StructType(
    [StructField(KEY, StringType())]
    + [
        StructField(
            name, LongType() if name in _INTEGER_MEASURES else DecimalType(20, 2)
        )
        for name in MART_MEASURES
    ]
)


def get_mart_measures(dataset_name: str) -> list[Measure]:
    """Return the mart measures sourced from the given dataset."""
    return [
        measure
        for measure in MEASURES[dataset_name]
        if MEASURE_SOURCES[measure.name] == dataset_name
    ]
