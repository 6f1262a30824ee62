-- The indicators with their double columns rounded to two places and moved to the end.
SELECT
    iso_code, continent, location, date_noted, total_cases, new_cases, total_deaths, new_deaths,
    icu_patients, hosp_patients, new_tests, total_tests, new_tests_smoothed, tests_units,
    total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations,
    new_vaccinations_smoothed, new_vaccinations_smoothed_per_million, population,
    round_even(100 * COLUMNS(* EXCLUDE (
        iso_code, continent, location, date_noted, total_cases, new_cases, total_deaths, new_deaths,
        icu_patients, hosp_patients, new_tests, total_tests, new_tests_smoothed, tests_units,
        total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations,
        new_vaccinations_smoothed, new_vaccinations_smoothed_per_million, population
    )), 0) / 100 AS '\0'
FROM indicators
