-- The mart's columns in their published order, unrounded.
SELECT
    country, total_vaccinations, people_vaccinated, daily_vaccinations_raw, daily_vaccinations,
    people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
    daily_vaccinations_per_million, dailydeceased, totaldeceased, dailyconfirmed,
    dailyrecovered, totalconfirmed, totalrecovered, new_cases_smoothed, new_deaths,
    new_deaths_smoothed, total_cases_per_million, new_cases_per_million,
    new_cases_smoothed_per_million, total_deaths_per_million, new_deaths_per_million,
    new_deaths_smoothed_per_million, reproduction_rate, icu_patients, icu_patients_per_million,
    hosp_patients_per_million, weekly_icu_admissions, weekly_icu_admissions_per_million,
    weekly_hosp_admissions, weekly_hosp_admissions_per_million, total_tests_per_thousand,
    new_tests_per_thousand, new_tests_smoothed_per_thousand, positive_rate, tests_per_case,
    total_vaccinations_per_hundred, new_vaccinations_smoothed_per_million, stringency_index,
    population, population_density, median_age, aged_65_older, aged_70_older, gdp_per_capita,
    extreme_poverty, cardiovasc_death_rate, diabetes_prevalence, female_smokers, male_smokers,
    handwashing_facilities, hospital_beds_per_thousand, life_expectancy, human_development_index
FROM ${dedupe_column_names}
