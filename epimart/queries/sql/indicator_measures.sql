-- The 42 indicator measures, over filled reports that are keyed by country.
SELECT
    country,
    sum(new_cases_smoothed) AS new_cases_smoothed,
    sum(new_deaths)::BIGINT AS new_deaths,
    sum(new_deaths_smoothed) AS new_deaths_smoothed,
    sum(total_cases_per_million) AS total_cases_per_million,
    sum(new_cases_per_million) AS new_cases_per_million,
    sum(new_cases_smoothed_per_million) AS new_cases_smoothed_per_million,
    sum(total_deaths_per_million) AS total_deaths_per_million,
    sum(new_deaths_per_million) AS new_deaths_per_million,
    sum(new_deaths_smoothed_per_million) AS new_deaths_smoothed_per_million,
    sum(reproduction_rate) AS reproduction_rate,
    sum(icu_patients)::BIGINT AS icu_patients,
    sum(icu_patients_per_million) AS icu_patients_per_million,
    sum(hosp_patients_per_million) AS hosp_patients_per_million,
    sum(weekly_icu_admissions) AS weekly_icu_admissions,
    sum(weekly_icu_admissions_per_million) AS weekly_icu_admissions_per_million,
    sum(weekly_hosp_admissions) AS weekly_hosp_admissions,
    sum(weekly_hosp_admissions_per_million) AS weekly_hosp_admissions_per_million,
    avg(total_tests_per_thousand) AS total_tests_per_thousand,
    avg(new_tests_per_thousand) AS new_tests_per_thousand,
    sum(new_tests_smoothed_per_thousand) AS new_tests_smoothed_per_thousand,
    sum(positive_rate) AS positive_rate,
    sum(tests_per_case) AS tests_per_case,
    sum(total_vaccinations_per_hundred) AS total_vaccinations_per_hundred,
    sum(people_vaccinated_per_hundred) AS people_vaccinated_per_hundred,
    sum(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred,
    sum(new_vaccinations_smoothed_per_million)::BIGINT AS new_vaccinations_smoothed_per_million,
    avg(stringency_index) AS stringency_index,
    max(population) AS population,
    max(population_density) AS population_density,
    sum(median_age) AS median_age,
    sum(aged_65_older) AS aged_65_older,
    sum(aged_70_older) AS aged_70_older,
    avg(gdp_per_capita) AS gdp_per_capita,
    sum(extreme_poverty) AS extreme_poverty,
    sum(cardiovasc_death_rate) AS cardiovasc_death_rate,
    sum(diabetes_prevalence) AS diabetes_prevalence,
    avg(female_smokers) AS female_smokers,
    sum(male_smokers) AS male_smokers,
    sum(handwashing_facilities) AS handwashing_facilities,
    sum(hospital_beds_per_thousand) AS hospital_beds_per_thousand,
    avg(life_expectancy) AS life_expectancy,
    avg(human_development_index) AS human_development_index
FROM keyed_indicators
GROUP BY country
