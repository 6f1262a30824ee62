-- The indicators with zero in every missing or empty cell.
SELECT
    coalesce(nullif(iso_code, ''), '0') AS iso_code,
    coalesce(nullif(continent, ''), '0') AS continent,
    coalesce(nullif(location, ''), '0') AS location,
    coalesce(nullif(date_noted, ''), '0') AS date_noted,
    coalesce(total_cases, 0) AS total_cases,
    coalesce(new_cases, 0) AS new_cases,
    if(NOT isnan(new_cases_smoothed), new_cases_smoothed, 0) AS new_cases_smoothed,
    coalesce(total_deaths, 0) AS total_deaths,
    coalesce(new_deaths, 0) AS new_deaths,
    if(NOT isnan(new_deaths_smoothed), new_deaths_smoothed, 0) AS new_deaths_smoothed,
    if(NOT isnan(total_cases_per_million), total_cases_per_million, 0) AS total_cases_per_million,
    if(NOT isnan(new_cases_per_million), new_cases_per_million, 0) AS new_cases_per_million,
    if(NOT isnan(new_cases_smoothed_per_million), new_cases_smoothed_per_million, 0)
        AS new_cases_smoothed_per_million,
    if(NOT isnan(total_deaths_per_million), total_deaths_per_million, 0)
        AS total_deaths_per_million,
    if(NOT isnan(new_deaths_per_million), new_deaths_per_million, 0) AS new_deaths_per_million,
    if(NOT isnan(new_deaths_smoothed_per_million), new_deaths_smoothed_per_million, 0)
        AS new_deaths_smoothed_per_million,
    if(NOT isnan(reproduction_rate), reproduction_rate, 0) AS reproduction_rate,
    coalesce(icu_patients, 0) AS icu_patients,
    if(NOT isnan(icu_patients_per_million), icu_patients_per_million, 0)
        AS icu_patients_per_million,
    coalesce(hosp_patients, 0) AS hosp_patients,
    if(NOT isnan(hosp_patients_per_million), hosp_patients_per_million, 0)
        AS hosp_patients_per_million,
    if(NOT isnan(weekly_icu_admissions), weekly_icu_admissions, 0) AS weekly_icu_admissions,
    if(NOT isnan(weekly_icu_admissions_per_million), weekly_icu_admissions_per_million, 0)
        AS weekly_icu_admissions_per_million,
    if(NOT isnan(weekly_hosp_admissions), weekly_hosp_admissions, 0) AS weekly_hosp_admissions,
    if(NOT isnan(weekly_hosp_admissions_per_million), weekly_hosp_admissions_per_million, 0)
        AS weekly_hosp_admissions_per_million,
    coalesce(new_tests, 0) AS new_tests,
    coalesce(total_tests, 0) AS total_tests,
    if(NOT isnan(total_tests_per_thousand), total_tests_per_thousand, 0)
        AS total_tests_per_thousand,
    if(NOT isnan(new_tests_per_thousand), new_tests_per_thousand, 0) AS new_tests_per_thousand,
    coalesce(new_tests_smoothed, 0) AS new_tests_smoothed,
    if(NOT isnan(new_tests_smoothed_per_thousand), new_tests_smoothed_per_thousand, 0)
        AS new_tests_smoothed_per_thousand,
    if(NOT isnan(positive_rate), positive_rate, 0) AS positive_rate,
    if(NOT isnan(tests_per_case), tests_per_case, 0) AS tests_per_case,
    coalesce(nullif(tests_units, ''), '0') AS tests_units,
    coalesce(total_vaccinations, 0) AS total_vaccinations,
    coalesce(people_vaccinated, 0) AS people_vaccinated,
    coalesce(people_fully_vaccinated, 0) AS people_fully_vaccinated,
    coalesce(new_vaccinations, 0) AS new_vaccinations,
    coalesce(new_vaccinations_smoothed, 0) AS new_vaccinations_smoothed,
    if(NOT isnan(total_vaccinations_per_hundred), total_vaccinations_per_hundred, 0)
        AS total_vaccinations_per_hundred,
    if(NOT isnan(people_vaccinated_per_hundred), people_vaccinated_per_hundred, 0)
        AS people_vaccinated_per_hundred,
    if(NOT isnan(people_fully_vaccinated_per_hundred), people_fully_vaccinated_per_hundred, 0)
        AS people_fully_vaccinated_per_hundred,
    coalesce(new_vaccinations_smoothed_per_million, 0) AS new_vaccinations_smoothed_per_million,
    if(NOT isnan(stringency_index), stringency_index, 0) AS stringency_index,
    coalesce(population, 0) AS population,
    if(NOT isnan(population_density), population_density, 0) AS population_density,
    if(NOT isnan(median_age), median_age, 0) AS median_age,
    if(NOT isnan(aged_65_older), aged_65_older, 0) AS aged_65_older,
    if(NOT isnan(aged_70_older), aged_70_older, 0) AS aged_70_older,
    if(NOT isnan(gdp_per_capita), gdp_per_capita, 0) AS gdp_per_capita,
    if(NOT isnan(extreme_poverty), extreme_poverty, 0) AS extreme_poverty,
    if(NOT isnan(cardiovasc_death_rate), cardiovasc_death_rate, 0) AS cardiovasc_death_rate,
    if(NOT isnan(diabetes_prevalence), diabetes_prevalence, 0) AS diabetes_prevalence,
    if(NOT isnan(female_smokers), female_smokers, 0) AS female_smokers,
    if(NOT isnan(male_smokers), male_smokers, 0) AS male_smokers,
    if(NOT isnan(handwashing_facilities), handwashing_facilities, 0) AS handwashing_facilities,
    if(NOT isnan(hospital_beds_per_thousand), hospital_beds_per_thousand, 0)
        AS hospital_beds_per_thousand,
    if(NOT isnan(life_expectancy), life_expectancy, 0) AS life_expectancy,
    if(NOT isnan(human_development_index), human_development_index, 0) AS human_development_index
FROM indicators
