-- The stored documents of the indicators, typed by field name.
SELECT
    texts['iso_code'] AS iso_code,
    texts['continent'] AS continent,
    texts['location'] AS location,
    texts['date_noted'] AS date_noted,
    wholes['total_cases'] AS total_cases,
    wholes['new_cases'] AS new_cases,
    reals['new_cases_smoothed'] AS new_cases_smoothed,
    wholes['total_deaths'] AS total_deaths,
    wholes['new_deaths'] AS new_deaths,
    reals['new_deaths_smoothed'] AS new_deaths_smoothed,
    reals['total_cases_per_million'] AS total_cases_per_million,
    reals['new_cases_per_million'] AS new_cases_per_million,
    reals['new_cases_smoothed_per_million'] AS new_cases_smoothed_per_million,
    reals['total_deaths_per_million'] AS total_deaths_per_million,
    reals['new_deaths_per_million'] AS new_deaths_per_million,
    reals['new_deaths_smoothed_per_million'] AS new_deaths_smoothed_per_million,
    reals['reproduction_rate'] AS reproduction_rate,
    wholes['icu_patients'] AS icu_patients,
    reals['icu_patients_per_million'] AS icu_patients_per_million,
    wholes['hosp_patients'] AS hosp_patients,
    reals['hosp_patients_per_million'] AS hosp_patients_per_million,
    reals['weekly_icu_admissions'] AS weekly_icu_admissions,
    reals['weekly_icu_admissions_per_million'] AS weekly_icu_admissions_per_million,
    reals['weekly_hosp_admissions'] AS weekly_hosp_admissions,
    reals['weekly_hosp_admissions_per_million'] AS weekly_hosp_admissions_per_million,
    wholes['new_tests'] AS new_tests,
    wholes['total_tests'] AS total_tests,
    reals['total_tests_per_thousand'] AS total_tests_per_thousand,
    reals['new_tests_per_thousand'] AS new_tests_per_thousand,
    wholes['new_tests_smoothed'] AS new_tests_smoothed,
    reals['new_tests_smoothed_per_thousand'] AS new_tests_smoothed_per_thousand,
    reals['positive_rate'] AS positive_rate,
    reals['tests_per_case'] AS tests_per_case,
    texts['tests_units'] AS tests_units,
    wholes['total_vaccinations'] AS total_vaccinations,
    wholes['people_vaccinated'] AS people_vaccinated,
    wholes['people_fully_vaccinated'] AS people_fully_vaccinated,
    wholes['new_vaccinations'] AS new_vaccinations,
    wholes['new_vaccinations_smoothed'] AS new_vaccinations_smoothed,
    reals['total_vaccinations_per_hundred'] AS total_vaccinations_per_hundred,
    reals['people_vaccinated_per_hundred'] AS people_vaccinated_per_hundred,
    reals['people_fully_vaccinated_per_hundred'] AS people_fully_vaccinated_per_hundred,
    wholes['new_vaccinations_smoothed_per_million'] AS new_vaccinations_smoothed_per_million,
    reals['stringency_index'] AS stringency_index,
    wholes['population'] AS population,
    reals['population_density'] AS population_density,
    reals['median_age'] AS median_age,
    reals['aged_65_older'] AS aged_65_older,
    reals['aged_70_older'] AS aged_70_older,
    reals['gdp_per_capita'] AS gdp_per_capita,
    reals['extreme_poverty'] AS extreme_poverty,
    reals['cardiovasc_death_rate'] AS cardiovasc_death_rate,
    reals['diabetes_prevalence'] AS diabetes_prevalence,
    reals['female_smokers'] AS female_smokers,
    reals['male_smokers'] AS male_smokers,
    reals['handwashing_facilities'] AS handwashing_facilities,
    reals['hospital_beds_per_thousand'] AS hospital_beds_per_thousand,
    reals['life_expectancy'] AS life_expectancy,
    reals['human_development_index'] AS human_development_index
FROM ${document_values}
WHERE dataset = 'indicators'
