-- The mart in its published types.
SELECT
    country,
    total_vaccinations::DECIMAL(20, 2) AS total_vaccinations,
    people_vaccinated::DECIMAL(20, 2) AS people_vaccinated,
    daily_vaccinations_raw::DECIMAL(20, 2) AS daily_vaccinations_raw,
    daily_vaccinations::DECIMAL(20, 2) AS daily_vaccinations,
    people_vaccinated_per_hundred::DECIMAL(20, 2) AS people_vaccinated_per_hundred,
    people_fully_vaccinated_per_hundred::DECIMAL(20, 2) AS people_fully_vaccinated_per_hundred,
    daily_vaccinations_per_million::DECIMAL(20, 2) AS daily_vaccinations_per_million,
    dailydeceased::DECIMAL(20, 2) AS dailydeceased,
    totaldeceased::DECIMAL(20, 2) AS totaldeceased,
    dailyconfirmed::DECIMAL(20, 2) AS dailyconfirmed,
    dailyrecovered::DECIMAL(20, 2) AS dailyrecovered,
    totalconfirmed::DECIMAL(20, 2) AS totalconfirmed,
    totalrecovered::DECIMAL(20, 2) AS totalrecovered,
    new_cases_smoothed::DECIMAL(20, 2) AS new_cases_smoothed,
    new_deaths,
    new_deaths_smoothed::DECIMAL(20, 2) AS new_deaths_smoothed,
    total_cases_per_million::DECIMAL(20, 2) AS total_cases_per_million,
    new_cases_per_million::DECIMAL(20, 2) AS new_cases_per_million,
    new_cases_smoothed_per_million::DECIMAL(20, 2) AS new_cases_smoothed_per_million,
    total_deaths_per_million::DECIMAL(20, 2) AS total_deaths_per_million,
    new_deaths_per_million::DECIMAL(20, 2) AS new_deaths_per_million,
    new_deaths_smoothed_per_million::DECIMAL(20, 2) AS new_deaths_smoothed_per_million,
    reproduction_rate::DECIMAL(20, 2) AS reproduction_rate,
    icu_patients,
    icu_patients_per_million::DECIMAL(20, 2) AS icu_patients_per_million,
    hosp_patients_per_million::DECIMAL(20, 2) AS hosp_patients_per_million,
    weekly_icu_admissions::DECIMAL(20, 2) AS weekly_icu_admissions,
    weekly_icu_admissions_per_million::DECIMAL(20, 2) AS weekly_icu_admissions_per_million,
    weekly_hosp_admissions::DECIMAL(20, 2) AS weekly_hosp_admissions,
    weekly_hosp_admissions_per_million::DECIMAL(20, 2) AS weekly_hosp_admissions_per_million,
    total_tests_per_thousand::DECIMAL(20, 2) AS total_tests_per_thousand,
    new_tests_per_thousand::DECIMAL(20, 2) AS new_tests_per_thousand,
    new_tests_smoothed_per_thousand::DECIMAL(20, 2) AS new_tests_smoothed_per_thousand,
    positive_rate::DECIMAL(20, 2) AS positive_rate,
    tests_per_case::DECIMAL(20, 2) AS tests_per_case,
    total_vaccinations_per_hundred::DECIMAL(20, 2) AS total_vaccinations_per_hundred,
    new_vaccinations_smoothed_per_million,
    stringency_index::DECIMAL(20, 2) AS stringency_index,
    population,
    population_density::DECIMAL(20, 2) AS population_density,
    median_age::DECIMAL(20, 2) AS median_age,
    aged_65_older::DECIMAL(20, 2) AS aged_65_older,
    aged_70_older::DECIMAL(20, 2) AS aged_70_older,
    gdp_per_capita::DECIMAL(20, 2) AS gdp_per_capita,
    extreme_poverty::DECIMAL(20, 2) AS extreme_poverty,
    cardiovasc_death_rate::DECIMAL(20, 2) AS cardiovasc_death_rate,
    diabetes_prevalence::DECIMAL(20, 2) AS diabetes_prevalence,
    female_smokers::DECIMAL(20, 2) AS female_smokers,
    male_smokers::DECIMAL(20, 2) AS male_smokers,
    handwashing_facilities::DECIMAL(20, 2) AS handwashing_facilities,
    hospital_beds_per_thousand::DECIMAL(20, 2) AS hospital_beds_per_thousand,
    life_expectancy::DECIMAL(20, 2) AS life_expectancy,
    human_development_index::DECIMAL(20, 2) AS human_development_index
FROM ${country_mart}
