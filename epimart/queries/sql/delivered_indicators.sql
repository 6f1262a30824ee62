-- The sound delivered records of the indicators, typed by position.
SELECT
    file_name,
    line_no,
    texts[1] AS iso_code,
    texts[2] AS continent,
    texts[3] AS location,
    texts[4] AS date_noted,
    wholes[5] AS total_cases,
    wholes[6] AS new_cases,
    reals[7] AS new_cases_smoothed,
    wholes[8] AS total_deaths,
    wholes[9] AS new_deaths,
    reals[10] AS new_deaths_smoothed,
    reals[11] AS total_cases_per_million,
    reals[12] AS new_cases_per_million,
    reals[13] AS new_cases_smoothed_per_million,
    reals[14] AS total_deaths_per_million,
    reals[15] AS new_deaths_per_million,
    reals[16] AS new_deaths_smoothed_per_million,
    reals[17] AS reproduction_rate,
    wholes[18] AS icu_patients,
    reals[19] AS icu_patients_per_million,
    wholes[20] AS hosp_patients,
    reals[21] AS hosp_patients_per_million,
    reals[22] AS weekly_icu_admissions,
    reals[23] AS weekly_icu_admissions_per_million,
    reals[24] AS weekly_hosp_admissions,
    reals[25] AS weekly_hosp_admissions_per_million,
    wholes[26] AS new_tests,
    wholes[27] AS total_tests,
    reals[28] AS total_tests_per_thousand,
    reals[29] AS new_tests_per_thousand,
    wholes[30] AS new_tests_smoothed,
    reals[31] AS new_tests_smoothed_per_thousand,
    reals[32] AS positive_rate,
    reals[33] AS tests_per_case,
    texts[34] AS tests_units,
    wholes[35] AS total_vaccinations,
    wholes[36] AS people_vaccinated,
    wholes[37] AS people_fully_vaccinated,
    wholes[38] AS new_vaccinations,
    wholes[39] AS new_vaccinations_smoothed,
    reals[40] AS total_vaccinations_per_hundred,
    reals[41] AS people_vaccinated_per_hundred,
    reals[42] AS people_fully_vaccinated_per_hundred,
    wholes[43] AS new_vaccinations_smoothed_per_million,
    reals[44] AS stringency_index,
    wholes[45] AS population,
    reals[46] AS population_density,
    reals[47] AS median_age,
    reals[48] AS aged_65_older,
    reals[49] AS aged_70_older,
    reals[50] AS gdp_per_capita,
    reals[51] AS extreme_poverty,
    reals[52] AS cardiovasc_death_rate,
    reals[53] AS diabetes_prevalence,
    reals[54] AS female_smokers,
    reals[55] AS male_smokers,
    reals[56] AS handwashing_facilities,
    reals[57] AS hospital_beds_per_thousand,
    reals[58] AS life_expectancy,
    reals[59] AS human_development_index
FROM ${delivered_records}
WHERE dataset = 'indicators' AND fault IS NULL
