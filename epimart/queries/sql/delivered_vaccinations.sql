-- The sound delivered records of the vaccinations, typed by position.
SELECT
    file_name,
    line_no,
    texts[1] AS country,
    texts[2] AS iso_code,
    texts[3] AS date,
    wholes[4] AS total_vaccinations,
    wholes[5] AS people_vaccinated,
    wholes[6] AS people_fully_vaccinated,
    wholes[7] AS daily_vaccinations_raw,
    wholes[8] AS daily_vaccinations,
    reals[9] AS total_vaccinations_per_hundred,
    reals[10] AS people_vaccinated_per_hundred,
    reals[11] AS people_fully_vaccinated_per_hundred,
    wholes[12] AS daily_vaccinations_per_million,
    texts[13] AS vaccines,
    texts[14] AS source_name,
    texts[15] AS source_website
FROM ${delivered_records}
WHERE dataset = 'vaccinations' AND fault IS NULL
