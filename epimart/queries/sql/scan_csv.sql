-- The delivered vaccination records, with their fields as text.
SELECT
    file_name,
    line_no,
    len(fields)::INT AS n_fields,
    texts[1] AS country,
    texts[2] AS iso_code,
    texts[3] AS date,
    texts[4] AS total_vaccinations,
    texts[5] AS people_vaccinated,
    texts[6] AS people_fully_vaccinated,
    texts[7] AS daily_vaccinations_raw,
    texts[8] AS daily_vaccinations,
    texts[9] AS total_vaccinations_per_hundred,
    texts[10] AS people_vaccinated_per_hundred,
    texts[11] AS people_fully_vaccinated_per_hundred,
    texts[12] AS daily_vaccinations_per_million,
    texts[13] AS vaccines,
    texts[14] AS source_name,
    texts[15] AS source_website
FROM ${delivered_records}
WHERE dataset = 'vaccinations'
