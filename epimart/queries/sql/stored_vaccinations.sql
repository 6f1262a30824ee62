-- The stored documents of the vaccinations, typed by field name.
SELECT
    texts['country'] AS country,
    texts['iso_code'] AS iso_code,
    texts['date'] AS date,
    wholes['total_vaccinations'] AS total_vaccinations,
    wholes['people_vaccinated'] AS people_vaccinated,
    wholes['people_fully_vaccinated'] AS people_fully_vaccinated,
    wholes['daily_vaccinations_raw'] AS daily_vaccinations_raw,
    wholes['daily_vaccinations'] AS daily_vaccinations,
    reals['total_vaccinations_per_hundred'] AS total_vaccinations_per_hundred,
    reals['people_vaccinated_per_hundred'] AS people_vaccinated_per_hundred,
    reals['people_fully_vaccinated_per_hundred'] AS people_fully_vaccinated_per_hundred,
    wholes['daily_vaccinations_per_million'] AS daily_vaccinations_per_million,
    texts['vaccines'] AS vaccines,
    texts['source_name'] AS source_name,
    texts['source_website'] AS source_website
FROM ${document_values}
WHERE dataset = 'vaccinations'
