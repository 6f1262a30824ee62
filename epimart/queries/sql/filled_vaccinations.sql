-- The vaccinations with zero in every missing or empty cell.
SELECT
    coalesce(nullif(country, ''), '0') AS country,
    coalesce(nullif(iso_code, ''), '0') AS iso_code,
    coalesce(nullif(date, ''), '0') AS date,
    coalesce(total_vaccinations, 0) AS total_vaccinations,
    coalesce(people_vaccinated, 0) AS people_vaccinated,
    coalesce(people_fully_vaccinated, 0) AS people_fully_vaccinated,
    coalesce(daily_vaccinations_raw, 0) AS daily_vaccinations_raw,
    coalesce(daily_vaccinations, 0) AS daily_vaccinations,
    if(NOT isnan(total_vaccinations_per_hundred), total_vaccinations_per_hundred, 0)
        AS total_vaccinations_per_hundred,
    if(NOT isnan(people_vaccinated_per_hundred), people_vaccinated_per_hundred, 0)
        AS people_vaccinated_per_hundred,
    if(NOT isnan(people_fully_vaccinated_per_hundred), people_fully_vaccinated_per_hundred, 0)
        AS people_fully_vaccinated_per_hundred,
    coalesce(daily_vaccinations_per_million, 0) AS daily_vaccinations_per_million,
    coalesce(nullif(vaccines, ''), '0') AS vaccines,
    coalesce(nullif(source_name, ''), '0') AS source_name,
    coalesce(nullif(source_website, ''), '0') AS source_website
FROM vaccinations
