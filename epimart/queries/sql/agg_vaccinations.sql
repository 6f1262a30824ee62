-- The measures of the vaccinations per upper-cased name.
SELECT
    upper(country) AS country,
    max(total_vaccinations) AS total_vaccinations,
    max(people_vaccinated) AS people_vaccinated,
    avg(daily_vaccinations_raw) AS daily_vaccinations_raw,
    avg(daily_vaccinations) AS daily_vaccinations,
    avg(total_vaccinations_per_hundred) AS total_vaccinations_per_hundred,
    sum(people_vaccinated_per_hundred) AS people_vaccinated_per_hundred,
    avg(people_fully_vaccinated_per_hundred) AS people_fully_vaccinated_per_hundred,
    avg(daily_vaccinations_per_million) AS daily_vaccinations_per_million
FROM ${filled_vaccinations}
GROUP BY 1
ORDER BY 1
