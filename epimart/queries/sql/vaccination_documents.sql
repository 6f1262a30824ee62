-- The vaccinations as JSON holds them: NaN has become null.
SELECT * REPLACE (
    if(isnan(total_vaccinations_per_hundred), NULL, total_vaccinations_per_hundred)
        AS total_vaccinations_per_hundred,
    if(isnan(people_vaccinated_per_hundred), NULL, people_vaccinated_per_hundred)
        AS people_vaccinated_per_hundred,
    if(isnan(people_fully_vaccinated_per_hundred), NULL, people_fully_vaccinated_per_hundred)
        AS people_fully_vaccinated_per_hundred
)
FROM vaccinations
