-- The filled vaccinations of the countries of both cases and indicators.
SELECT *
FROM (SELECT * REPLACE (upper(country) AS country) FROM ${filled_vaccinations})
WHERE country IN ${intersect_keys}
