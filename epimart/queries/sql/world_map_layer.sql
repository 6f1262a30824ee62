-- Every outline, with the headline figures of the country of the same name.
WITH figures AS (
    SELECT *
    FROM (
        SELECT upper(country) AS country, max(coalesce(total_vaccinations, 0)) AS total_vaccinations
        FROM vaccinations
        GROUP BY 1
    )
    JOIN (
        SELECT
            upper(country_name) AS country,
            max(coalesce(totalconfirmed, 0)) AS totalconfirmed,
            max(coalesce(totaldeceased, 0)) AS totaldeceased
        FROM cases
        GROUP BY 1
    ) USING (country)
    JOIN (
        SELECT upper(location) AS country, max(coalesce(population, 0)) AS population
        FROM indicators
        GROUP BY 1
    ) USING (country)
    WHERE country <> ''
)
SELECT
    id,
    properties.name AS name,
    geometry,
    country IS NOT NULL AS in_mart,
    figures.* EXCLUDE (country),
    if(population > 0, totalconfirmed::DOUBLE * 1000000 / population, NULL) AS confirmed_per_million
FROM countries LEFT JOIN figures ON country = upper(properties.name)
