-- Each country's largest population, where that is positive.
SELECT upper(location) AS country, max(population) AS population
FROM indicators
WHERE population > 0
GROUP BY 1
