-- The name and code of every report.
SELECT 'vaccinations' AS dataset, country AS name, iso_code AS code FROM vaccinations
UNION ALL SELECT 'cases', country_name, country_code FROM cases
UNION ALL SELECT 'indicators', location, iso_code FROM indicators
