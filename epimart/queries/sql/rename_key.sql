-- The cases, led by their name as country.
SELECT country_name AS country, * EXCLUDE (country_name) FROM cases
