-- The cases with upper-cased names.
SELECT * REPLACE (upper(country_name) AS country_name) FROM cases
