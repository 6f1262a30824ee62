-- The countries of both cases and indicators.
SELECT upper(country_name) AS country FROM ${filled_cases}
INTERSECT
SELECT upper(location) FROM ${filled_indicators}
