-- The indicator measures per upper-cased name.
WITH keyed_indicators AS (SELECT upper(location) AS country, * FROM ${filled_indicators})
SELECT * FROM ${indicator_measures}
ORDER BY country
