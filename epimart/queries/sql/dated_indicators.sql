-- The indicators that have a name and a real yyyy-MM-dd date.
SELECT
    upper(location) AS country,
    TRY_CAST(date_noted AS DATE) AS report_day,
    * EXCLUDE (location)
FROM indicators
WHERE location <> ''
    AND regexp_full_match(date_noted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(date_noted AS DATE) >= DATE '0001-01-01'
