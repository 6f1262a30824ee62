-- The vaccinations that have a name and a real yyyy-MM-dd date.
SELECT
    upper(country) AS country,
    TRY_CAST(date AS DATE) AS report_day,
    * EXCLUDE (country)
FROM vaccinations
WHERE country <> ''
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(date AS DATE) >= DATE '0001-01-01'
