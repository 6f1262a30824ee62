-- The cases that have a name and a real yyyy-MM-dd date.
SELECT
    upper(country_name) AS country,
    TRY_CAST(dateofrecord AS DATE) AS report_day,
    * EXCLUDE (country_name)
FROM cases
WHERE country_name <> ''
    AND regexp_full_match(dateofrecord, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(dateofrecord AS DATE) >= DATE '0001-01-01'
