-- The mart per country and month: each report's month is put in front of its name, and taken
-- off again afterwards.
WITH real_days AS (
    SELECT day
    FROM (
        SELECT date AS day FROM vaccinations
        UNION SELECT dateofrecord FROM cases
        UNION SELECT date_noted FROM indicators
    )
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(day AS DATE) >= DATE '0001-01-01'
),
monthly_vaccinations AS (
    SELECT * REPLACE (date[:7] || country AS country)
    FROM ${filled_vaccinations}
    WHERE date IN (FROM real_days)
),
monthly_cases AS (
    SELECT * REPLACE (dateofrecord[:7] || country_name AS country_name)
    FROM ${filled_cases}
    WHERE dateofrecord IN (FROM real_days)
),
monthly_indicators AS (
    SELECT * REPLACE (date_noted[:7] || location AS location)
    FROM ${filled_indicators}
    WHERE date_noted IN (FROM real_days)
)
SELECT
    mart.country[8:] AS country,
    (mart.country[:7] || '-01')::DATE AS month_start,
    * EXCLUDE (country)
FROM (
    WITH vaccinations AS (FROM monthly_vaccinations),
    cases AS (FROM monthly_cases),
    indicators AS (FROM monthly_indicators)
    SELECT * FROM ${country_mart}
) AS mart
