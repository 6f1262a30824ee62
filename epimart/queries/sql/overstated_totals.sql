-- The running totals whose maximum is above their latest dated value.
WITH readings AS (
    SELECT country_name AS name, dateofrecord AS day, measure, value
    FROM cases UNPIVOT (value FOR measure IN (totalconfirmed, totaldeceased, totalrecovered))
    UNION ALL
    SELECT country, date, measure, value
    FROM vaccinations UNPIVOT (value FOR measure IN (total_vaccinations, people_vaccinated))
)
SELECT
    upper(name) AS country,
    measure,
    max(value) OVER series AS largest_total,
    if(
        regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001',
        TRY_CAST(day AS DATE),
        NULL
    ) AS latest_day,
    value AS latest_total
FROM readings
WHERE name <> ''
WINDOW series AS (PARTITION BY upper(name), measure)
QUALIFY row_number() OVER (series ORDER BY latest_day DESC NULLS LAST, value DESC) = 1
    AND latest_day IS NOT NULL
    AND largest_total > latest_total
