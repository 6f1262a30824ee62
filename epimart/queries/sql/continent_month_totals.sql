-- Totals per continent and month, per continent, and for the world.
WITH used AS (
    SELECT *
    FROM indicators
    WHERE trim(continent, ' ') <> ''
        AND regexp_full_match(date_noted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(date_noted AS DATE) >= DATE '0001-01-01'
),
levels AS (
    SELECT 'month' AS grain, date_noted[:7] AS report_month, * FROM used
    UNION ALL SELECT 'continent', 'ALL', * FROM used
    UNION ALL SELECT 'world', 'ALL', * REPLACE ('ALL' AS continent) FROM used
)
SELECT
    grain,
    continent,
    report_month,
    count(DISTINCT upper(nullif(location, ''))) AS n_countries,
    coalesce(sum(new_cases), 0)::BIGINT AS new_cases,
    coalesce(sum(new_deaths), 0)::BIGINT AS new_deaths,
    coalesce(sum(new_tests), 0)::BIGINT AS new_tests,
    coalesce(sum(new_vaccinations), 0)::BIGINT AS new_vaccinations
FROM levels
GROUP BY ALL
