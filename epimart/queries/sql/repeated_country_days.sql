-- The country days with several reports.
WITH versions AS (
    SELECT 'vaccinations' AS dataset, country, report_day, copies
    FROM (SELECT *, count(*) AS copies FROM ${dated_vaccinations} GROUP BY ALL)
    UNION ALL
    SELECT 'cases', country, report_day, copies
    FROM (SELECT *, count(*) AS copies FROM ${dated_cases} GROUP BY ALL)
    UNION ALL
    SELECT 'indicators', country, report_day, copies
    FROM (SELECT *, count(*) AS copies FROM ${dated_indicators} GROUP BY ALL)
)
SELECT dataset, country, report_day, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions
FROM versions
GROUP BY ALL
HAVING n_rows > 1
