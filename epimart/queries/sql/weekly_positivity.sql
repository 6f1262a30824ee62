-- Cases per test, by country and week.
SELECT *, new_cases / new_tests AS positivity, positivity < 0.05 AS is_adequate
FROM (
    SELECT
        country,
        date_trunc('week', report_day)::DATE AS week_start,
        sum(new_tests)::BIGINT AS new_tests,
        sum(new_cases)::BIGINT AS new_cases
    FROM ${dated_indicators}
    WHERE new_tests > 0 AND new_cases >= 0
    GROUP BY 1, 2
)
