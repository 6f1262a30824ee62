-- Each country's first case, worst day and rates.
WITH daily AS (
    SELECT
        country,
        report_day,
        coalesce(sum(dailyconfirmed), 0)::BIGINT AS confirmed,
        max(COLUMNS('^total.*')) AS '\0'
    FROM ${dated_cases}
    GROUP BY country, report_day
)
SELECT
    country,
    min(report_day) FILTER (confirmed > 0) AS first_case_day,
    first(report_day ORDER BY confirmed DESC, report_day) AS peak_day,
    max(confirmed) AS peak_confirmed,
    max(totaldeceased) / max(totalconfirmed) FILTER (totalconfirmed > 0) AS fatality_rate,
    max(totalrecovered) / max(totalconfirmed) FILTER (totalconfirmed > 0) AS recovery_rate
FROM daily
GROUP BY country
