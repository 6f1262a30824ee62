-- The running totals that are below the last reported one.
WITH readings AS (
    SELECT country, measure, report_day, value
    FROM ${dated_cases}
    UNPIVOT (value FOR measure IN (totalconfirmed, totaldeceased, totalrecovered))
    UNION ALL
    SELECT country, measure, report_day, value
    FROM ${dated_vaccinations}
    UNPIVOT (value FOR measure IN (total_vaccinations, people_vaccinated))
),
daily AS (SELECT country, measure, report_day, max(value) AS day_total FROM readings GROUP BY ALL)
SELECT *, lag(report_day) OVER series AS previous_day, lag(day_total) OVER series AS previous_total
FROM daily
WINDOW series AS (PARTITION BY country, measure ORDER BY report_day)
QUALIFY day_total < previous_total
