-- The gaps between the two publishers' running totals.
WITH ours AS (
    SELECT country, report_day, measure, max(value) AS figure
    FROM ${dated_cases}
    UNPIVOT (value FOR measure IN (totalconfirmed AS confirmed, totaldeceased AS deceased))
    GROUP BY ALL
),
theirs AS (
    SELECT country, report_day, measure, max(value) AS figure
    FROM ${dated_indicators}
    UNPIVOT (value FOR measure IN (total_cases AS confirmed, total_deaths AS deceased))
    GROUP BY ALL
),
gaps AS (
    SELECT country, measure, report_day, abs(ours.figure - theirs.figure) AS gap
    FROM ours JOIN theirs USING (country, report_day, measure)
)
SELECT
    country,
    measure,
    count(*) AS n_days,
    count(*) FILTER (gap = 0) AS n_equal,
    avg(gap) AS mean_gap,
    max(gap) AS max_gap,
    first(report_day ORDER BY gap DESC, report_day) FILTER (gap > 0) AS worst_day
FROM gaps
GROUP BY country, measure
