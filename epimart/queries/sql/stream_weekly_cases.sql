-- Case totals per country and week.
SELECT
    country,
    date_trunc('week', report_day)::DATE AS week_start,
    count(*) AS n_reports,
    coalesce(sum(dailyconfirmed), 0)::BIGINT AS confirmed,
    coalesce(sum(dailydeceased), 0)::BIGINT AS deceased,
    coalesce(sum(dailyrecovered), 0)::BIGINT AS recovered,
    max(totalconfirmed) AS totalconfirmed
FROM ${dated_cases}
GROUP BY ALL
