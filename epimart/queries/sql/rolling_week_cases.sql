-- Seven-day case counts with their growth and incidence.
WITH daily AS (
    SELECT country, report_day, coalesce(sum(dailyconfirmed), 0)::BIGINT AS confirmed
    FROM ${dated_cases}
    GROUP BY ALL
),
weeks AS (
    SELECT
        today.*,
        sum(past.confirmed) FILTER (today.report_day - past.report_day < 7) AS this_week,
        sum(past.confirmed) FILTER (today.report_day - past.report_day >= 7) AS week_before
    FROM daily AS today
    JOIN daily AS past
        ON past.country = today.country AND today.report_day - past.report_day BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT
    country,
    report_day,
    confirmed,
    this_week::BIGINT AS week_cases,
    if(week_before > 0, this_week / week_before, NULL) AS growth,
    this_week * 100000 / population AS per_100k
FROM weeks LEFT JOIN ${populations} USING (country)
