-- Each weekday's mean report relative to the country's overall mean.
WITH counted AS (
    SELECT *, avg(dailyconfirmed) OVER (PARTITION BY country) AS overall_mean
    FROM ${dated_cases}
    WHERE dailyconfirmed >= 0
)
SELECT
    country,
    isodow(report_day)::INT AS weekday,
    count(*) AS n_reports,
    sum(dailyconfirmed)::BIGINT AS confirmed,
    avg(dailyconfirmed / nullif(overall_mean, 0)) AS factor
FROM counted
GROUP BY 1, 2
